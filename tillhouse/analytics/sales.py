"""Sales by time, country, category and invoice."""

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    month,
    row_number,
    size,
    struct,
)

from tillhouse.functions.columns import only_if
from tillhouse.functions.dates import day_name, to_day, truncate_to_month
from tillhouse.functions.money import safe_divide, total, total_or_zero
from tillhouse.sources.scratch import materialize
from tillhouse.star.views import (
    is_sold_between,
    valid_sales,
    with_customer,
    with_month,
    with_product,
)


class TimeRange(NamedTuple):
    """A range from ``start`` to ``end``. An inclusive end at midnight still excludes the rest of that day."""

    start: datetime
    end: datetime
    include_end: bool = False


def revenue_in_ranges(fact: DataFrame, ranges: Mapping[str, TimeRange]) -> DataFrame:
    """Compute the row count and revenue for each named time range in a single scan of the months they cover."""
    conditions = {
        name: is_sold_between(fact, *bounds) for name, bounds in ranges.items()
    }
    range_metrics = [
        struct(
            lit(name).alias("range_name"),
            count_if(in_range).alias("transactions"),
            total(only_if(in_range, "line_total")).alias("revenue"),
        )
        for name, in_range in conditions.items()
    ]
    filtered_fact = fact.filter(reduce(operator.or_, conditions.values()))
    return filtered_fact.agg(array(*range_metrics).alias("ranges")).select(
        inline("ranges")
    )


def monthly_spread(fact: DataFrame) -> DataFrame:
    """Compute monthly row counts, orders, revenue and share of rows directly from the fact table."""
    by_month = with_month(fact).groupBy("sale_month")
    monthly_totals = by_month.agg(
        F.count("*").alias("transactions"),
        count_distinct("invoice_no").alias("order_count"),
        total("line_total").alias("total_revenue"),
        safe_divide(F.sum("line_total"), F.count("*")).alias("avg_transaction"),
    )
    # An unpartitioned window is safe here: it holds one row per month, regardless of data volume.
    global_window = Window.partitionBy()
    return monthly_totals.withColumn(
        "row_share",
        safe_divide("transactions", F.sum("transactions").over(global_window)),
    )


def latest_lines(
    fact: DataFrame, products: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the latest fact rows that have a matching product and customer, with their dimension attributes.

    Orphan rows are rare, so joining a small set of the latest rows is nearly always enough.
    If too many of those are orphans, fall back to joining the full fact table.
    """
    newest_first = (desc("invoice_timestamp"), desc("sales_key"))
    candidates = (
        fact.drop("sales_pk_id", "batch_id", "loaded_at")
        .orderBy(*newest_first)
        .limit(3 * count)
    )
    candidates = candidates.join(
        products.select("product_key", "description"), "product_key"
    )
    lines = materialize(
        candidates.join(customers.select("customer_key", "country"), "customer_key")
    )
    if lines.count() < count:
        lines = with_customer(
            with_product(fact, products, "description"), customers, "country"
        )
    latest = lines.orderBy(*newest_first).limit(count)
    return latest.select(
        "sales_key",
        "invoice_no",
        "invoice_timestamp",
        day_name(to_day("invoice_timestamp")).alias("day_name"),
        col("description").alias("product"),
        "country",
        "quantity",
        "unit_price",
        "line_total",
        "is_valid_sale",
    )


def invoices(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per invoice, taking the timestamp and customer from its earliest line.

    Distinct products are counted with ``collect_set``, so each task shuffles one row per invoice.
    The set size is bounded by the product catalogue.
    """
    return fact.groupBy("invoice_no").agg(
        F.min("invoice_timestamp").alias("invoice_timestamp"),
        min_by("customer_key", struct("invoice_timestamp", "sales_key")).alias(
            "customer_key"
        ),
        F.count("*").alias("line_count"),
        size(collect_set("product_key")).cast("bigint").alias("product_count"),
        F.sum("quantity").alias("units"),
        total("line_total").alias("invoice_total"),
        total_or_zero(only_if("is_valid_sale", "line_total")).alias("valid_total"),
        bool_or("is_cancellation").alias("is_cancellation"),
    )


def best_products_per_country(
    fact: DataFrame, products: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """Return each country's top products by revenue, with their share of the country's total revenue.

    Each window partition holds one row per product, so it is bounded by the catalogue size, not by sales volume.
    """
    product_sales = (
        with_customer(valid_sales(fact), customers.dropna(subset="country"), "country")
        .groupBy("country", "product_key")
        .agg(F.sum("quantity").alias("units"), total("line_total").alias("revenue"))
    )
    country_window = Window.partitionBy("country")
    ranked = with_product(product_sales, products, "stock_code").select(
        "country",
        row_number()
        .over(country_window.orderBy(desc("revenue"), "stock_code", "product_key"))
        .alias("product_rank"),
        "stock_code",
        "units",
        "revenue",
        safe_divide("revenue", F.sum("revenue").over(country_window)).alias(
            "revenue_share"
        ),
    )
    return ranked.filter(col("product_rank") <= count)


def category_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date revenue per category and calendar month."""
    monthly_revenue = (
        with_product(valid_sales(fact), products, "category_code")
        .groupBy(
            "category_code", truncate_to_month("invoice_timestamp").alias("sale_month")
        )
        .agg(total("line_total").alias("revenue"))
    )
    year = F.year("sale_month")

    def lag_revenue(months: int) -> Column:
        month_window = Window.partitionBy("category_code").orderBy(
            year * 12 + month("sale_month")
        )
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    with_lags = monthly_revenue.withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
        }
    )
    ytd_window = Window.partitionBy("category_code", year).orderBy("sale_month")
    return with_lags.withColumns(
        {
            "month_ratio": safe_divide("revenue", "previous_month_revenue"),
            "year_ratio": safe_divide("revenue", "previous_year_revenue"),
            "year_to_date_revenue": F.sum("revenue").over(ytd_window),
        }
    )
