"""Common views of the fact table, shared by marts and analyses."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import (
    to_day,
    timestamp_literal,
    truncate_to_month,
    shift_month,
)
from tillhouse.functions.keys import product_category
from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup_join


def valid_sales(lines: DataFrame) -> DataFrame:
    """Filter to valid sales, excluding cancellations, returns, write-offs and free goods."""
    return lines.filter("is_valid_sale")


def with_month(fact: DataFrame) -> DataFrame:
    """Add ``sale_month`` if it is missing; a fact table partitioned by month already has it."""
    return (
        fact
        if "sale_month" in fact.columns
        else fact.withColumn("sale_month", truncate_to_month("invoice_timestamp"))
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Sum ``revenue`` from valid sales by ``date_value``, omitting days with no valid sales."""
    sales_by_day = valid_sales(fact).groupBy(
        to_day("invoice_timestamp").alias("date_value")
    )
    return sales_by_day.agg(total("line_total").alias("revenue"))


def with_product(fact: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Inner join fact rows to the given product attributes, which may include the derived ``category_code``."""
    lookup = products.withColumn(
        "category_code", product_category("stock_code")
    ).select("product_key", *attributes)
    return lookup_join(fact, lookup, "product_key")


def with_customer(fact: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Inner join fact rows to the given customer attributes."""
    return lookup_join(
        fact, customers.select("customer_key", *attributes), "customer_key"
    )


def filter_registered_customers(
    aggregates: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Filter rows already aggregated by ``customer_key`` to registered customers.

    Pre-aggregation reduces the guest and other hot keys to one row each, so this join has no skew.
    """
    return aggregates.join(
        customers.filter(~col("is_guest")).select("customer_key", *attributes),
        "customer_key",
    )


def is_sold_between(
    fact: DataFrame, start: datetime, end: datetime, include_end: bool = False
) -> Column:
    """Build a predicate for sales from ``start`` to ``end``, with partition pruning on month-partitioned tables."""
    inclusive_end = end if include_end else end - timedelta(microseconds=1)
    in_range = col("invoice_timestamp").between(
        timestamp_literal(start), timestamp_literal(inclusive_end)
    )
    if "sale_month" in fact.columns:
        return in_range & col("sale_month").between(
            shift_month(start, 0), shift_month(inclusive_end, 0)
        )
    return in_range
