"""Mart definitions as transformations of the fact and dimension tables. All distinct counts are exact."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    month,
    when,
    year,
)

from tillhouse.functions import dates
from tillhouse.functions.columns import only_if
from tillhouse.functions.money import (
    PRICE_TYPE,
    divide_to_cents,
    mean_to_cents,
    total,
    total_or_zero,
)
from tillhouse.operators.aggregates import DistinctCount, summarize
from tillhouse.star.views import (
    filter_registered_customers,
    valid_sales,
    with_customer,
    with_month,
    with_product,
)

TOP_PRODUCTS_LIMIT = 1000

# Minimum lifetime value for each tier; customers below every threshold get the base tier.
TIER_THRESHOLDS = {"VIP": 10000, "Gold": 5000, "Silver": 1000}
BASE_TIER = "Bronze"


def customer_tier(lifetime_value: Column) -> Column:
    """Return the highest tier whose threshold the lifetime value meets."""
    return coalesce(
        *(
            when(lifetime_value >= minimum, tier)
            for tier, minimum in TIER_THRESHOLDS.items()
        ),
        lit(BASE_TIER),
    )


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue, cancellations and returns by calendar month, over all fact rows."""
    monthly_metrics = summarize(
        with_month(fact),
        ["sale_month"],
        total_orders=DistinctCount("invoice_no"),
        total_line_items=F.count("*"),
        total_units_sold=F.sum("quantity"),
        total_revenue=total("line_total"),
        avg_line_value=mean_to_cents("line_total"),
        avg_unit_price=mean_to_cents("unit_price", PRICE_TYPE),
        unique_customers=DistinctCount("customer_key"),
        unique_products=DistinctCount("product_key"),
        valid_sales_revenue=total_or_zero(only_if("is_valid_sale", "line_total")),
        cancelled_revenue=total_or_zero(only_if("is_cancellation", "line_total")),
        return_count=count_if("is_return"),
    )
    return monthly_metrics.select(
        year("sale_month").alias("year"),
        month("sale_month").alias("month"),
        dates.month_name("sale_month").alias("month_name"),
        *monthly_metrics.columns[1:],
    )


def top_products(
    fact: DataFrame, products: DataFrame, count: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the top ``count`` products by valid sales revenue, breaking ties by ascending stock code.

    Products are first ranked by summed revenue, so the expensive distinct counts run only on the top ones.
    There are at most ``count`` of them, so they are broadcast.
    """
    sales = valid_sales(fact)
    top_by_revenue = (
        sales.groupBy("product_key")
        .agg(total("line_total").alias("total_revenue"))
        .join(products.select("product_key", "stock_code"), "product_key")
        .orderBy(desc("total_revenue"), "stock_code", "product_key")
        .limit(count)
    )
    product_metrics = summarize(
        sales.join(broadcast(top_by_revenue), "product_key", "left_semi"),
        ["product_key"],
        order_count=DistinctCount("invoice_no"),
        total_quantity_sold=F.sum("quantity"),
        total_revenue=total("line_total"),
        avg_selling_price=mean_to_cents("unit_price", PRICE_TYPE),
        first_sale_date=F.min("invoice_timestamp"),
        last_sale_date=F.max("invoice_timestamp"),
        unique_customers=DistinctCount("customer_key"),
    )
    return products.select("product_key", "stock_code", "description").join(
        product_metrics, "product_key"
    )


def customer_segments(fact: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Compute recency at ``as_of``, frequency, lifetime value and tier for each registered customer with a sale."""
    first_sale = F.min("invoice_timestamp")
    last_sale = F.max("invoice_timestamp")
    lifetime_value = total("line_total")
    customer_metrics = summarize(
        valid_sales(fact),
        ["customer_key"],
        total_orders=DistinctCount("invoice_no"),
        total_items_purchased=F.sum("quantity"),
        lifetime_value=lifetime_value,
        avg_order_line_value=mean_to_cents("line_total"),
        first_purchase_date=first_sale,
        last_purchase_date=last_sale,
        customer_lifespan_days=datediff(last_sale, first_sale),
        unique_products_purchased=DistinctCount("product_key"),
        recency_days=datediff(lit(as_of), last_sale),
        frequency=DistinctCount("invoice_no"),
        monetary_value=lifetime_value,
        customer_tier=customer_tier(lifetime_value),
    )
    segments = filter_registered_customers(
        customer_metrics, customers, "customer_id", "country"
    )
    return segments.select(
        "customer_key", "customer_id", "country", *customer_metrics.columns[1:]
    )


def daily_trend(fact: DataFrame) -> DataFrame:
    """Aggregate valid sales by day, with revenue moving averages over the last 7 and 30 days that had sales."""
    daily_metrics = summarize(
        valid_sales(fact).withColumn("date_value", dates.to_day("invoice_timestamp")),
        ["date_value"],
        order_count=DistinctCount("invoice_no"),
        units_sold=F.sum("quantity"),
        revenue=total("line_total"),
        unique_customers=DistinctCount("customer_key"),
        unique_products=DistinctCount("product_key"),
    )

    def moving_average(window_size: int) -> Column:
        # The unpartitioned window is safe: it holds one row per day, regardless of data volume.
        window = Window.orderBy("date_value").rowsBetween(
            1 - window_size, Window.currentRow
        )
        return divide_to_cents(
            F.sum("revenue").over(window), F.count("revenue").over(window)
        )

    return daily_metrics.select(
        "date_value",
        year("date_value").alias("year"),
        month("date_value").alias("month"),
        dates.weekday_number("date_value").alias("day_of_week"),
        dates.is_weekend("date_value").alias("is_weekend"),
        *daily_metrics.columns[1:],
        moving_average(7).alias("revenue_7day_ma"),
        moving_average(30).alias("revenue_30day_ma"),
    )


def country_performance(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate valid sales by customer country. Guests count as one customer, under the guest row's country."""
    return summarize(
        with_customer(valid_sales(fact), customers.dropna(subset="country"), "country"),
        ["country"],
        customer_count=DistinctCount("customer_key"),
        order_count=DistinctCount("invoice_no"),
        units_sold=F.sum("quantity"),
        total_revenue=total("line_total"),
        avg_line_value=mean_to_cents("line_total"),
        revenue_per_customer=divide_to_cents(
            F.sum("line_total"), count_distinct("customer_key")
        ),
        first_order_date=F.min("invoice_timestamp"),
        last_order_date=F.max("invoice_timestamp"),
        unique_products_sold=DistinctCount("product_key"),
    )


def category_analysis(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate valid sales by product category. An invoice spanning several categories counts in each."""
    return summarize(
        with_product(valid_sales(fact), products, "category_code"),
        ["category_code"],
        product_count=DistinctCount("product_key"),
        total_units_sold=F.sum("quantity"),
        total_revenue=total("line_total"),
        avg_price=mean_to_cents("unit_price", PRICE_TYPE),
        order_count=DistinctCount("invoice_no"),
        unique_customers=DistinctCount("customer_key"),
    )
