"""Dashboard queries. Each takes a data mart, either published or computed on demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from tillhouse.functions.money import safe_divide
from tillhouse.operators.reshape import rank_top_n


def best_products(top_products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products ranked by revenue, breaking ties by ascending stock code."""
    ranked = rank_top_n(
        top_products,
        count,
        "product_rank",
        desc("total_revenue"),
        "stock_code",
        "product_key",
    )
    return ranked.select(
        "product_rank",
        "stock_code",
        "description",
        "total_quantity_sold",
        "total_revenue",
        "avg_selling_price",
        col("order_count").alias("times_ordered"),
    )


def best_countries(country_performance: DataFrame, count: int = 10) -> DataFrame:
    """Return the top countries ranked by revenue, breaking ties by ascending country name."""
    ranked = rank_top_n(
        country_performance, count, "country_rank", desc("total_revenue"), "country"
    )
    return ranked.select(
        "country_rank", "country", "customer_count", "order_count", "total_revenue"
    )


def tier_rollup(customer_segments: DataFrame) -> DataFrame:
    """Return the customer count and average recency, frequency and monetary value for each tier."""
    return customer_segments.groupBy("customer_tier").agg(
        F.count("*").alias("customer_count"),
        avg("recency_days").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
        safe_divide(F.sum("monetary_value"), F.count("*")).alias("avg_monetary"),
    )
