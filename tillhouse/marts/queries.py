"""Mart and dashboard entry points. They read input tables from a data directory and write to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import dashboards, definitions, refresh
from tillhouse.sources.catalog import create_scratch_warehouse
from tillhouse.sources.inputs import literal_frame, read_inputs

AS_OF = date(2012, 1, 1)


def mart_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, units, revenue, cancellations and returns per calendar month."""
    return _publish_mart(spark, data_dir, refresh.MONTHLY)


def mart_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 1000 products with the highest revenue."""
    return _publish_mart(spark, data_dir, refresh.TOP_PRODUCTS)


def mart_customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish recency, frequency, lifetime value and tier for every registered customer."""
    return _publish_mart(spark, data_dir, refresh.SEGMENTS, as_of)


def mart_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sales with moving averages of revenue over 7 and 30 selling days."""
    return _publish_mart(spark, data_dir, refresh.DAILY)


def mart_country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers, orders and revenue per customer country."""
    return _publish_mart(spark, data_dir, refresh.COUNTRIES)


def mart_category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish products, units, revenue and customers per product category."""
    return _publish_mart(spark, data_dir, refresh.CATEGORIES)


def marts_refresh_all(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh all six marts, and report status, duration and row count for each."""
    warehouse = create_scratch_warehouse(spark).adopt(
        data_dir, "fact_lines", "dim_product", "dim_customer"
    )
    return literal_frame(
        spark, refresh.REFRESH_RESULT_COLUMNS, refresh.refresh_marts(warehouse, as_of)
    )


def top_products_ranked(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue, with their rank."""
    fact, products = read_inputs(spark, data_dir, "fact_lines", "dim_product")
    return dashboards.best_products(
        definitions.top_products(fact, products, count), count
    )


def top_countries(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` countries by revenue."""
    fact, customers = read_inputs(spark, data_dir, "fact_lines", "dim_customer")
    return dashboards.best_countries(
        definitions.country_performance(fact, customers), count
    )


def customer_tier_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return customer count, recency, frequency and monetary value for each tier."""
    fact, customers = read_inputs(spark, data_dir, "fact_lines", "dim_customer")
    return dashboards.tier_rollup(definitions.customer_segments(fact, customers, as_of))


def _publish_mart(
    spark: SparkSession, data_dir: str, mart: refresh.Mart, as_of: date | None = None
) -> DataFrame:
    return mart.publish(
        create_scratch_warehouse(spark).adopt(data_dir, *mart.inputs), as_of
    )
