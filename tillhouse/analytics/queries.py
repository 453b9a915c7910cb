"""Analytics query entry points that read their input tables from a data directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    cube,
    customers,
    products,
    reversals,
    sales,
    sketches,
)
from tillhouse.analytics.sales import TimeRange
from tillhouse.sources.inputs import read_input, read_inputs

REPORTED_RANGES = {
    "jan_2011": TimeRange(datetime(2011, 1, 1), datetime(2011, 2, 1)),
    "q1_2010": TimeRange(datetime(2010, 1, 1), datetime(2010, 4, 1)),
    "q1_2010_between": TimeRange(
        datetime(2010, 1, 1), datetime(2010, 3, 31), include_end=True
    ),
}

_STAR_TABLES = ("fact_lines", "dim_product", "dim_customer")


def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of rows and revenue directly from the fact table, to cross-check the mart."""
    return sales.monthly_spread(read_input(spark, data_dir, "fact_lines"))


def date_range_revenue(
    spark: SparkSession,
    data_dir: str,
    ranges: Mapping[str, TimeRange] = REPORTED_RANGES,
) -> DataFrame:
    """Compute line count and revenue for each named time range."""
    return sales.revenue_in_ranges(read_input(spark, data_dir, "fact_lines"), ranges)


def latest_lines_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest fact lines with their product, customer and date attributes."""
    return sales.latest_lines(*read_inputs(spark, data_dir, *_STAR_TABLES))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll fact lines up to one row per invoice."""
    return sales.invoices(read_input(spark, data_dir, "fact_lines"))


def revenue_by_month_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by month, country and category, with all subtotals."""
    return cube.revenue_cube(*read_inputs(spark, data_dir, *_STAR_TABLES))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each country, with their share of its revenue."""
    return sales.best_products_per_country(*read_inputs(spark, data_dir, *_STAR_TABLES))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return sales.category_growth(
        *read_inputs(spark, data_dir, "fact_lines", "dim_product")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score registered customers from 1 to 5 on recency, frequency and monetary value, and assign an RFM segment."""
    return customers.rfm_scores(
        *read_inputs(spark, data_dir, "fact_lines", "dim_customer")
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(
        *read_inputs(spark, data_dir, "fact_lines", "dim_customer")
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registered customers by revenue and assign an ABC class by cumulative share."""
    return customers.revenue_concentration(
        *read_inputs(spark, data_dir, "fact_lines", "dim_customer")
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, returns and return rate per product."""
    return products.return_rates(
        *read_inputs(spark, data_dir, "fact_lines", "dim_product")
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together on at least three invoices, with confidence and lift."""
    return baskets.pair_affinity(
        *read_inputs(spark, data_dir, "fact_lines", "dim_product")
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four products that appear on at least 0.2% of invoices."""
    return baskets.product_sets(
        *read_inputs(spark, data_dir, "fact_lines", "dim_product")
    )


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product, based on shared descriptions."""
    return products.code_families(read_input(spark, data_dir, "staged_lines"))


def cancellation_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation line to the sale it most likely reverses."""
    return reversals.match_cancellations(
        *read_inputs(spark, data_dir, "fact_lines", "dim_customer")
    )


def approx_monthly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products per month, per year and overall."""
    return sketches.uniques_per_period(read_input(spark, data_dir, "fact_lines"))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 30-day active registered customers for each day."""
    return sketches.rolling_active_customers(read_input(spark, data_dir, "fact_lines"))


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line value per country."""
    return sketches.line_value_quantiles(read_input(spark, data_dir, "staged_lines"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers, stock codes and countries that appear in at least 0.5% of export rows."""
    return sketches.frequent_values(read_input(spark, data_dir, "invoice_export"))
