"""Data quality audit of the stored dimension tables, including the date dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    isnull,
    lit,
)

from tillhouse.functions.columns import only_if, sum_or_zero
from tillhouse.operators.reshape import combine_single_rows, union_by_name
from tillhouse.sources.catalog import Warehouse
from tillhouse.star.calendar import build_dates
from tillhouse.star.dimensions import CUSTOMERS, PRODUCTS, with_durable_key


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run ``audit_dimensions`` on a warehouse, first building ``dim_date`` from staging only if it doesn't exist."""
    if not warehouse.dim_date.exists():
        build_dates(warehouse, warehouse.staging.read())
    return audit_dimensions(
        *warehouse.read("dim_date", "dim_product", "dim_customer", "fact_lines")
    )


def audit_dimensions(
    dates: DataFrame, products: DataFrame, customers: DataFrame, fact: DataFrame
) -> DataFrame:
    """Count rows, duplicate keys and duplicate IDs in each dimension.

    For the date dimension, also report the date range, missing days and orphaned fact rows.
    """
    min_date = F.min("date_value")
    max_date = F.max("date_value")
    missing_days = coalesce(
        datediff(max_date, min_date) + 1 - count_distinct("date_value"), lit(0)
    )
    date_range_aggs = (
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        missing_days.alias("missing_days"),
    )
    date_keys = dates.select("date_key", lit(True).alias("is_listed")).distinct()
    daily_fact_counts = (
        fact.groupBy("date_key").count().join(date_keys, "date_key", "left")
    )
    date_audit = combine_single_rows(
        dates.agg(
            *_audit_aggregates("dim_date", "date_key", "date_value"), *date_range_aggs
        ),
        daily_fact_counts.agg(
            sum_or_zero(only_if(isnull("is_listed"), "count")).alias("orphan_fact_rows")
        ),
    )
    other_audits = (
        with_durable_key(dimension, df).agg(
            *_audit_aggregates(
                dimension.table, dimension.key, dimension.identity_column
            )
        )
        for dimension, df in ((PRODUCTS, products), (CUSTOMERS, customers))
    )
    max_violations = greatest(
        "repeated_keys", "repeated_ids", "missing_days", "orphan_fact_rows"
    )
    return union_by_name([date_audit, *other_audits]).withColumn(
        "passed", (col("row_count") > 0) & (max_violations == 0)
    )


def _audit_aggregates(
    table_name: str, key_column: str, identity_column: str
) -> list[Column]:
    row_count = count("*")
    return [
        lit(table_name).alias("table_name"),
        row_count.alias("row_count"),
        (row_count - count_distinct(key_column)).alias("repeated_keys"),
        (row_count - count_distinct(identity_column)).alias("repeated_ids"),
    ]
