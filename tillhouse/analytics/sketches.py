"""Approximate aggregates for fast dashboards. Tasks emit fixed-size sketches, so shuffles don't grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    date_format,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from tillhouse.functions.columns import only_if
from tillhouse.functions.dates import to_day, truncate_to_month
from tillhouse.star.views import valid_sales

# 2**14 HyperLogLog registers give a standard error of 0.8%, so 5% is six standard errors.
HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Tracking this many values keeps the error in a frequent value's count within 0.03% of the total row count.
TRACKED_VALUES = 10_000
# Export columns that downstream jobs join or group on, where a dominant value becomes a hot key.
JOIN_FIELDS = ("customer_id", "stock_code", "country")


def uniques_per_period(fact: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month, per year and overall.

    Monthly sketches are built in one pass over the fact table, then merged for the yearly and overall estimates.
    """
    metric_columns = {
        "approx_orders": "invoice_no",
        "approx_customers": "customer_key",
        "approx_products": "product_key",
    }
    monthly_sketches = fact.groupBy(
        truncate_to_month("invoice_timestamp").alias("month")
    ).agg(
        count("*").alias("line_count"),
        *(
            hll_sketch_agg(column, HLL_PRECISION).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                _estimate_distinct_count(col(name)).alias(name)
                for name in metric_columns
            ),
        )
    )


def rolling_active_customers(
    fact: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate, for every calendar day, the distinct registered customers with a purchase in each trailing window."""
    daily_sketches = (
        valid_sales(fact)
        .filter(~col("is_guest_purchase"))
        .groupBy(to_day("invoice_timestamp").alias("day"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_key", HLL_PRECISION).alias("buyers"),
        )
    )
    # Explode each daily sketch to every date whose trailing window includes it, and at least to the next day
    # with sales, so that dates in long gaps also get a row. The window functions see only one row per day.
    day_window = Window.orderBy("day")
    last_day = F.max("day").over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    range_end = least(
        greatest(date_add("day", max(spans) - 1), lead("day").over(day_window)),
        last_day,
    )
    age_days = datediff("date_value", "day")
    return (
        daily_sketches.withColumn("reach", range_end)
        .withColumn("date_value", explode(sequence("day", "reach")))
        .groupBy("date_value")
        .agg(
            F.sum(when(age_days == 0, col("lines")).otherwise(0)).alias("line_count"),
            *(
                _estimate_distinct_count(only_if(age_days < span, "buyers")).alias(
                    f"active_{span}d"
                )
                for span in spans
            ),
        )
    )


def line_value_quantiles(staged_lines: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of valid line totals per country."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "line_total", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        valid_sales(staged_lines)
        .groupBy("country")
        .agg(
            count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
            F.max("line_total").alias("max_value"),
        )
    )


def frequent_values(
    table: DataFrame, columns: Sequence[str] = JOIN_FIELDS, min_share: float = 0.005
) -> DataFrame:
    """Find the non-null values that make up at least ``min_share`` of a column, with approximate row counts.

    A single scan builds one frequent-items sketch per column. The threshold is 10% below ``min_share``,
    a margin larger than the sketch's error bound, so no frequent value is missed.
    """
    threshold = 0.9 * min_share
    top_k = lit(math.ceil(1 / threshold))
    top_values = table.agg(
        count("*").alias("all_rows"),
        *(
            call_function("approx_top_k", name, top_k, lit(TRACKED_VALUES)).alias(name)
            for name in columns
        ),
    )
    return (
        top_values.unpivot("all_rows", list(columns), "column_name", "commonest")
        .select(
            "column_name", "all_rows", inline("commonest").alias("value", "approx_rows")
        )
        .filter(
            isnotnull("value") & (col("approx_rows") >= col("all_rows") * threshold)
        )
        .drop("all_rows")
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
