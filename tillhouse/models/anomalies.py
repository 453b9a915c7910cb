"""Anomaly detection for invoice lines, to catch outliers that pass the static load validation rules.

The model profiles each product's price and quantity from the fact table, using the median and
spread on a log scale, along with activity by hour of the week. Robust statistics keep existing
data entry errors in the fact table from widening the expected range.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    hour,
    left,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from tillhouse.functions.columns import only_if
from tillhouse.functions.dates import timestamp_literal, weekday_number
from tillhouse.functions.keys import product_category
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.sources.catalog import Warehouse
from tillhouse.star.views import valid_sales, with_product

# Minimum log-scale spread for each measure, for products with near-zero variance.
MIN_SPREADS = {"unit_price": 0.15, "quantity": 0.8}
# Below this line count, a product falls back to its category's profile, and a category to the shop-wide one.
MIN_LINES = 8
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUARTILES = {"lower": Fraction(1, 4), "median": Fraction(1, 2), "upper": Fraction(3, 4)}
ANOMALY_THRESHOLD = 4.5


def fit_profiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fit each measure's centre and spread (``usual``) per ``code`` and ``level``: product, category or shop."""
    counts = (
        valid_sales(fact)
        .filter("unit_price > 0 AND quantity > 0")
        .unpivot("product_key", list(MIN_SPREADS), "measure", "value")
        .groupBy("product_key", "measure", "value")
        .count()
    )
    codes = explode(
        create_map(
            *(
                expr
                for level, code in _hierarchy_levels().items()
                for expr in (lit(level), code)
            )
        )
    )
    counts_by_level = with_product(counts, products, "stock_code").select(
        "*", codes.alias("level", "code")
    )
    quartiles = exact_quantiles(
        counts_by_level,
        ["level", "code", "measure"],
        "value",
        QUARTILES,
        weight="count",
    )

    def build_baseline(measure: str) -> Column:
        spread = greatest(
            (_log_magnitude("upper") - _log_magnitude("lower")) / NORMAL_IQR,
            lit(MIN_SPREADS[measure]),
        )
        baseline = struct(
            _log_magnitude("median").alias("centre"), spread.alias("spread")
        )
        return F.max(only_if(col("measure") == measure, baseline)).alias(measure)

    grouped = quartiles.filter(col("value_count") >= MIN_LINES).groupBy("level", "code")
    return grouped.agg(
        F.max("value_count").alias("lines"),
        struct(*map(build_baseline, MIN_SPREADS)).alias("usual"),
    )


def fit_trading_hours(fact: DataFrame) -> DataFrame:
    """Score each of the week's 168 hours by how rarely lines occur in it, on a z-score scale."""
    counts = fact.groupBy(
        _hour_of_week("invoice_timestamp").alias("hour_of_week")
    ).count()
    hours = fact.sparkSession.range(7 * 24, numPartitions=1).select(
        col("id").cast("int").alias("hour_of_week")
    )
    smoothed_count = coalesce("count", lit(0)) + 0.01
    # Convert to the z-score at which a normal density falls to the same fraction of its peak.
    time_score = sqrt(
        2 * log(F.max(smoothed_count).over(Window.partitionBy()) / smoothed_count)
    )
    return hours.join(counts, "hour_of_week", "left").select(
        "hour_of_week", time_score.alias("time_score")
    )


def score_lines(
    staged: DataFrame, profiles: DataFrame, trading_hours: DataFrame
) -> DataFrame:
    """Score each staged line on price, quantity and time. ``anomaly_score`` is the largest absolute score."""
    lines = lookup_join(
        staged.withColumn("hour_of_week", _hour_of_week("invoice_date")),
        trading_hours,
        "hour_of_week",
    )
    for level, code in _hierarchy_levels().items():
        level_profiles = profiles.filter(col("level") == level).select(
            "code", struct("level", "usual.*").alias(level)
        )
        lines = lookup_join(
            lines.withColumn("code", code), level_profiles, "code", "left"
        )
    lines = lines.withColumn("usual", coalesce(*_hierarchy_levels()))

    def z_score(measure: str) -> Column:
        return (_log_magnitude(measure) - col(f"usual.{measure}.centre")) / col(
            f"usual.{measure}.spread"
        )

    scored = lines.select(
        "invoice_no",
        "stock_code",
        "invoice_date",
        "quantity",
        "unit_price",
        "batch_id",
        col("usual.level").alias("compared_with"),
        z_score("unit_price").alias("price_score"),
        z_score("quantity").alias("quantity_score"),
        "time_score",
    )
    abs_scores = {
        factor: F.abs(f"{factor}_score") for factor in ("price", "quantity", "time")
    }
    max_score = greatest(*abs_scores.values())
    return scored.withColumns(
        {
            "anomaly_score": max_score,
            "main_factor": coalesce(
                *(
                    when(score == max_score, factor)
                    for factor, score in abs_scores.items()
                )
            ),
            "is_anomaly": max_score > ANOMALY_THRESHOLD,
        }
    )


def detect_anomalies(warehouse: Warehouse, cutoff: date = date.max) -> DataFrame:
    """Fit and store ``line_profiles`` and ``trading_hours`` from facts before the cutoff, then score staged lines."""
    fact, products = warehouse.read("fact_lines", "dim_product")
    fact = fact.filter(col("invoice_timestamp") < timestamp_literal(cutoff))
    profiles, trading_hours = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("line_profiles").replace(fit_profiles(fact, products)),
        lambda: warehouse.table("trading_hours").replace(fit_trading_hours(fact)),
    )
    return score_lines(warehouse.staging.read(), profiles, trading_hours)


def _hierarchy_levels() -> dict[str, Column]:
    """Map each level, from finest to coarsest, to its grouping key derived from the stock code."""
    code = col("stock_code")
    return {
        "product": code,
        "category": product_category(code),
        "shop": left(code, lit(0)),
    }


def _log_magnitude(measure: str) -> Column:
    """Return the log of the absolute value, so returns are comparable to sales; null for zero (free goods)."""
    return log(F.abs(col(measure).cast("double")))


def _hour_of_week(timestamp_col: str) -> Column:
    return weekday_number(timestamp_col) * 24 + hour(timestamp_col)
