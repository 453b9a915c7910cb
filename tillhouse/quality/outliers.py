"""Statistical outlier detection for prices, quantities and daily revenue. Outliers are reported, never removed."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp, when

from tillhouse.functions.dates import weekday_number
from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.star.views import daily_revenue, valid_sales

# Tolerance that stops floating-point error from flagging a score exactly at the threshold.
_ROUNDING_MARGIN = 1e-10


def price_outliers(fact: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Return valid sales priced more than ``z_threshold`` sample standard deviations from their product's mean."""
    sales = valid_sales(fact).withColumn(
        "cents", (col("unit_price") * 100).cast("double")
    )
    price_stats = (
        sales.groupBy("product_key")
        .agg(avg("cents").alias("mean"), stddev_samp("cents").alias("deviation"))
        .filter("deviation > 0")
    )
    scored = lookup_join(sales, price_stats, "product_key").select(
        "sales_key",
        "product_key",
        "unit_price",
        (col("mean") / 100).alias("mean_price"),
        safe_divide(col("cents") - col("mean"), "deviation").alias("z_score"),
    )
    return scored.filter(_exceeds_threshold(col("z_score"), z_threshold))


def quantity_outliers(staged: DataFrame, min_lines: int = 10) -> DataFrame:
    """Return valid sales whose quantity is more than 1.5 interquartile ranges outside their product's quartiles."""
    sales = valid_sales(staged)
    quartiles = exact_quantiles(
        sales, ["stock_code"], "quantity", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    iqr_margin = (col("q3").cast("bigint") - col("q1")) * 1.5
    side = when(col("quantity") < col("q1") - iqr_margin, "low").when(
        col("quantity") > col("q3") + iqr_margin, "high"
    )
    return (
        lookup_join(
            sales, quartiles.filter(col("value_count") >= min_lines), "stock_code"
        )
        .select(
            "invoice_no",
            "stock_code",
            "invoice_date",
            "quantity",
            "q1",
            "q3",
            side.alias("side"),
        )
        .dropna(subset="side")
    )


def revenue_anomalies(
    fact: DataFrame, weeks: int = 8, min_weeks: int = 4, z_threshold: float = 3
) -> DataFrame:
    """Flag daily revenue anomalies by z-score against the previous ``weeks`` selling days on the same weekday."""
    baseline_window = (
        Window.partitionBy(weekday_number("date_value"))
        .orderBy("date_value")
        .rowsBetween(-weeks, -1)
    )
    revenue = col("revenue")
    day_count = count("revenue").over(baseline_window)
    expected = when(
        day_count >= min_weeks,
        safe_divide(F.sum(revenue).over(baseline_window), day_count),
    )
    has_variance = F.min(revenue).over(baseline_window) < F.max(revenue).over(
        baseline_window
    )
    z_score = when(
        has_variance,
        safe_divide(revenue - expected, stddev_samp(revenue).over(baseline_window)),
    )
    scored = daily_revenue(fact).withColumns(
        {"expected_revenue": expected, "z_score": z_score}
    )
    return scored.withColumn(
        "is_anomaly",
        coalesce(_exceeds_threshold(col("z_score"), z_threshold), lit(False)),
    )


def _exceeds_threshold(score: Column, threshold: float) -> Column:
    return F.abs(score) > threshold + _ROUNDING_MARGIN
