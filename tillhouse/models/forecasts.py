"""Daily revenue and product demand forecasts. Both are fitted only on rows before their cutoff."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    when,
)

from tillhouse.functions.columns import only_if, sum_or_zero
from tillhouse.functions.dates import timestamp_literal, weekday_number
from tillhouse.functions.money import TOTAL_TYPE, safe_divide
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame
from tillhouse.sources.scratch import materialize
from tillhouse.star.views import daily_revenue, valid_sales

REVENUE_HORIZON_DAYS = 30
# Lookback window for estimating the current revenue level.
LEVEL_DAYS = 28
# Half-life of the exponential decay applied when computing a product's share of lines.
HALF_LIFE_DAYS = 120
# Expected line count at which a product's typical and mean line quantities are weighted equally.
AVERAGING_LINES = 10
# Expected line count at which a product's long-run and latest-period demand are weighted equally.
CREDIBILITY_LINES = 50


def store_revenue_forecast(
    warehouse: Warehouse, cutoff: date, horizon_days: int = REVENUE_HORIZON_DAYS
) -> DataFrame:
    """Overwrite the ``revenue_forecast`` table with a daily forecast starting at the cutoff, and return it."""
    forecast = forecast_daily_revenue(warehouse.fact.read(), cutoff, horizon_days)
    return warehouse.table("revenue_forecast").replace(forecast)


def store_demand_forecast(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Overwrite the ``demand_forecast`` table with a four-week forecast of units per product, and return it."""
    return warehouse.table("demand_forecast").replace(
        forecast_demand(warehouse.fact.read(), cutoff)
    )


def forecast_daily_revenue(
    fact: DataFrame, cutoff: date, horizon_days: int = REVENUE_HORIZON_DAYS
) -> DataFrame:
    """Forecast daily revenue starting at the cutoff, with an 80% prediction interval and actuals.

    The forecast is the revenue level times a day-of-week seasonal factor. Both are medians, so they
    are robust to holidays and sales spikes. The interval comes from the same method's historical
    forecast errors. After the first aggregation there is one row per calendar day.
    """
    day = col("date_value")
    date_window = Window.orderBy(day)
    global_window = Window.partitionBy()
    week_window = Window.partitionBy(floor(datediff(day, lit(cutoff)) / 7))
    weekday_window = Window.partitionBy(weekday_number(day))

    fitted = (
        _zero_filled_daily_revenue(fact, cutoff, cutoff + timedelta(days=horizon_days))
        .withColumn("known", when(day < cutoff, col("revenue").cast("double")))
        .withColumn("of_week", safe_divide("known", avg("known").over(week_window)))
        .withColumn(
            "factor",
            coalesce(percentile("of_week", 0.5).over(weekday_window), lit(1.0)),
        )
        .withColumn("adjusted", safe_divide("known", "factor"))
        .withColumn(
            "level",
            percentile("adjusted", 0.5).over(date_window.rowsBetween(-LEVEL_DAYS, -1)),
        )
        .withColumn(
            "misses",
            percentile(safe_divide("adjusted", "level"), [0.1, 0.9]).over(
                global_window
            ),
        )
        .withColumn(
            "latest_level", F.max(only_if(day == cutoff, "level")).over(global_window)
        )
    )
    forecast = col("forecast_revenue")
    zero = lit(0.0)
    return (
        fitted.filter(day >= cutoff)
        .withColumn(
            "forecast_revenue", greatest(col("latest_level") * col("factor"), zero)
        )
        .select(
            day,
            col("revenue").alias("actual_revenue"),
            forecast,
            greatest(least(forecast * col("misses")[0], forecast), zero).alias(
                "lower_bound"
            ),
            greatest(forecast * col("misses")[1], forecast).alias("upper_bound"),
        )
    )


def _zero_filled_daily_revenue(fact: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Return daily revenue from the first sale (or the cutoff, if earlier) until ``end``, filling gaps with zero."""
    boundaries = literal_frame(
        fact.sparkSession,
        {"date_value": "date", "revenue": TOTAL_TYPE},
        [(cutoff, 0), (end, 0)],
    )
    revenue = daily_revenue(
        fact.filter(col("invoice_timestamp") < timestamp_literal(end))
    ).unionByName(boundaries)
    intervals = revenue.withColumnRenamed("date_value", "day").withColumn(
        "next", lead("day").over(Window.orderBy("day"))
    )
    return (
        intervals.withColumn("date_value", explode(sequence("day", "next")))
        .filter(col("date_value") < end)
        .groupBy("date_value")
        .agg(
            F.sum(
                when(col("date_value") == col("day"), col("revenue")).otherwise(0)
            ).alias("revenue")
        )
    )


def forecast_demand(fact: DataFrame, cutoff: date, horizon_days: int = 28) -> DataFrame:
    """Forecast units per product for the period starting at the cutoff, with previous-period and actual units.

    Demand is intermittent, so long-run demand is based on the product's share of all lines times quantity per line.
    Low-volume products are unlikely to get a bulk order, so they are weighted toward the typical quantity (the
    squared mean of square roots); high-volume products toward the arithmetic mean. Higher volume also makes
    the latest period less noisy, so the forecast gives that period more weight.
    """
    age_days = datediff(lit(cutoff), "invoice_timestamp")
    is_past = age_days > 0
    in_latest_period = age_days.between(1, horizon_days)
    decay_weight = when(is_past, F.pow(0.5, age_days / HALF_LIFE_DAYS))
    product_stats = materialize(
        valid_sales(fact)
        .filter(
            col("invoice_timestamp")
            < timestamp_literal(cutoff + timedelta(days=horizon_days))
        )
        .groupBy("product_key")
        .agg(
            F.sum(decay_weight).alias("weighted_lines"),
            count_if(in_latest_period).alias("latest_lines"),
            (avg(when(is_past, sqrt(greatest("quantity", lit(0))))) ** 2).alias(
                "typical_size"
            ),
            avg(only_if(is_past, "quantity")).alias("mean_size"),
            sum_or_zero(only_if(in_latest_period, "quantity")).alias("previous_units"),
            sum_or_zero(only_if(~is_past, "quantity")).alias("actual_units"),
        )
        .dropna(subset="mean_size")
    )
    scale_factor = (
        product_stats.agg(
            safe_divide(F.sum("latest_lines"), F.sum("weighted_lines"))
        ).first()[0]
        or 0.0
    )
    expected_lines = col("weighted_lines") * scale_factor

    def blend(prior: Column, observed_col: str, prior_weight: int) -> Column:
        return (prior * prior_weight + col(observed_col) * expected_lines) / (
            prior_weight + expected_lines
        )

    long_run_demand = expected_lines * blend(
        col("typical_size"), "mean_size", AVERAGING_LINES
    )
    forecast = greatest(
        blend(long_run_demand, "previous_units", CREDIBILITY_LINES), lit(0.0)
    ).alias("forecast_units")
    return product_stats.select(
        "product_key", "previous_units", forecast, "actual_units"
    )
