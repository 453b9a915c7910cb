"""Load monitoring reports for the batch log, rule metrics, quarantine and staging freshness."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    unix_date,
    when,
)

from tillhouse.functions.dates import to_day, timestamp_literal, seconds_between
from tillhouse.functions.money import safe_divide
from tillhouse.loading.runs import SUCCESS
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.reshape import union_by_name, rank_top_n
from tillhouse.operators.running import (
    assign_range_chunks,
    add_running_aggregates,
    summed,
)

SECONDS_PER_DAY = 86400


def latest_runs(batch_log: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest load runs and their status, with the most recent ranked 1."""
    ranked = rank_top_n(
        batch_log, count, "recency_rank", desc("batch_start"), desc("batch_id")
    )
    detail_columns = batch_log.drop("batch_id", "execution_duration_seconds").columns
    return ranked.select("batch_id", "recency_rank", *detail_columns)


def recent_metrics(metrics: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return all metrics recorded after midnight ``days`` days before ``as_of``, ranked newest first."""
    order_by = ["execution_timestamp", "metric_id"]
    recent = metrics.filter(
        col("execution_timestamp") > timestamp_literal(as_of - timedelta(days=days))
    ).drop("notes")
    ranked = add_running_aggregates(
        assign_range_chunks(recent, order_by),
        [],
        order_by,
        after={"newer": summed(lit(1))},
    )
    return ranked.select(
        "metric_id",
        (col("newer") + 1).alias("recency_rank"),
        "batch_id",
        "rule_category",
        "rule_name",
        "rows_processed",
        "rows_passed",
        "rows_quarantined",
        "rows_dropped",
        "execution_timestamp",
    )


def metrics_by_category(metrics: DataFrame) -> DataFrame:
    """Aggregate the metrics of all runs by rule category."""
    return metrics.groupBy("rule_category").agg(
        F.count("*").alias("rules_executed"),
        F.sum("rows_processed").alias("total_rows_processed"),
        F.sum("rows_quarantined").alias("total_quarantined"),
        F.sum("rows_dropped").alias("total_dropped"),
    )


def failure_rate_alerts(
    metrics: DataFrame, baseline_days: int = 28, factor: int = 3
) -> DataFrame:
    """Compute each rule's daily failure rate and flag days where it exceeds ``factor`` times the rolling baseline."""
    daily_metrics = metrics.groupBy(
        "rule_name", to_day("execution_timestamp").alias("run_date")
    ).agg(
        F.sum("rows_processed").alias("rows_processed"),
        F.sum(col("rows_quarantined") + col("rows_dropped")).alias("rows_failed"),
    )
    baseline_window = (
        Window.partitionBy("rule_name")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-baseline_days, -1)
    )
    # Compare the rates by cross-multiplying. Use decimals because the products can overflow 64-bit integers.
    processed, failed = (
        col(name).cast("decimal(20,0)") for name in ("rows_processed", "rows_failed")
    )
    baseline_processed = F.sum(processed).over(baseline_window)
    baseline_failed = F.sum(failed).over(baseline_window)
    is_alert = (
        (processed > 0)
        & (baseline_processed > 0)
        & (failed * baseline_processed > baseline_failed * processed * factor)
    )
    return daily_metrics.withColumns(
        {
            "failure_rate": when(processed > 0, safe_divide(failed, processed)),
            "baseline_rate": when(
                baseline_processed > 0, safe_divide(baseline_failed, baseline_processed)
            ),
            "is_alert": coalesce(is_alert, lit(False)),
        }
    )


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows and their batches by reason, with the first and last quarantine times."""
    return quarantine.groupBy("dq_reason").agg(
        F.count("*").alias("record_count"),
        count_distinct("batch_id").alias("batch_count"),
        F.min("quarantined_at").alias("first_quarantined"),
        F.max("quarantined_at").alias("last_quarantined"),
    )


def lineage_problems(
    batch_log: DataFrame, staged: DataFrame, fact: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return batches whose stored rows are unlogged, are left over from a failure, or don't match the logged counts."""
    stored_rows = union_by_name(
        table.select("batch_id", lit(is_quarantined).alias("is_held"))
        for table, is_quarantined in (
            (staged, False),
            (fact, False),
            (quarantine, True),
        )
    )
    actual_counts = stored_rows.groupBy("batch_id").agg(
        count_if(~col("is_held")).alias("found_loaded"),
        count_if("is_held").alias("found_quarantined"),
    )
    logged_counts = batch_log.withColumnsRenamed(
        {
            "rows_loaded_staging": "logged_loaded",
            "rows_quarantined": "logged_quarantined",
        }
    )
    loaded_mismatch, quarantined_mismatch = (
        coalesce(f"logged_{kind}", lit(0)) != col(f"found_{kind}")
        for kind in ("loaded", "quarantined")
    )
    problem = (
        when(isnull("status"), "not_logged")
        .when(
            (col("status") != SUCCESS)
            & (col("found_loaded") + col("found_quarantined") > 0),
            "leftover_rows",
        )
        .when(loaded_mismatch | quarantined_mismatch, "count_mismatch")
    )
    batches = logged_counts.join(actual_counts, "batch_id", "full").fillna(
        0, ["found_loaded", "found_quarantined"]
    )
    count_columns = [
        "logged_loaded",
        "found_loaded",
        "logged_quarantined",
        "found_quarantined",
    ]
    return batches.select(
        "batch_id", problem.alias("problem"), "status", *count_columns
    ).dropna(subset="problem")


def freshness_by_day(staged: DataFrame) -> DataFrame:
    """Summarize invoice-to-staging lag per load date: exact median, 95th percentile and late-arriving line count."""
    lines_with_lag = staged.withColumns(
        {
            "load_date": to_day("loaded_at"),
            "lag": seconds_between(col("invoice_date"), col("loaded_at")),
        }
    )
    quantiles = {
        "median_lag_seconds": Fraction(1, 2),
        "p95_lag_seconds": Fraction(95, 100),
    }
    daily_stats = lines_with_lag.groupBy("load_date").agg(
        F.count("*").alias("line_count"),
        count_if(col("lag") > SECONDS_PER_DAY).alias("late_lines"),
        F.max("lag").alias("max_lag_seconds"),
        F.max("invoice_date").alias("newest_invoice"),
    )
    return daily_stats.join(
        exact_quantiles(lines_with_lag, ["load_date"], "lag", quantiles), "load_date"
    ).select(
        "load_date",
        "line_count",
        "late_lines",
        *quantiles,
        "max_lag_seconds",
        "newest_invoice",
    )
