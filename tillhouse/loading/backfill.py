"""Backfill missed daily loads in a single pass, with a separate batch for each run."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, date_add, lit, lpad, when

from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.dates import date_key, to_day, timestamp_literal, utc_now
from tillhouse.functions.text import SHOP_DATE_FORMATS, read_timestamp
from tillhouse.loading import rules
from tillhouse.loading.quarantine import write_quarantine_draft
from tillhouse.loading.runs import (
    SUCCESS,
    SUCCESS_NO_DATA,
    get_batches_by_status,
    delete_batches,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.scratch import materialize
from tillhouse.star.calendar import every_day

DAILY_RUN_HOUR = 8


def backfill_daily_loads(
    warehouse: Warehouse,
    export_df: DataFrame,
    source_file: str | None = None,
    run_hour: int = DAILY_RUN_HOUR,
    date_formats: Sequence[str] = SHOP_DATE_FORMATS,
) -> DataFrame:
    """Stage each export row under the first daily run after its invoice time, and return the new batch log rows.

    Runs already logged as successful are skipped. Partial output left for the other runs by an
    interrupted attempt is replaced, so the job is safe to rerun.
    """
    rules.require_export_columns(export_df)
    started_at = utc_now()
    batch_suffix = f"_{run_hour:02d}0000"
    daily_runs_df = warehouse.batch_log.read().filter(
        col("batch_id").endswith(batch_suffix)
    )
    completed_df = get_batches_by_status(daily_runs_df, SUCCESS, SUCCESS_NO_DATA)

    def filter_pending(df: DataFrame, run_day: Column) -> DataFrame:
        batch_id = concat(lpad(date_key(run_day), 8, "0"), lit(batch_suffix))
        return lookup_join(
            df.withColumn("batch_id", evaluate_once(batch_id)),
            completed_df,
            "batch_id",
            "left_anti",
        )

    valid_df = filter_pending(
        rules.get_valid_lines(
            rules.evaluate_rules(rules.deduplicate_export(export_df), date_formats)
        ),
        _run_day(run_hour),
    )
    valid_df = valid_df.withColumns(
        {"loaded_at": timestamp_literal(started_at), "source_file": lit(source_file)}
    )
    quarantined_df = filter_pending(
        rules.get_quarantined_rows(rules.evaluate_rules(export_df, date_formats)),
        _run_day(run_hour),
    )
    quarantined_df = quarantined_df.withColumn(
        "quarantined_at", timestamp_literal(started_at)
    )
    staging_draft, quarantine_draft, runs_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.draft(valid_df),
        lambda: write_quarantine_draft(warehouse, quarantined_df),
        lambda: filter_pending(
            _count_rows_per_run(export_df, run_hour, date_formats), col("date_value")
        ),
    )

    log_draft = warehouse.batch_log.draft(
        _build_log_entries(
            runs_df, staging_draft.read(), quarantine_draft.read(), started_at
        )
    )
    for draft in (staging_draft, quarantine_draft, log_draft):
        delete_batches(draft.table, runs_df.select("batch_id"))
        draft.rebased().append()
    return log_draft.read()


def _run_day(run_hour: int) -> Column:
    """Return the date of the first run strictly after ``sold_at``."""
    return date_add(to_day(col("sold_at") - timedelta(hours=run_hour)), 1)


def _count_rows_per_run(
    export_df: DataFrame, run_hour: int, date_formats: Sequence[str]
) -> DataFrame:
    """Return ``rows_extracted`` for every day from the first non-empty run to the last."""
    date_counts_df = (
        export_df.groupBy("invoice_date")
        .count()
        .withColumn("sold_at", read_timestamp("invoice_date", date_formats))
    )
    run_counts_df = materialize(
        date_counts_df.groupBy(_run_day(run_hour).alias("date_value")).agg(
            F.sum("count").alias("rows_extracted")
        )
    )
    return every_day(run_counts_df, col("date_value")).join(
        run_counts_df, "date_value", "left"
    )


def _build_log_entries(
    runs_df: DataFrame,
    staged_df: DataFrame,
    quarantined_df: DataFrame,
    started_at: datetime,
) -> DataFrame:
    """Build a batch log row for each run, with staged and quarantined counts taken from the written data."""
    for count_col, df in {
        "rows_loaded_staging": staged_df,
        "rows_quarantined": quarantined_df,
    }.items():
        runs_df = runs_df.join(
            df.groupBy("batch_id").agg(count("*").alias(count_col)), "batch_id", "left"
        )
    ended_at = utc_now()
    return runs_df.fillna(0).withColumns(
        {
            "batch_start": timestamp_literal(started_at),
            "batch_end": timestamp_literal(ended_at),
            "status": when(col("rows_extracted") > 0, SUCCESS).otherwise(
                SUCCESS_NO_DATA
            ),
            "execution_duration_seconds": lit(
                int((ended_at - started_at).total_seconds())
            ),
        }
    )
