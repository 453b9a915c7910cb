"""Full loads, incremental loads and failure recovery for the staging table."""

import logging
from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from tillhouse.functions.columns import only_if, sum_or_zero
from tillhouse.functions.dates import timestamp_literal, truncate_to_month
from tillhouse.functions.money import total_or_zero
from tillhouse.functions.text import SHOP_DATE_FORMATS, read_timestamp
from tillhouse.loading import rules
from tillhouse.loading.metrics import Tally, record_metrics, build_metric_aggregates
from tillhouse.loading.quarantine import write_quarantine_draft
from tillhouse.loading.runs import (
    SUCCESS,
    Run,
    get_batches_by_status,
    delete_batches,
    logged_run,
    get_unfinished_loads,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.reshape import union_by_name
from tillhouse.schemas import STAGED_LINES
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)


class Mode(StrEnum):
    """Whether a load overwrites staging, appends rows after the watermark, or appends all rows."""

    FULL = "full"
    INCREMENTAL = "incremental"
    APPEND = "append"


def watermark(staged: DataFrame, batch_log: DataFrame) -> datetime | None:
    """Return the latest invoice timestamp staged by a successful load, or None if there is none."""
    latest_per_batch = staged.groupBy("batch_id").agg(
        F.max("invoice_date").alias("latest")
    )
    return (
        latest_per_batch.join(get_batches_by_status(batch_log, SUCCESS), "batch_id")
        .agg(F.max("latest"))
        .first()[0]
    )


def filter_after_watermark(
    export: DataFrame,
    watermark_ts: datetime | None,
    date_forms: Sequence[str] = SHOP_DATE_FORMATS,
) -> DataFrame:
    """Return the export rows dated strictly after ``watermark_ts``, or all rows if it is None."""
    return (
        export
        if watermark_ts is None
        else export.filter(
            read_timestamp("invoice_date", date_forms) > timestamp_literal(watermark_ts)
        )
    )


def preview_incremental_load(
    export: DataFrame, watermark_ts: datetime | None
) -> DataFrame:
    """Return one row with the ``watermark`` and the number of export rows an incremental load would extract and skip."""
    is_new = (
        read_timestamp("invoice_date") > timestamp_literal(watermark_ts)
        if watermark_ts
        else lit(True)
    )
    date_counts = (
        export.groupBy("invoice_date")
        .count()
        .withColumn("is_new", coalesce(is_new, lit(False)))
    )
    return date_counts.agg(
        timestamp_literal(watermark_ts).alias("watermark"),
        sum_or_zero(only_if("is_new", "count")).alias("rows_to_extract"),
        sum_or_zero(only_if(~col("is_new"), "count")).alias("rows_skipped"),
    )


def load_export(
    warehouse: Warehouse,
    path: str,
    mode: Mode = Mode.FULL,
    date_forms: Sequence[str] = SHOP_DATE_FORMATS,
) -> DataFrame:
    """Load the Parquet export at ``path`` as a single logged batch, and return the staged lines."""
    with logged_run(warehouse) as run:
        return stage_export(
            run,
            warehouse.spark.read.parquet(path),
            mode,
            path.rstrip("/").rpartition("/")[2],
            date_forms,
        )


def stage_export(
    run: Run,
    export: DataFrame,
    mode: Mode = Mode.FULL,
    source_file: str | None = None,
    date_forms: Sequence[str] = SHOP_DATE_FORMATS,
) -> DataFrame:
    """Write an export's valid lines, quarantined rows and rule metrics, and return the staged lines.

    ``source_file`` is used when the export has no column of that name. Rule metrics are collected
    while the lines are written, so they need no extra scan.
    """
    warehouse, mode = run.warehouse, Mode(mode)
    rules.require_export_columns(export)
    watermark_ts = (
        watermark(warehouse.staging.read(), warehouse.batch_log.read())
        if mode is Mode.INCREMENTAL
        else None
    )

    # Observe in the write stage, where Spark counts each task's metrics only once even if the task is rerun.
    observation = Observation()
    evaluated = rules.evaluate_rules(
        rules.deduplicate_export(
            filter_after_watermark(export, watermark_ts, date_forms)
        ),
        date_forms,
    )
    lines = rules.get_valid_lines(
        evaluated.observe(observation, *build_metric_aggregates())
    ).withColumns(run.stamps())
    if "source_file" not in export.columns:
        lines = lines.withColumn("source_file", lit(source_file))
    quarantined_rows = filter_after_watermark(
        rules.get_quarantined_rows(rules.evaluate_rules(export, date_forms)),
        watermark_ts,
        date_forms,
    )
    quarantined_rows = quarantined_rows.withColumns(run.stamps("quarantined_at"))
    staging_draft, quarantine_draft = run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.draft(lines),
        lambda: write_quarantine_draft(warehouse, quarantined_rows),
    )

    staged = (
        staging_draft.replace(run.marks())
        if mode is Mode.FULL
        else staging_draft.append(run.marks())
    )
    quarantine_draft.append(run.marks())
    run.tally = Tally.from_counts(observation.get)
    record_metrics(warehouse, run.batch_id, run.tally)
    if unparseable_count := run.tally.removed[rules.UNPARSEABLE_DATE]:
        log.warning(
            "Batch %s dropped %d rows with no date in the forms %s",
            run.batch_id,
            unparseable_count,
            list(date_forms),
        )
    return staged


def remove_failed_batch_lines(
    warehouse: Warehouse, own_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Move lines from failed or killed batches to ``removed_lines``, and return the retained and removed lines.

    Follow this with an incremental load to recover from any failure. That load rewrites quarantined
    rows, rejects and metrics, so those are deleted too, even for batches that staged no lines.
    ``own_only`` skips batches that were not started as loads in this warehouse. This job is safe to
    interrupt and rerun: ``removed_lines`` records the staging version it has already archived lines from.
    """
    staged = warehouse.staging.read()
    staging_version = warehouse.staging.version().number
    failed_batches = get_unfinished_loads(warehouse)
    if not own_only:
        successful_batches = get_batches_by_status(
            warehouse.batch_log.read(), SUCCESS
        ).withColumn("succeeded", lit(True))
        batches = (
            staged.select("batch_id")
            .union(failed_batches)
            .distinct()
            .join(successful_batches, "batch_id", "left")
        )
        failed_batches = batches.filter(isnull("succeeded")).select("batch_id")
    failed_batches = materialize(failed_batches)
    retained_lines, removed_lines = (
        lookup_join(staged, failed_batches, "batch_id", how)
        for how in ("left_anti", "left_semi")
    )
    if failed_batches.isEmpty():
        return retained_lines, removed_lines
    for table in (
        warehouse.quarantine,
        warehouse.metrics,
        warehouse.table("csv_rejects"),
    ):
        delete_batches(table, failed_batches)
    if not removed_lines.isEmpty():
        archive_table = warehouse.table("removed_lines", STAGED_LINES)
        archive_draft, staging_draft = run_concurrently(
            warehouse.spark,
            lambda: archive_table.draft(removed_lines),
            lambda: warehouse.staging.draft(retained_lines),
        )
        if archive_table.mark("staging_version") != staging_version:
            archive_draft.append({"staging_version": staging_version})
        staging_draft.replace()
    return retained_lines, removed_lines


def build_restart_report(
    retained_lines: DataFrame, removed_lines: DataFrame, added_lines: DataFrame
) -> DataFrame:
    """Count the lines a restart retained, removed and added per invoice month, with the total amount now staged."""
    lines_by_status = {
        "kept": retained_lines,
        "removed": removed_lines,
        "added": added_lines,
    }
    lines = union_by_name(
        df.withColumn("part", lit(status)) for status, df in lines_by_status.items()
    )
    return lines.groupBy(truncate_to_month("invoice_date").alias("invoice_month")).agg(
        *(
            count_if(col("part") == status).alias(f"{status}_rows")
            for status in lines_by_status
        ),
        total_or_zero(only_if(col("part") != "removed", "line_total")).alias(
            "staged_total"
        ),
    )
