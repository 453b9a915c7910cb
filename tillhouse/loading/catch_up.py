"""Stage export rows that regular loads skip: late-arriving rows and rows with alternate date formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions.dates import timestamp_literal, format_timestamp
from tillhouse.functions.keys import sale_id_hash
from tillhouse.functions.text import SHOP_DATE_FORMATS, read_timestamp
from tillhouse.loading import rules
from tillhouse.loading.metrics import record_metrics, compute_export_metrics
from tillhouse.loading.quarantine import write_quarantine_draft
from tillhouse.loading.runs import SUCCESS, get_batches_by_status, logged_run
from tillhouse.loading.staging import Mode, stage_export, watermark
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import lookup_join, filter_new_rows
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.scratch import materialize
from tillhouse.star import known_sales

ALTERNATE_DATE_FORMATS = ("iso", "day_only")


def stage_late_lines(
    warehouse: Warehouse,
    export: DataFrame,
    source_file: str | None = None,
    date_forms: Sequence[str] = SHOP_DATE_FORMATS,
) -> DataFrame:
    """Append lines dated at or before the watermark that are neither in the fact table nor successfully staged.

    Sales are matched by sale ID, so a different description or customer does not make a sale new, and
    a rerun appends no lines. Without a watermark, no line counts as late. Returns the appended lines.
    """
    with logged_run(warehouse) as run:
        rules.require_export_columns(export)
        watermark_ts = watermark(warehouse.staging.read(), warehouse.batch_log.read())
        late_rows = materialize(
            export.filter(
                read_timestamp("invoice_date", date_forms)
                <= timestamp_literal(watermark_ts)
            )
        )
        lines = rules.get_valid_lines(
            rules.evaluate_rules(rules.deduplicate_export(late_rows), date_forms)
        )
        lines = materialize(
            lines.withColumns({"sales_pk_id": sale_id_hash(), **run.stamps()})
        )
        new_lines = filter_new_rows(
            lines, _get_loaded_sale_ids(warehouse, lines), "sales_pk_id"
        ).withColumn("source_file", lit(source_file))
        quarantined_rows = rules.get_quarantined_rows(
            rules.evaluate_rules(late_rows, date_forms)
        ).withColumns(run.stamps("quarantined_at"))
        staging_draft, quarantine_draft, run.tally = run_concurrently(
            warehouse.spark,
            lambda: warehouse.staging.draft(new_lines),
            lambda: write_quarantine_draft(warehouse, quarantined_rows),
            lambda: compute_export_metrics(late_rows, date_forms),
        )
        appended = staging_draft.append(run.marks())
        quarantine_draft.append(run.marks())
        record_metrics(warehouse, run.batch_id, run.tally)
        run.already_loaded = run.tally.loaded - appended.count()
        return appended


def stage_alternate_date_lines(
    warehouse: Warehouse,
    export: DataFrame,
    source_file: str | None = None,
    date_forms: Sequence[str] = ALTERNATE_DATE_FORMATS,
) -> DataFrame:
    """Append rows whose date matches one of ``date_forms`` but not the shop's format, and return the staged lines.

    Run this once, after the export's regular load; the two loads stage disjoint rows. The number of
    rows whose date is still unparseable is recorded in the batch metrics and logged as a warning.
    """
    with logged_run(warehouse) as run:
        rules.require_export_columns(export)
        return stage_export(
            run,
            export.filter(read_timestamp("invoice_date").isNull()),
            Mode.APPEND,
            source_file,
            date_forms,
        )


def _get_loaded_sale_ids(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the sale IDs in the fact table or in successful staging batches that could match ``lines``.

    A sale ID includes the timestamp to the second, so only staged lines with a matching second are hashed.
    """
    invoice_second = format_timestamp("invoice_date").alias("second")
    candidate_seconds = lines.select(invoice_second).distinct()
    staged = lookup_join(
        warehouse.staging.read().select("*", invoice_second),
        candidate_seconds,
        "second",
        "left_semi",
    )
    staged = lookup_join(
        staged,
        get_batches_by_status(warehouse.batch_log.read(), SUCCESS),
        "batch_id",
        "left_semi",
    )
    return known_sales.look_up(warehouse, lines).ids.union(
        staged.select(sale_id_hash())
    )
