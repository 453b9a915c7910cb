"""CLI command handlers. Each handler's docstring is used as its help text."""

import logging
from argparse import Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.analytics.sales import TimeRange, revenue_in_ranges
from tillhouse.loading import backfill as daily_runs
from tillhouse.loading import catch_up, deliveries, landing, quarantine, staging
from tillhouse.marts.refresh import refresh_marts, refresh_changed_months
from tillhouse.operators.merge import upsert_table
from tillhouse.plans import build as builds
from tillhouse.plans.reports import MODELS, run_report
from tillhouse.quality import audit, integrity, verification
from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources import csv_records
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.csv_files import read_csv_records
from tillhouse.sources.scratch import materialize
from tillhouse.star import dimensions, erasure, maintenance
from tillhouse.streaming import feeds, live
from tillhouse.streaming.runtime import read_parquet_stream

log = logging.getLogger(__name__)

# Maps each stream name to its job and the table that defines the schema of its input Parquet files.
STREAMS = {
    "staging": (feeds.feed_staging, "invoice_export"),
    "fact": (feeds.feed_fact, "staged_lines"),
    "customer-edits": (feeds.feed_customer_edits, "customer_edits"),
    "verdict-counts": (live.count_verdicts, "invoice_export"),
    "hourly-revenue": (live.track_hourly_revenue, "staged_lines"),
    "category-weeks": (live.track_category_weeks, "fact_lines"),
    "customer-tiers": (live.track_customer_tiers, "fact_lines"),
    "reversals": (live.watch_reversals, "fact_lines"),
}


class CommandFailed(Exception):
    """Raised when a command runs to completion but its result is a failure."""


def adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Register existing Parquet data as tables without copying it."""
    warehouse.adopt(args.folder, *args.tables)


def validate(warehouse: Warehouse, args: Namespace) -> None:
    """Validate delivered CSV files without loading them, and fail if any lacks a required column."""
    results = materialize(
        csv_records.validate_files(
            read_csv_records(warehouse.spark, args.source), args.encoding
        )
    )
    results.orderBy("accepted", "file_name").show(args.rows, truncate=False)
    if rejected_count := results.filter("NOT accepted").count():
        raise CommandFailed(f"Files that lack required columns: {rejected_count}")


def infer(warehouse: Warehouse, args: Namespace) -> None:
    """Infer and show the raw table schema of each delivered CSV file."""
    columns = csv_records.infer_schemas(
        read_csv_records(warehouse.spark, args.source), args.encoding
    )
    _write_or_show(columns.orderBy("file_name", "position"), args)


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Clean an export and load it into staging as one logged batch."""
    if args.format == "parquet":
        staging.load_export(warehouse, args.source, args.mode, args.date_forms)
    else:
        as_records = args.format == "records"
        deliveries.load_delivery(
            warehouse,
            args.source,
            args.mode,
            as_records,
            args.encoding,
            args.date_forms,
        )


def restart(warehouse: Warehouse, args: Namespace) -> None:
    """Remove staged lines left by failed or killed loads, then run an incremental load."""
    staging.remove_failed_batch_lines(warehouse)
    load(warehouse, args)


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load an export as one logged batch per daily run."""
    daily_runs.backfill_daily_loads(
        warehouse,
        _read_export(warehouse, args),
        args.source,
        args.hour,
        args.date_forms,
    )


def late(warehouse: Warehouse, args: Namespace) -> None:
    """Stage an export's back-dated lines that the warehouse has never held."""
    catch_up.stage_late_lines(
        warehouse, _read_export(warehouse, args), args.source, args.date_forms
    )


def redate(warehouse: Warehouse, args: Namespace) -> None:
    """Stage the rows that a load of this export dropped only because of their date format."""
    catch_up.stage_alternate_date_lines(
        warehouse, _read_export(warehouse, args), args.source, args.date_forms
    )


def land(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the raw table with an export, applying no business rules."""
    landing.load_raw_table(warehouse, _read_export(warehouse, args))


def recover(warehouse: Warehouse, args: Namespace) -> None:
    """Re-price quarantined rows for the next build or update."""
    quarantine.recover_quarantined(warehouse).groupBy("outcome").count().show()


def build(warehouse: Warehouse, args: Namespace) -> None:
    """Load an export, rebuild the star schema and the marts, and verify them."""
    builds.run_full_build(warehouse, partial(load, args=args), args.as_of, args.period)


def rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the star schema and the marts from staging."""
    builds.rebuild(warehouse, args.as_of)
    builds.compute_table_totals(warehouse).orderBy("table_name").show(truncate=False)


def update(warehouse: Warehouse, args: Namespace) -> None:
    """Merge staging into the existing star schema, and refresh the marts."""
    log.info("Appended %d sales", builds.update(warehouse, args.as_of).count())


def daily(warehouse: Warehouse, args: Namespace) -> None:
    """Load an export's new rows, merge them into the star schema, and refresh the marts."""
    log.info(
        "Appended %d sales",
        builds.run_daily_load(warehouse, partial(load, args=args), args.as_of).count(),
    )


def edit(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a Parquet table of account edits into the customer dimension."""
    dimensions.apply_customer_edits(
        warehouse, warehouse.spark.read.parquet(args.edits)
    ).groupBy("merge_action").count().show()


def upsert(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a Parquet table of changes into any table, matching on the given conflict columns."""
    changes = warehouse.spark.read.parquet(args.changes)
    if args.table not in dimensions.DIMENSIONS:
        upsert_table(
            warehouse.table(args.table),
            changes,
            args.on,
            args.newest_by,
            args.match_nulls,
        )
    elif args.match_nulls:
        raise CommandFailed(
            "A null names no row of a dimension, so --match-nulls doesn't apply"
        )
    else:
        dimensions.upsert_dimension(
            warehouse,
            dimensions.DIMENSIONS[args.table],
            changes,
            args.on,
            args.newest_by,
        )


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh all marts, or only the months of the monthly mart that have new fact rows."""
    if args.touched_months:
        refresh_changed_months(warehouse).select("year", "month", "new_lines").show()
        return
    results = refresh_marts(warehouse, args.as_of)
    for result in results:
        log.info("%s: %s in %.1f s, %s rows", *result)
    _fail_if_any(
        "Marts not refreshed", [result.view_name for result in results if result.failed]
    )


def verify(warehouse: Warehouse, args: Namespace) -> None:
    """Run all integrity checks and dimension audits, and fail unless they all pass."""
    checks = verification.verify(warehouse, args.period)
    for check in checks:
        log.info("%s: %s violations", check.check_name, check.violations)
    audits = audit.audit_dimensions(*warehouse.read(*builds.STAR_TABLES)).collect()
    for row in audits:
        log.info("%s", row.asDict())
    _fail_if_any(
        "Checks failed",
        [result[0] for result in (*checks, *audits) if not result.passed],
    )


def duplicates(warehouse: Warehouse, args: Namespace) -> None:
    """Store and show duplicates per table, the largest duplicate groups in staging, and the placeholder customers."""
    for section in verification.store_duplicate_report(warehouse):
        section.show(truncate=False)


def status(warehouse: Warehouse, args: Namespace) -> None:
    """Show the row count of every published table and the health check report."""
    table_names = warehouse.table_names()
    if not table_names:
        raise CommandFailed(f"No table has been published under {warehouse.root}")
    integrity.count_table_rows(
        dict(zip(table_names, warehouse.read(*table_names), strict=True))
    ).show(len(table_names), truncate=False)
    run_report(warehouse, "warehouse_health_check").show(vertical=True, truncate=False)


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a dashboard, quality report or analysis on the published tables."""
    _write_or_show(run_report(warehouse, args.name, args.as_of, args.reuse), args)


def revenue(warehouse: Warehouse, args: Namespace) -> None:
    """Compute the line count and revenue for a time range, scanning only those months of the fact table."""
    range_name = f"{args.start} to {args.end}"
    _write_or_show(
        revenue_in_ranges(
            warehouse.fact.read(),
            {range_name: TimeRange(args.start, args.end, args.include_end)},
        ),
        args,
    )


def model(warehouse: Warehouse, args: Namespace) -> None:
    """Fit and save a model, and show its results."""
    _write_or_show(MODELS[args.name](warehouse, args.as_of), args)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a Spark SQL query over the published tables."""
    warehouse.register_views()
    if args.months:
        for name in ("fact_lines", "fact_archive"):
            warehouse.table(name).read().filter(
                args.months.has_day(col("sale_month"))
            ).createOrReplaceTempView(name)
    _write_or_show(warehouse.spark.sql(args.query), args)


def migrate(warehouse: Warehouse, args: Namespace) -> None:
    """Partition an adopted fact table by month, storing rows outside the declared period separately."""
    maintenance.migrate_to_monthly_partitions(warehouse, args.period).show(
        len(args.period.months()) + 1
    )


def archive(warehouse: Warehouse, args: Namespace) -> None:
    """Move the fact table's old monthly partitions to the archive."""
    maintenance.archive_old_months(warehouse, args.live_months).groupBy("location").sum(
        "row_count"
    ).show()


def erase(warehouse: Warehouse, args: Namespace) -> None:
    """Erase closed accounts from the warehouse, keeping their sales as guest sales."""
    erasure.erase_closed_accounts(warehouse, args.as_of).groupBy().sum(
        "rows_changed"
    ).show()


def upkeep(warehouse: Warehouse, args: Namespace) -> None:
    """Migrate, archive, erase, update and archive again, then show where each month's sales are stored."""
    _write_or_show(
        builds.run_maintenance(
            warehouse, args.as_of, args.period, args.live_months
        ).orderBy("sale_month"),
        args,
    )


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the small files left in a table by repeated appends."""
    warehouse.table(args.table).compact()


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the data folders not referenced by the current version of any table."""
    for name in warehouse.table_names(with_bookkeeping=True):
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest each CSV file that arrives in a drop folder."""
    feeds.watch_drop_folder(
        warehouse, args.folder, every=args.every, **_batch_limit_options(args)
    ).awaitTermination()


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, table_name = STREAMS[args.name]
    input_stream = read_parquet_stream(
        warehouse.spark,
        args.folder,
        INPUT_TABLES[table_name],
        **_batch_limit_options(args),
    )
    job(warehouse, input_stream, args.every).awaitTermination()


def _read_export(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return warehouse.spark.read.parquet(args.source)
    records = deliveries.read_delivery(
        warehouse.spark, args.source, as_records=args.format == "records"
    )
    return deliveries.ingest_delivery(warehouse, records, args.encoding).drop(
        "file_name"
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _batch_limit_options(args: Namespace) -> dict[str, int]:
    return {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}


def _fail_if_any(message: str, failed_names: Sequence[str]) -> None:
    if failed_names:
        raise CommandFailed(f"{message}: {', '.join(failed_names)}")
