"""Fact table maintenance: migrating to monthly partitions and archiving old partitions."""

import logging
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
)

from tillhouse.functions.dates import shift_month
from tillhouse.functions.money import total
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.joins import filter_new_rows
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame
from tillhouse.star.calendar import DECLARED_PERIOD, Period
from tillhouse.star.fact import DECLARED_MONTHS
from tillhouse.star.views import with_month

log = logging.getLogger(__name__)

OUT_OF_RANGE = "out_of_range"
LIVE_MONTHS = 12

_MIGRATION_REPORT_COLUMNS = {
    "partition_name": "string",
    "row_count": "bigint",
    "distinct_sales_ids": "bigint",
    "revenue": "decimal(38,2)",
}


def migrate_to_monthly_partitions(
    warehouse: Warehouse, period: Period = DECLARED_PERIOD
) -> DataFrame:
    """Partition the fact table by month, move rows outside ``period`` to ``fact_rejects``, and reconcile row counts.

    Returns one row per declared month and one for the rejected rows, computed from the new files.
    The new layout is committed atomically after reconciliation; the old files are retained.
    The period is stored in the table metadata, so later out-of-range sales are rejected too.

    Source rows are counted and copied in a single pass. Rejected rows are read from the draft's out-of-range
    partitions, which are never committed.
    """
    source = warehouse.fact.read()
    rejects = warehouse.fact_rejects
    # Observe in the write stage, where Spark counts each task's metrics only once even if it is retried.
    observation = Observation()
    rebalanced = source.hint("rebalance", "sale_month").observe(
        observation, count("*").alias("rows")
    )
    draft, prior_reject_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.fact.draft(rebalanced, is_laid_out=True),
        lambda: (
            filter_new_rows(rejects.read(), source, "sales_key").count()
            if rejects.exists()
            else 0
        ),
    )
    rows_before = observation.get["rows"] + prior_reject_count
    in_range_draft = draft.only(month.isoformat() for month in period.months())
    out_of_range = draft.read().filter(~period.has_day(col("sale_month")))
    rejects_draft = rejects.draft(
        union_by_name(
            [rejects.read(), filter_new_rows(out_of_range, rejects.read(), "sales_key")]
        )
    )

    written = union_by_name([in_range_draft.read(), rejects_draft.read()])
    stats = written.groupBy("sale_month").agg(
        count("*"), count_distinct("sales_pk_id"), total("line_total")
    )
    stats_by_month = {month: metrics for month, *metrics in stats.collect()}
    report = [
        (
            f"{month:%Y_%m}" if month else OUT_OF_RANGE,
            *stats_by_month.get(month, (0, 0, 0)),
        )
        for month in [*period.months(), None]
    ]
    for partition_name, row_count, id_count, _ in report:
        if row_count != id_count:
            log.warning(
                "Partition %s holds %d rows but only %d sale ids",
                partition_name,
                row_count,
                id_count,
            )
    rows_after = sum(row_count for row_count, _, _ in stats_by_month.values())
    if rows_after != rows_before:
        log.warning("The migration read %d rows but wrote %d", rows_before, rows_after)

    rejects_draft.replace()
    in_range_draft.replace({DECLARED_MONTHS: str(period)})
    return literal_frame(warehouse.spark, _MIGRATION_REPORT_COLUMNS, report)


def archive_old_months(
    warehouse: Warehouse, live_months: int = LIVE_MONTHS
) -> DataFrame:
    """Archive all but the latest ``live_months`` calendar months and report each month's storage location.

    A partition is dropped from the live fact table only after its row count is verified in the new archive
    files. Each archive partition is merged with the live rows and overwritten in full, so retrying a
    failed run creates no duplicates.
    """
    live = warehouse.fact
    archive = warehouse.fact_archive
    live.ensure_partitioned()
    months = [date.fromisoformat(value) for value in live.partitions()]
    old_months = [
        month for month in months if month <= shift_month(months[-1], -live_months)
    ]
    if old_months:
        to_archive, archived = (
            table.read().filter(col("sale_month").isin(old_months))
            for table in (live, archive)
        )
        merged = to_archive.unionByName(
            filter_new_rows(archived, to_archive, "sales_pk_id")
        )
        observation = Observation()
        counts = (
            count_if(col("sale_month") == month).alias(month.isoformat())
            for month in old_months
        )
        draft = archive.draft(
            merged.hint("rebalance", "sale_month").observe(observation, *counts),
            is_laid_out=True,
        )
        expected_counts = {
            date.fromisoformat(month): row_count
            for month, row_count in observation.get.items()
        }
        if _count_rows_per_month(draft.read()) != expected_counts:
            raise RuntimeError(
                "The archived row counts differ from the live ones; nothing was moved"
            )
        draft.replace_partitions()
        live.drop_partitions(draft.partitions())

    return (
        summarize_sales_by_storage_location(warehouse)
        .filter("location != 'rejected'")
        .drop("guest_rows", "unique_customers")
    )


def summarize_sales_by_storage_location(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue and row, guest row and customer counts for the live, archive and reject fact tables."""
    locations = zip(("live", "archive", "rejected"), warehouse.fact_tables, strict=True)
    sales = union_by_name(
        with_month(table.read()).withColumn("location", lit(name))
        for name, table in locations
    )
    return sales.groupBy("sale_month", "location").agg(
        count("*").alias("row_count"),
        count_if("is_guest_purchase").alias("guest_rows"),
        count_distinct("customer_key").alias("unique_customers"),
        total("line_total").alias("revenue"),
    )


def partition_inventory(fact: DataFrame) -> DataFrame:
    """Return the row count, file count and bytes per month of a stored fact table, to find compaction candidates."""
    file = input_file_name().alias("file")
    sizes = fact.sparkSession.read.load(
        list(map(unquote, fact.inputFiles())), "binaryFile"
    ).select(file, "length")
    file_stats = (
        with_month(fact)
        .select("sale_month", file)
        .groupBy("sale_month", "file")
        .count()
        .join(sizes, "file")
    )
    return file_stats.groupBy("sale_month").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.sum("length").alias("stored_bytes"),
    )


def _count_rows_per_month(fact: DataFrame) -> dict[date, int]:
    return dict(fact.groupBy("sale_month").count().collect())
