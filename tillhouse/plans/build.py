"""Full builds and incremental updates of a warehouse.

A failing step raises its exception, so later steps don't run. Every step is idempotent, so an
interrupted job can be resumed by rerunning it.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillhouse.functions.columns import sum_or_zero
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.loading.quarantine import recovered_lines
from tillhouse.loading.staging import remove_failed_batch_lines
from tillhouse.marts.refresh import MARTS, MONTHLY, publish_marts
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.reshape import union_by_name
from tillhouse.quality.verification import Check, verify
from tillhouse.schemas import STAGED_LINES
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame
from tillhouse.star import calendar, dimensions, erasure, fact, maintenance

log = logging.getLogger(__name__)

STAR_TABLES = ("dim_date", "dim_product", "dim_customer", "fact_lines")

_REVENUE_COLUMNS = {
    "staged_lines": "line_total",
    "dim_customer": "total_revenue",
    "fact_lines": "line_total",
}


@dataclass(frozen=True)
class Status:
    """Counts of a warehouse's tables, marts and fact rows."""

    tables: int
    marts: int
    fact_rows: int

    @classmethod
    def of(cls, warehouse: Warehouse, fact_rows: int | None = None) -> "Status":
        """Return the current status, counting the fact table unless ``fact_rows`` is given."""
        table_names = warehouse.table_names()
        mart_count = sum(mart.name in table_names for mart in MARTS)
        if fact_rows is None:
            fact_rows = (
                warehouse.fact.read().count() if "fact_lines" in table_names else 0
            )
        return cls(len(table_names) - mart_count, mart_count, fact_rows)


@dataclass(frozen=True)
class BuildReport:
    """Warehouse status before and after a full build, with the quality check results."""

    before: Status
    after: Status
    checks: list[Check]


def read_pending_lines(warehouse: Warehouse) -> DataFrame:
    """Read the lines to load into the star schema: staged lines plus those recovered from quarantine."""
    return union_by_name(
        table.read().select(*STAGED_LINES)
        for table in (warehouse.staging, recovered_lines(warehouse))
    )


def rebuild(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Rebuild the dimensions, fact table and marts from the pending lines."""
    fact.build_star(warehouse, read_pending_lines(warehouse))
    publish_marts(warehouse, as_of)


def run_full_build(
    warehouse: Warehouse,
    load: Callable[[Warehouse], object],
    as_of: date | None = None,
    period: calendar.Period = calendar.DECLARED_PERIOD,
) -> BuildReport:
    """Run ``load`` to populate staging, then rebuild and verify the warehouse. Failed checks only log warnings."""
    before = Status.of(warehouse)
    log.info("Before the build: %s", before)
    load(warehouse)
    fact.build_star(warehouse, read_pending_lines(warehouse))
    _, checks = run_concurrently(
        warehouse.spark,
        lambda: publish_marts(warehouse, as_of),
        lambda: verify(warehouse, period),
    )
    for check in checks:
        if not check.passed:
            log.warning(
                "Check %s failed with %s violations", check.check_name, check.violations
            )
    # Reuse the counts in the refreshed monthly mart to avoid rescanning the fact table.
    fact_rows = (
        warehouse.table(MONTHLY.name)
        .read()
        .agg(sum_or_zero("total_line_items"))
        .first()[0]
    )
    after = Status.of(warehouse, fact_rows)
    log.info("After the build: %s", after)
    return BuildReport(before, after, checks)


def update(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Merge the pending lines into the existing star schema, refresh the marts, and return the new fact rows."""
    new_facts = _merge_pending_lines(warehouse)
    publish_marts(warehouse, as_of)
    return new_facts


def append_pending_sales(warehouse: Warehouse) -> DataFrame:
    """Append new sales from the pending lines to the fact table, and return them.

    Processes only lines appended since the last call and lines whose product was still unknown
    at that time. If older lines have changed since then, all lines are reprocessed.
    """
    unresolved = warehouse.table("_unresolved_lines", STAGED_LINES)
    sources = {
        "staged_lines": warehouse.staging,
        "recovered_lines": recovered_lines(warehouse),
    }
    versions = {name: table.version().number for name, table in sources.items()}
    increments = [
        table.appended_since(unresolved.mark(name)) for name, table in sources.items()
    ]
    if any(df is None for df in increments):
        lines = read_pending_lines(warehouse)
    else:
        lines = union_by_name(
            df.select(*STAGED_LINES) for df in (unresolved.read(), *increments)
        )
    new_facts, unresolved_draft = run_concurrently(
        warehouse.spark,
        lambda: fact.append_new_sales(warehouse, lines),
        lambda: unresolved.draft(
            fact.of_unknown_products(lines, warehouse.dim_product.read()).hint(
                "rebalance"
            )
        ),
    )
    unresolved_draft.replace(versions)
    return new_facts


def run_daily_load(
    warehouse: Warehouse, load: Callable[[Warehouse], object], as_of: date | None = None
) -> DataFrame:
    """Run an incremental ``load`` and then an update, and return the new fact rows.

    Partial writes from this warehouse's earlier loads are removed first, so an interrupted run is safe to retry.
    """
    remove_failed_batch_lines(warehouse, own_only=True)
    load(warehouse)
    return update(warehouse, as_of)


def run_maintenance(
    warehouse: Warehouse,
    as_of: date | None = None,
    period: calendar.Period = calendar.DECLARED_PERIOD,
    live_months: int = maintenance.LIVE_MONTHS,
) -> DataFrame:
    """Migrate, archive, erase closed accounts, update and archive again; return monthly sales by storage location."""
    maintenance.migrate_to_monthly_partitions(warehouse, period)
    maintenance.archive_old_months(warehouse, live_months)
    erasure.erase_closed_accounts(warehouse, as_of)
    _merge_pending_lines(warehouse)
    maintenance.archive_old_months(warehouse, live_months)
    publish_marts(warehouse, as_of)
    return maintenance.summarize_sales_by_storage_location(warehouse)


def compute_table_totals(
    warehouse: Warehouse, tables: Sequence[str] = STAR_TABLES
) -> DataFrame:
    """Compute the row count and revenue of the given tables and every mart from their stored data."""
    revenue_cols = {name: _REVENUE_COLUMNS.get(name) for name in tables} | {
        mart.name: mart.revenue for mart in MARTS
    }
    table_dfs = [
        warehouse.table(name)
        .read()
        .selectExpr(
            f"'{name}' AS table_name",
            "true AS is_row",
            f"CAST({revenue or 'NULL'} AS {TOTAL_TYPE}) AS revenue",
        )
        for name, revenue in revenue_cols.items()
    ]
    table_names_df = literal_frame(
        warehouse.spark, {"table_name": "string"}, [[name] for name in revenue_cols]
    )
    return (
        union_by_name([*table_dfs, table_names_df])
        .groupBy("table_name")
        .agg(count("is_row").alias("row_count"), total("revenue").alias("revenue"))
    )


def compute_monthly_growth(updated_fact: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return each month's previous and added fact row counts, with its current revenue and distinct customers."""
    month = truncate_to_month("invoice_timestamp").alias("sale_month")
    monthly_totals = updated_fact.groupBy(month).agg(
        count("*").alias("rows"),
        total("line_total").alias("total_revenue"),
        count_distinct("customer_key").alias("unique_customers"),
    )
    rows_added = coalesce("count", lit(0))
    return monthly_totals.join(
        new_facts.groupBy(month).count(), "sale_month", "left"
    ).select(
        "sale_month",
        (col("rows") - rows_added).alias("rows_before"),
        rows_added.alias("rows_added"),
        "total_revenue",
        "unique_customers",
    )


def _merge_pending_lines(warehouse: Warehouse) -> DataFrame:
    """Merge the pending lines into the star schema, publishing dimensions first to preserve referential integrity."""
    lines = read_pending_lines(warehouse)
    run_concurrently(
        warehouse.spark,
        warehouse.fact.ensure_partitioned,
        lambda: calendar.extend_dates(warehouse, lines),
        lambda: dimensions.upsert_products(warehouse, lines),
        lambda: dimensions.upsert_customers(warehouse, lines),
    )
    return append_pending_sales(warehouse)
