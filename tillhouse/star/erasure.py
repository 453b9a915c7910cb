"""Erasure of closed accounts from every table that a later job could restore them from."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.text import read_customer_id
from tillhouse.loading.rules import raw_row_json
from tillhouse.marts.refresh import MARTS, publish_marts
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import get_key_high_water_mark
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.star.fact import guest_key
from tillhouse.star.maintenance import summarize_sales_by_storage_location
from tillhouse.star.views import with_month

_LINE_TABLES = ("staged_lines", "recovered_lines", "removed_lines", "_unresolved_lines")


def erase_closed_accounts(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Delete closed accounts, reassign their sales to the guest, and return monthly metrics for the live fact table.

    Covers the live, archive and reject fact tables, pending and quarantined lines, and any published
    marts. Only affected partitions and tables are rewritten. The dimension is updated last, so a
    failed run leaves no orphaned foreign keys and a retry can still identify the accounts to erase.
    """
    customers = warehouse.dim_customer.read()
    is_closed = col("is_active").eqNullSafe(False) & ~col("is_guest")
    closed = customers.filter(is_closed).withColumn("is_erased", lit(True))
    guest_customer_key = guest_key(customers)
    closed_keys, closed_ids = (
        closed.select(name, "is_erased").distinct()
        for name in ("customer_key", "customer_id")
    )
    # Materialize the keys because each fact table joins to them twice.
    closed_keys = materialize(closed_keys)

    counts, *_ = [
        _reassign_to_guest(table, closed_keys, guest_customer_key)
        for table in warehouse.fact_tables
    ]
    guest_updates = {
        "customer_id": _replace_if_erased("customer_id"),
        "is_guest_purchase": _is_guest_after_erasure(),
    }
    for name in _LINE_TABLES:
        _erase_ids(warehouse.table(name), closed_ids, col("customer_id"), guest_updates)
    original_id_col = "original_customer_id"
    id_update = {original_id_col: _replace_if_erased(original_id_col)}
    json_update = {
        "raw_row_json": _replace_if_erased("raw_row_json", raw_row_json("original_"))
    }
    _erase_ids(
        warehouse.quarantine,
        closed_ids,
        read_customer_id(original_id_col),
        id_update,
        json_update,
    )
    publish_marts(
        warehouse,
        as_of,
        [mart for mart in MARTS if warehouse.table(mart.name).exists()],
    )
    # Store the high-water mark so that an erased account's surrogate key is never reused.
    marks = {
        "customer_key": get_key_high_water_mark("customer_key", warehouse.dim_customer)
    }
    warehouse.dim_customer.replace(customers.filter(~is_closed), marks)

    changes = literal_frame(
        warehouse.spark,
        {"sale_month": "date", "rows_changed": "bigint"},
        counts.items(),
    )
    live_summary = summarize_sales_by_storage_location(warehouse).filter(
        "location = 'live'"
    )
    report = live_summary.join(changes, "sale_month", "left").fillna(
        {"rows_changed": 0}
    )
    return report.select(
        "sale_month",
        "row_count",
        "rows_changed",
        "guest_rows",
        "unique_customers",
        "revenue",
    )


def _replace_if_erased(column_name: str, replacement: object = None) -> Column:
    return when(col("is_erased"), replacement).otherwise(col(column_name))


def _is_guest_after_erasure() -> Column:
    return _replace_if_erased("is_guest_purchase", True)


def _reassign_to_guest(
    table: Table, accounts: DataFrame, guest_customer_key: int | None
) -> dict[date, int]:
    """Reassign the accounts' fact rows to the guest and return the number of updated rows per month."""
    if not table.exists():
        return {}
    customer_counts = (
        with_month(table.read()).groupBy("sale_month", "customer_key").count()
    )
    month_counts = dict(
        customer_counts.join(accounts, "customer_key")
        .groupBy("sale_month")
        .sum("count")
        .collect()
    )
    updates = {
        "customer_key": _replace_if_erased("customer_key", guest_customer_key),
        "is_guest_purchase": _is_guest_after_erasure(),
    }
    table.rewrite(
        list(month_counts),
        lambda df: lookup_join(df, accounts, "customer_key", "left").withColumns(
            updates
        ),
    )
    return month_counts


def _erase_ids(
    table: Table, accounts: DataFrame, customer_id: Column, *updates: dict[str, Column]
) -> None:
    """Apply the column updates in order to a line-level table, if any of its rows belong to the accounts."""
    if not table.exists():
        return
    df = lookup_join(
        table.read().withColumn("customer_id", customer_id),
        accounts,
        "customer_id",
        "left",
    )
    if not df.filter("is_erased").isEmpty():
        for update in updates:
            df = df.withColumns(update)
        table.replace(df)
