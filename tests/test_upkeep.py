"""Test that successive jobs on one warehouse preserve each other's changes and that batches prune unrelated months."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from tests.helpers import (
    CrashingWarehouse,
    SimulatedCrash,
    row_multiset,
    damage,
    export_row,
    fact_row,
    populate_tables,
    create_dataframe,
    staged_row,
    values,
    write_table,
)
from tillhouse.loading.quarantine import recover_quarantined
from tillhouse.loading.staging import Mode, load_export
from tillhouse.plans import build
from tillhouse.quality.audit import audit_warehouse
from tillhouse.schemas import CUSTOMER_EDITS, STAGED_LINES
from tillhouse.star import dimensions, erasure

AS_OF = date(2012, 1, 1)


def invoices_by_table(warehouse):
    return [values(table.read(), "invoice_no") for table in warehouse.fact_tables]


def test_later_jobs_do_not_restore_erased_customer(spark, warehouse, tmp_path):
    rows_to_erase = [
        export_row(invoice_no=invoice, customer_id="88", unit_price=price)
        for invoice, price in (("2", "1"), ("3", "-1"))
    ]
    path = write_table(
        tmp_path, "invoice_export", [export_row(invoice_no="1"), *rows_to_erase]
    )
    build.run_full_build(warehouse, partial(load_export, path=path), AS_OF)
    closure_edit = {
        "edit_id": 1,
        "customer_id": 88,
        "is_active": False,
        "edited_at": datetime(2011, 4, 1),
    }
    dimensions.apply_customer_edits(
        warehouse,
        create_dataframe(spark, CUSTOMER_EDITS, [closure_edit]),
        as_patch=True,
    )

    erasure.erase_closed_accounts(warehouse, AS_OF)
    assert values(warehouse.table("mart_customer_segments").read(), "customer_id") == [
        7
    ]
    recover_quarantined(warehouse)
    build.update(warehouse, AS_OF)

    assert values(warehouse.dim_customer.read(), "customer_id") == [None, 7]
    assert values(warehouse.fact.read().filter("is_guest_purchase"), "invoice_no") == [
        "2",
        "3",
    ]
    assert "88" not in warehouse.quarantine.read().first().raw_row_json


def test_maintenance_is_idempotent(warehouse, small_tables):
    warehouse.adopt(
        small_tables, "staged_lines", "fact_lines", "dim_product", "dim_customer"
    )
    first_result = row_multiset(build.run_maintenance(warehouse, AS_OF))
    fact_rows = [row_multiset(table.read()) for table in warehouse.fact_tables]
    assert row_multiset(build.run_maintenance(warehouse, AS_OF)) == first_result
    assert [row_multiset(table.read()) for table in warehouse.fact_tables] == fact_rows


def test_daily_load_can_be_retried_after_crash(warehouse, tmp_path):
    populate_tables(warehouse, staged_lines=[staged_row("UNLOGGED", "2011-02-01")])
    path = write_table(
        tmp_path, "invoice_export", [export_row(), export_row(quantity="0")]
    )
    load = partial(load_export, path=path, mode=Mode.INCREMENTAL)
    with pytest.raises(SimulatedCrash):
        build.run_daily_load(CrashingWarehouse(warehouse, "batch_log"), load, AS_OF)
    assert not warehouse.fact.exists()

    assert [build.run_daily_load(warehouse, load, AS_OF).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert values(warehouse.staging.read(), "invoice_no") == ["1001", "UNLOGGED"]
    assert warehouse.quarantine.read().count() == 1


def test_incremental_append_processes_only_new_lines_and_late_arriving_products(
    spark, warehouse, tmp_path
):
    write_table(tmp_path, "fact_lines", [fact_row(1, "2010-01-05")])
    warehouse.adopt(tmp_path, "fact_lines").fact.ensure_partitioned()
    first_batch = [
        staged_row("A", "2011-03-01"),
        staged_row("WAITING", "2011-04-01", -1, stock_code="NEW"),
    ]
    products = [
        {"product_key": 1, "stock_code": "AB01"},
        {"product_key": 2, "stock_code": "NEW"},
    ]
    populate_tables(warehouse, staged_lines=first_batch, dim_product=products[:1])
    assert values(build.append_pending_sales(warehouse), "invoice_no") == ["A"]

    damage(Path(warehouse.fact.path).glob("data/*/sale_month=2010-01-01/*.parquet"))
    damage(Path(warehouse.staging.path).glob("data/*/*.parquet"))
    populate_tables(warehouse, dim_product=products)
    warehouse.staging.append(
        create_dataframe(
            spark, STAGED_LINES, [first_batch[0], staged_row("LATE", "2010-02-01")]
        )
    )
    assert values(build.append_pending_sales(warehouse), "invoice_no") == [
        "LATE",
        "WAITING",
    ]
    assert build.append_pending_sales(warehouse).count() == 0
