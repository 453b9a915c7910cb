"""Tests for end-to-end warehouse builds and post-build verification."""

from datetime import date
from functools import partial
from hashlib import md5
from pathlib import Path

import pytest

from tests.helpers import (
    CrashingWarehouse,
    SimulatedCrash,
    row_multiset,
    export_row,
    fact_row,
    populate_tables,
    staged_row,
    write_table,
)
from tillhouse.loading.staging import load_export
from tillhouse.plans import build
from tillhouse.quality.verification import verify
from tillhouse.sources.catalog import Warehouse

AS_OF = date(2012, 1, 1)


def test_full_build_reports_status_and_only_warns_on_failed_checks(
    warehouse, tmp_path, caplog
):
    path = write_table(
        tmp_path,
        "invoice_export",
        [export_row(), export_row(invoice_date="1/1/2012 9:00")],
    )
    report = build.run_full_build(warehouse, partial(load_export, path=path), AS_OF)

    assert (report.before, report.after) == (
        build.Status(0, 0, 0),
        build.Status(tables=8, marts=6, fact_rows=2),
    )
    assert [check for check in report.checks if not check.passed] == [
        ("orphaned_dates", 1, False)
    ]
    assert "Check orphaned_dates failed with 1 violations" in caplog.messages


def test_full_build_aborts_when_load_fails(warehouse, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        build.run_full_build(
            warehouse, partial(load_export, path=str(tmp_path / "nothing"))
        )
    assert warehouse.table_names() == ["batch_log"]


def test_incremental_update_retried_after_crash_matches_full_rebuild(
    spark, warehouse, tmp_path
):
    first_batch = [
        staged_row("1", "2011-03-01"),
        staged_row("2", "2011-04-01", customer_id=None),
    ]
    row_with_new_keys = staged_row(
        "3", "2011-04-09", 5, stock_code="NEW", customer_id=9
    )
    second_batch = [
        first_batch[1],
        row_with_new_keys,
        staged_row("C4", "2011-05-02", -1),
    ]
    populate_tables(warehouse, staged_lines=first_batch)
    build.rebuild(warehouse, AS_OF)
    march_files = {
        name for name in warehouse.fact.read().inputFiles() if "2011-03" in name
    }
    populate_tables(warehouse, staged_lines=second_batch)
    with pytest.raises(SimulatedCrash):
        build.update(CrashingWarehouse(warehouse, "fact_lines"), AS_OF)
    with pytest.raises(RuntimeError, match="mart_daily_trend FAILED"):
        build.update(CrashingWarehouse(warehouse, "mart_daily_trend"), AS_OF)
    assert build.update(warehouse, AS_OF).count() == 0

    reference_warehouse = Warehouse(spark, str(tmp_path / "at_once"))
    populate_tables(reference_warehouse, staged_lines=first_batch + second_batch)
    build.rebuild(reference_warehouse, AS_OF)
    for name in (
        "dim_date",
        "mart_monthly_summary",
        "mart_daily_trend",
        "mart_country_performance",
    ):
        assert row_multiset(warehouse.table(name).read()) == row_multiset(
            reference_warehouse.table(name).read()
        )
    assert march_files < set(warehouse.fact.read().inputFiles())
    assert all(check.passed for check in verify(warehouse))


def test_unreadable_table_fails_only_its_own_checks(warehouse, small_tables, tmp_path):
    warehouse.adopt(small_tables, "fact_lines", "dim_product", "dim_customer").adopt(
        tmp_path, "staged_lines"
    )
    checks = {check.check_name: check for check in verify(warehouse)}
    assert len(checks) == 12
    assert checks["null_invoice"] == ("null_invoice", None, False)
    assert checks["repeated_sales_ids"] == ("repeated_sales_ids", 0, True)


def test_fact_table_stores_ids_compactly_and_verify_counts_duplicates(warehouse):
    ids = [md5(str(n % 9997).encode()).hexdigest() for n in range(10_000)]
    populate_tables(
        warehouse,
        fact_lines=[
            fact_row(n, "2010-01-05", sales_pk_id=sale_id)
            for n, sale_id in enumerate(ids)
        ],
    )
    assert sum(
        path.stat().st_size for path in Path(warehouse.fact.path).rglob("*.parquet")
    ) < 0.8 * len("".join(ids))
    assert ("repeated_sales_ids", 3, False) in verify(warehouse)
