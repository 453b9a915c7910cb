"""Tests for load job outputs, batch logging, idempotency and crash recovery."""

import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    CrashingWarehouse,
    SimulatedCrash,
    row_multiset,
    export_row,
    populate_tables,
    create_dataframe,
    staged_row,
    values,
    write_table,
)
from tillhouse.functions.dates import utc_now
from tillhouse.loading import catch_up, staging
from tillhouse.loading.backfill import backfill_daily_loads
from tillhouse.loading.landing import load_raw_table
from tillhouse.loading.quarantine import quarantine_anomalies, recover_quarantined
from tillhouse.plans.build import read_pending_lines
from tillhouse.schemas import EXPORT_HEADERS, INVOICE_EXPORT

EXPORT = [
    export_row(),
    export_row(),
    export_row(invoice_no="1002", invoice_date="3/3/2011 8:00"),
    export_row(invoice_no="1003", quantity="0", description=None),
    export_row(invoice_no="1004", invoice_date="someday"),
    export_row(invoice_no=None),
]
LOG_COLUMNS = ("status", "rows_extracted", "rows_loaded_staging", "rows_quarantined")


@pytest.fixture
def export_path(tmp_path):
    return write_table(tmp_path, "invoice_export", EXPORT)


def log_entries(warehouse):
    return [
        tuple(row)
        for row in warehouse.batch_log.read()
        .orderBy("batch_id")
        .select(*LOG_COLUMNS)
        .collect()
    ]


def test_full_load_writes_all_outputs_with_same_batch_id(warehouse, export_path):
    staging.load_export(warehouse, export_path)

    (entry,) = warehouse.batch_log.read().collect()
    assert log_entries(warehouse) == [("SUCCESS", 6, 2, 1)]
    assert (
        entry.batch_id == f"{entry.batch_start:%Y%m%d_%H%M%S}"
        and entry.batch_start <= entry.batch_end <= utc_now()
    )
    assert row_multiset(
        warehouse.staging.read(), "batch_id", "loaded_at", "source_file"
    ) == {(entry.batch_id, entry.batch_start, "invoice_export.parquet"): 2}
    (quarantined_row,) = warehouse.quarantine.read().collect()
    assert (
        quarantined_row.batch_id == entry.batch_id
        and quarantined_row.dq_reason.startswith("AN002")
    )
    assert json.loads(quarantined_row.raw_row_json) == {
        EXPORT_HEADERS[column]: value for column, value in EXPORT[3].items()
    }
    assert row_multiset(warehouse.metrics.read(), "batch_id", "rows_processed") == {
        (entry.batch_id, n): 1 for n in (6, 5, 4, 3)
    }


def test_second_full_load_overwrites_staging_and_appends_to_audit_tables(
    warehouse, export_path
):
    for _ in range(2):
        staging.load_export(warehouse, export_path)
    assert values(warehouse.staging.read(), "invoice_no") == ["1001", "1002"]
    assert len(set(values(warehouse.batch_log.read(), "batch_id"))) == 2
    assert len(set(values(warehouse.quarantine.read(), "quarantine_id"))) == 2
    assert len(set(values(warehouse.metrics.read(), "metric_id"))) == 8


def test_missing_required_column_logs_failed_batch(spark, warehouse, tmp_path):
    create_dataframe(spark, INVOICE_EXPORT, EXPORT).drop("country").write.parquet(
        str(tmp_path / "short")
    )
    with pytest.raises(ValueError, match="country"):
        staging.load_export(warehouse, str(tmp_path / "short"))
    (entry,) = warehouse.batch_log.read().collect()
    assert entry.status == "FAILED" and "country" in entry.error_message
    assert not warehouse.staging.exists()


def test_row_counts_are_logged_when_all_rows_are_invalid(warehouse, tmp_path):
    staging.load_export(warehouse, write_table(tmp_path, "invoice_export", EXPORT[3:]))
    assert log_entries(warehouse) == [("SUCCESS", 3, 0, 1)]


def test_incremental_load_stages_only_rows_after_watermark(
    warehouse, export_path, tmp_path
):
    for _ in range(2):
        staging.load_export(warehouse, export_path, staging.Mode.INCREMENTAL)
    timestamps = {
        "late": "3/2/2011 9:00",
        "tied": "3/3/2011 8:00",
        "new": "3/3/2011 8:01",
    }
    write_table(
        tmp_path,
        "invoice_export",
        [
            export_row(invoice_no=invoice_no, invoice_date=ts)
            for invoice_no, ts in timestamps.items()
        ],
    )
    staging.load_export(warehouse, export_path, staging.Mode.INCREMENTAL)

    assert values(warehouse.staging.read(), "invoice_no") == ["1001", "1002", "NEW"]
    assert log_entries(warehouse) == [
        ("SUCCESS", 6, 2, 1),
        ("SUCCESS_NO_DATA", 0, 0, 0),
        ("SUCCESS", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "fatal_table", ["removed_lines", "staged_lines", "dq_quarantine", "batch_log"]
)
def test_restart_can_be_retried_after_crash(
    warehouse, export_path, tmp_path, fatal_table
):
    lines = [
        staged_row("GOOD", "2011-02-01"),
        staged_row("HALF", "2011-04-01", batch_id="killed"),
    ]
    write_table(tmp_path, "staged_lines", lines)
    write_table(tmp_path, "batch_log", [{"batch_id": "first", "status": "SUCCESS"}])
    warehouse.adopt(tmp_path, "staged_lines", "batch_log")

    def restart_load(target_warehouse):
        staging.remove_failed_batch_lines(target_warehouse)
        staging.load_export(target_warehouse, export_path, staging.Mode.INCREMENTAL)

    with pytest.raises(SimulatedCrash):
        restart_load(CrashingWarehouse(warehouse, fatal_table))
    restart_load(warehouse)

    assert values(warehouse.staging.read(), "invoice_no") == ["1001", "1002", "GOOD"]
    assert (
        values(warehouse.table("removed_lines").read(), "invoice_no").count("HALF") == 1
    )
    assert values(warehouse.quarantine.read(), "original_invoice_no") == ["1003"]


def test_retrying_crashed_load_with_no_staged_rows_does_not_duplicate_audit_records(
    spark, warehouse, tmp_path
):
    quarantine_anomalies(
        warehouse,
        create_dataframe(
            spark, INVOICE_EXPORT, [export_row(invoice_no="CAPTURED", quantity="0")]
        ),
    )
    path = write_table(tmp_path, "invoice_export", [export_row(quantity="0")])
    with pytest.raises(SimulatedCrash):
        staging.load_export(
            CrashingWarehouse(warehouse, "batch_log"), path, staging.Mode.INCREMENTAL
        )
    staging.remove_failed_batch_lines(warehouse)
    staging.load_export(warehouse, path, staging.Mode.INCREMENTAL)

    assert values(warehouse.quarantine.read(), "original_invoice_no") == [
        "1001",
        "CAPTURED",
    ]
    assert values(warehouse.metrics.read(), "rule_name") == ["quarantine_zero_quantity"]


def test_late_arriving_lines_are_staged_once_without_changing_watermark(
    spark, warehouse, export_path
):
    staging.load_export(warehouse, export_path)
    duplicate_key_row = export_row(
        invoice_no=" 1001", stock_code="ab01", description="OTHER", customer_id="9"
    )
    late_rows = [
        export_row(invoice_no="LATE"),
        export_row(invoice_no="LATE", description="OTHER"),
    ]
    export_df = create_dataframe(
        spark,
        INVOICE_EXPORT,
        [duplicate_key_row, *late_rows, export_row(invoice_date="3/3/2011 8:01")],
    )

    assert values(catch_up.stage_late_lines(warehouse, export_df), "invoice_no") == [
        "LATE",
        "LATE",
    ]
    assert catch_up.stage_late_lines(warehouse, export_df).count() == 0
    assert log_entries(warehouse)[1:] == [("SUCCESS", 3, 2, 0), ("SUCCESS", 3, 0, 0)]
    assert staging.watermark(
        warehouse.staging.read(), warehouse.batch_log.read()
    ) == datetime(2011, 3, 3, 8)


def test_alternate_date_formats_are_parsed_and_invalid_dates_are_counted(
    spark, warehouse
):
    valid_dates = {
        "2011-07-01": (datetime(2011, 7, 1), "iso"),
        " 2011-03-13T02:30\n": (datetime(2011, 3, 13, 2, 30), "iso"),
        "2012-02-29 23:59:59": (datetime(2012, 2, 29, 23, 59, 59), "iso"),
        "7/02/2011": (datetime(2011, 7, 2), "day_only"),
    }
    invalid_times = [
        "T24:00",
        " 9:00",
        "t09:00",
        "T09:00Z",
        " 09:00:60",
        " 09:00:00.5",
        "T",
        "  09:00",
    ]
    invalid_dates = [
        "2011-02-29",
        "0000-01-01",
        "2011-7-1",
        "13/1/2011",
        None,
        *(f"2011-07-01{time}" for time in invalid_times),
    ]
    rows = [
        export_row(invoice_date=raw_date)
        for raw_date in ["3/1/2011 9:30", *valid_dates, *invalid_dates]
    ]
    export_df = create_dataframe(spark, INVOICE_EXPORT, rows)

    assert row_multiset(
        catch_up.stage_alternate_date_lines(warehouse, export_df),
        "invoice_date",
        "date_form",
    ) == Counter(valid_dates.values())
    assert values(warehouse.metrics.read(), "rows_dropped") == [len(invalid_dates)]


@pytest.mark.parametrize("fatal_table", ["dq_quarantine", "batch_log"])
def test_backfill_loads_each_batch_once_across_retries(spark, warehouse, fatal_table):
    export_df = create_dataframe(spark, INVOICE_EXPORT, EXPORT)
    with pytest.raises(SimulatedCrash):
        backfill_daily_loads(CrashingWarehouse(warehouse, fatal_table), export_df)
    assert backfill_daily_loads(warehouse, export_df).count() == 3
    assert backfill_daily_loads(warehouse, export_df).count() == 0

    assert values(warehouse.staging.read(), "batch_id") == [
        "20110302_080000",
        "20110304_080000",
    ]
    assert values(warehouse.quarantine.read(), "batch_id") == ["20110302_080000"]
    assert log_entries(warehouse) == [
        ("SUCCESS", 4, 1, 1),
        ("SUCCESS_NO_DATA", 0, 0, 0),
        ("SUCCESS", 1, 1, 0),
    ]


def test_landing_normalizes_column_names_infers_types_and_counts_dropped_rows(
    spark, warehouse
):
    headers = ["Box No", "Net-Price", "Paid", "Ship Date", "Note"]
    duplicate_row = ["1", "2.50", "true", "3/1/2011 9:30", "7"]
    raw_rows = [
        duplicate_row,
        duplicate_row,
        [" 2", " ", "FALSE", "soon", "x"],
        ["", " ", None, None, None],
    ]
    source_df = create_dataframe(
        spark,
        dict.fromkeys(headers, "string"),
        [dict(zip(headers, row, strict=True)) for row in raw_rows],
    )
    result = load_raw_table(warehouse, source_df)

    assert result.rows_removed == 2
    assert result.column_types == {
        "box_no": "bigint",
        "net_price": "numeric",
        "paid": "boolean",
        "ship_date": "timestamp",
        "note": "text",
    }
    assert row_multiset(result.stored, *result.column_types) == Counter(
        [
            (1, Decimal("2.5"), True, datetime(2011, 3, 1, 9, 30), "7"),
            (2, None, False, None, "x"),
        ]
    )
    assert {"batch_id", "loaded_at"} < set(result.stored.columns)
    assert row_multiset(
        load_raw_table(warehouse, result.texts()).texts()
    ) == row_multiset(result.texts())


def test_recovered_rows_are_queued_once_for_next_build_and_remain_in_quarantine(
    spark, warehouse
):
    export_rows = [
        export_row(unit_price="-3"),
        export_row(unit_price="-3", stock_code="ZZ"),
        export_row(quantity="0"),
    ]
    quarantined_rows = row_multiset(
        quarantine_anomalies(
            warehouse, create_dataframe(spark, INVOICE_EXPORT, export_rows)
        )
    )
    populate_tables(
        warehouse,
        dim_product=[
            {"product_key": 1, "stock_code": "AB01", "avg_unit_price": Decimal("1.25")}
        ],
    )
    for _ in range(2):
        assert values(recover_quarantined(warehouse), "outcome") == [
            "no_price",
            "other_rule",
            "recovered",
        ]

    assert row_multiset(
        read_pending_lines(warehouse), "line_total", "is_valid_sale"
    ) == {(Decimal("2.50"), True): 1}
    assert row_multiset(warehouse.quarantine.read()) == quarantined_rows
