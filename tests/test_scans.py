"""Tests for scan counts on large tables, and that shared scans handle edge cases the same way as separate scans."""

from collections import Counter
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    row_multiset,
    counting_scans,
    customer_row,
    export_row,
    fact_row,
    populate_tables,
    values,
    watching_writes,
    write_table,
)
from tillhouse.loading.staging import load_export
from tillhouse.operators import spreading
from tillhouse.plans import build
from tillhouse.quality.integrity import orphan_keys
from tillhouse.schemas import INVOICE_EXPORT, STAGED_LINES
from tillhouse.sources.tables import Draft
from tillhouse.star import erasure, maintenance
from tillhouse.streaming.feeds import feed_staging
from tillhouse.streaming.runtime import read_parquet_stream

AS_OF = date(2012, 1, 1)
PRODUCTS = [{"product_key": 1, "stock_code": "AB01"}]
CUSTOMERS = [customer_row(1, None), customer_row(2, 7)]


def test_full_build_scans_fact_table_twice_excluding_marts(spark, warehouse, tmp_path):
    rows = [
        export_row(),
        export_row(),
        export_row(invoice_no=None),
        export_row(invoice_no="C2", quantity="-1"),
    ]
    path = write_table(tmp_path, "invoice_export", rows)
    with counting_scans(spark) as scan_counts:
        report = build.run_full_build(warehouse, partial(load_export, path=path), AS_OF)
    assert report.after.fact_rows == warehouse.fact.read().count() == 2
    assert scan_counts["fact_lines"] == 7 + 2


def test_single_scan_finds_orphan_and_null_keys_for_all_dimensions(spark, warehouse):
    invoice_date = datetime(2011, 3, 1)
    # Cover foreign keys that are valid, null, present only in another dimension, or out of range for a date.
    foreign_keys = [
        (1, 2, 20110301),
        (None, None, None),
        (2, 20110301, 1),
        (2, 2**62, 20110229),
    ]
    rows = [
        fact_row(
            1,
            invoice_date,
            product_key=product_key,
            customer_key=customer_key,
            date_key=date_key,
        )
        for product_key, customer_key, date_key in foreign_keys
    ]
    populate_tables(
        warehouse,
        fact_lines=rows,
        dim_product=[*PRODUCTS * 2, {"product_key": None}],
        dim_customer=CUSTOMERS,
    )
    with counting_scans(spark) as scan_counts:
        actual = row_multiset(
            orphan_keys(*warehouse.read("fact_lines", "dim_product", "dim_customer"))
        )

    single_row_orphans = {
        "product": [None],
        "customer": [None, 20110301, 2**62],
        "date": [None, 1, 20110229],
    }
    expected = [
        (dimension, key, 1, 1, invoice_date)
        for dimension, keys in single_row_orphans.items()
        for key in keys
    ]
    assert actual == Counter([*expected, ("product", 2, 2, 2, invoice_date)])
    assert scan_counts["fact_lines"] == 1


def test_migration_scans_source_once_and_warns_of_dropped_rows(
    spark, warehouse, tmp_path, caplog
):
    in_range = fact_row(1, "2010-01-05")
    out_of_range = fact_row(2, "2012-01-05")
    null_timestamp_row = fact_row(3, "2010-01-05", invoice_timestamp=None)
    path = write_table(
        tmp_path,
        "fact_lines",
        [
            in_range,
            in_range,
            out_of_range,
            out_of_range,
            null_timestamp_row,
            fact_row(4, "0001-01-05"),
        ],
    )
    # Give the target table a different name so its scans aren't counted as scans of the source.
    warehouse.fact = warehouse.table(
        "copied", warehouse.fact.columns, warehouse.fact.partitioning
    )
    warehouse.fact.adopt(path)
    with counting_scans(spark) as scan_counts:
        report_df = maintenance.migrate_to_monthly_partitions(warehouse)

    assert row_multiset(report_df.filter("row_count > 0")) == Counter(
        [("2010_01", 2, 1, 2), ("out_of_range", 3, 2, 3)]
    )
    assert values(warehouse.fact.read(), "sales_key") == [1, 1]
    assert values(warehouse.fact_rejects.read(), "sales_key") == [2, 2, 4]
    assert "The migration read 6 rows but wrote 5" in caplog.messages
    assert scan_counts["fact_lines"] == 1


def test_archiving_scans_source_rows_once(spark, warehouse):
    rows_to_archive = [
        fact_row(1, "2010-01-05"),
        fact_row(1, "2010-01-05"),
        fact_row(2, "2010-02-05", sales_pk_id=None),
    ]
    populate_tables(warehouse, fact_lines=[*rows_to_archive, fact_row(3, "2011-06-05")])
    with counting_scans(spark) as scan_counts:
        maintenance.archive_old_months(warehouse)
    assert [values(table.read(), "sales_key") for table in warehouse.fact_tables] == [
        [3],
        [1, 1, 2],
        [],
    ]
    assert scan_counts["fact_lines"] == 1


def test_archiving_drops_no_partitions_if_archive_copy_is_incomplete(
    warehouse, monkeypatch
):
    populate_tables(
        warehouse,
        fact_lines=[
            fact_row(1, "2010-01-05"),
            fact_row(2, "2010-01-06"),
            fact_row(3, "2011-06-05"),
        ],
    )
    original_read = Draft.read
    monkeypatch.setattr(
        Draft, "read", lambda draft: original_read(draft).filter("sales_key <> 2")
    )
    with pytest.raises(RuntimeError, match="nothing was moved"):
        maintenance.archive_old_months(warehouse)
    assert [values(table.read(), "sales_key") for table in warehouse.fact_tables] == [
        [1, 2, 3],
        [],
        [],
    ]


def test_erasure_reads_closed_account_keys_once_for_all_fact_tables(spark, warehouse):
    closed_account = customer_row(3, 8, is_active=False)
    sales = [
        fact_row(1, invoice_date, customer_key=key)
        for invoice_date in ("2010-01-05", "2011-06-05")
        for key in (None, 2, 3)
    ]
    populate_tables(
        warehouse,
        dim_customer=[*CUSTOMERS, closed_account, closed_account],
        fact_lines=sales,
    )
    maintenance.archive_old_months(warehouse)
    with counting_scans(spark) as scan_counts:
        erasure.erase_closed_accounts(warehouse)
    assert [
        values(table.read(), "customer_key") for table in warehouse.fact_tables
    ] == [[None, 1, 2], [None, 1, 2], []]
    # The other three scans read the guest row, the maximum surrogate key and the retained accounts.
    assert scan_counts["dim_customer"] == 1 + 3


def stream_batch(warehouse, input_dir, rows):
    """Stage the export rows as a new micro-batch and return the number of rows read from its file."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(INVOICE_EXPORT, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    query = feed_staging(
        warehouse, read_parquet_stream(warehouse.spark, str(input_dir), INVOICE_EXPORT)
    )
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_micro_batch_is_validated_once_and_quarantine_preserves_duplicates(
    warehouse, tmp_path
):
    valid_row = export_row(description=None)
    null_quantity_row = export_row(quantity=None, invoice_no=None)
    rows = [
        valid_row,
        null_quantity_row,
        dict.fromkeys(INVOICE_EXPORT),
        export_row(stock_code=None),
    ] * 2
    rows_read, *_ = [
        stream_batch(warehouse, tmp_path / "arrivals", batch)
        for batch in (rows, [valid_row, null_quantity_row], [])
    ]

    logged_counts = row_multiset(
        warehouse.batch_log.read(),
        "rows_extracted",
        "rows_loaded_staging",
        "rows_quarantined",
    )
    assert logged_counts == Counter([(8, 1, 2), (2, 0, 1), (0, 0, 0)])
    assert row_multiset(
        warehouse.quarantine.read(), "rule_name", "original_quantity"
    ) == {("quarantine_zero_quantity", None): 3}
    assert values(warehouse.staging.read(), "description") == ["UNKNOWN PRODUCT"]
    # The input is scanned twice: once to size the shuffle and once to perform it.
    assert rows_read == 2 * len(rows)


def test_heavily_duplicated_invalid_row_is_expanded_across_multiple_tasks(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 500)
    counts_by_invoice = {"HOT": 2003, "FEW": 3, "ONE": 1}
    rows = [
        export_row(invoice_no=invoice_no, quantity="0")
        for invoice_no in Counter(counts_by_invoice).elements()
    ]
    plans = []
    with watching_writes(plans.append):
        stream_batch(warehouse, tmp_path / "arrivals", rows)

    quarantine_df = warehouse.quarantine.read()
    assert Counter(values(quarantine_df, "original_invoice_no")) == counts_by_invoice
    assert len(set(values(quarantine_df, "quarantine_id"))) == len(rows)
    assert any("RoundRobinPartitioning(5)" in plan for plan in plans)
