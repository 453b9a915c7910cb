"""Tests for dimension upserts and fact table maintenance: data preservation, idempotency and crash recovery."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.helpers import (
    CrashingWarehouse,
    SimulatedCrash,
    row_multiset,
    customer_row,
    fact_row,
    populate_tables,
    create_dataframe,
    staged_row,
    values,
    write_table,
)
from tillhouse.schemas import (
    CUSTOMER_EDITS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_LINES,
    STAGED_LINES,
)
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import read_input
from tillhouse.star import dimensions, erasure, maintenance

GUEST = customer_row(1, None)
OPEN = customer_row(2, 7)
CLOSED = customer_row(3, 8, is_active=False)
PRODUCTS = [
    {"product_key": 1, "stock_code": "AB01"},
    {"product_key": 2, "stock_code": "IDLE"},
]


def test_upsert_preserves_surrogate_keys_and_timestamps_only_affected_rows(
    spark, warehouse
):
    populate_tables(
        warehouse,
        dim_product=PRODUCTS,
        fact_lines=[fact_row(1, "2010-01-05", product_key=40)],
    )
    lines = [
        staged_row("1", "2011-03-01"),
        staged_row("1", "2011-03-01", stock_code="NEW"),
    ]
    first_df, second_df = (
        dimensions.upsert_products(
            warehouse, create_dataframe(spark, STAGED_LINES, lines)
        )
        for _ in range(2)
    )

    rows_by_code = {row.stock_code: row for row in first_df.collect()}
    assert (
        rows_by_code["AB01"].product_key,
        rows_by_code["AB01"].first_seen_date,
        rows_by_code["IDLE"].product_key,
    ) == (1, None, 2)
    assert rows_by_code["NEW"].product_key > 40
    assert {code for code, row in rows_by_code.items() if row.modified_at} == {
        "AB01",
        "NEW",
    }
    assert row_multiset(second_df, *DIM_PRODUCT) == row_multiset(first_df, *DIM_PRODUCT)


def test_customer_upsert_is_idempotent(spark, warehouse, small_tables):
    staged_df = read_input(spark, small_tables, "staged_lines")
    existing_keys = row_multiset(
        warehouse.adopt(small_tables, "dim_customer").dim_customer.read(),
        "customer_key",
        "customer_id",
    )
    first_df, second_df = (
        dimensions.upsert_customers(warehouse, staged_df) for _ in range(2)
    )
    assert existing_keys <= row_multiset(first_df, "customer_key", "customer_id")
    assert row_multiset(second_df, *DIM_CUSTOMER) == row_multiset(
        first_df, *DIM_CUSTOMER
    )


def test_upsert_dimension_matches_apply_customer_edits(
    spark, warehouse, awkward_tables, tmp_path
):
    edits_df = read_input(spark, awkward_tables, "customer_edits")
    order_columns = ["edited_at", "edit_id"]
    reference_warehouse = Warehouse(spark, str(tmp_path / "other")).adopt(
        awkward_tables, "dim_customer"
    )
    null_id_rows = row_multiset(
        reference_warehouse.dim_customer.read().filter("customer_id IS NULL"),
        *DIM_CUSTOMER
    )
    warehouse.adopt(awkward_tables, "dim_customer")
    merged_df = dimensions.upsert_dimension(
        warehouse, dimensions.CUSTOMERS, edits_df, ["customer_id"], order_columns
    )

    columns = [*list(DIM_CUSTOMER)[1:], "merge_action"]
    assert row_multiset(merged_df, *columns) == row_multiset(
        dimensions.apply_customer_edits(reference_warehouse, edits_df), *columns
    )
    assert len(set(values(merged_df, "customer_key")) - {None}) == merged_df.count()
    assert (
        null_id_rows
        and row_multiset(merged_df.filter("customer_id IS NULL"), *DIM_CUSTOMER)
        == null_id_rows
    )


def test_guest_row_does_not_match_other_null_id_rows(spark, warehouse):
    populate_tables(warehouse, dim_customer=[customer_row(5, None, is_guest=False)])
    merged_df = dimensions.upsert_customers(
        warehouse, create_dataframe(spark, STAGED_LINES, [])
    )
    assert row_multiset(merged_df, "is_guest", "merge_action") == Counter(
        [(False, "kept"), (True, "inserted")]
    )


def test_stale_out_of_order_edits_are_ignored(spark, warehouse):
    populate_tables(warehouse, dim_customer=[OPEN | {"country": "Norland"}])
    for edit_id, day, country in [(5, 20, None), (9, 10, "Older"), (4, 20, "Lower id")]:
        edit = {
            "edit_id": edit_id,
            "customer_id": 7,
            "country": country,
            "edited_at": datetime(2011, 3, day),
        }
        merged_df = dimensions.apply_customer_edits(
            warehouse, create_dataframe(spark, CUSTOMER_EDITS, [edit])
        )
    assert row_multiset(merged_df, "customer_key", "country", "last_edit_id") == {
        (2, None, 5): 1
    }


def test_migration_is_atomic_and_idempotent(warehouse, tmp_path, caplog):
    rows = [
        fact_row(1, "2009-11-30 23:59:59"),
        fact_row(2, "2009-12-01"),
        fact_row(3, "2009-12-02", sales_pk_id="id2"),
    ]
    write_table(tmp_path, "fact_lines", rows)
    with pytest.raises(SimulatedCrash):
        maintenance.migrate_to_monthly_partitions(
            CrashingWarehouse(warehouse.adopt(tmp_path, "fact_lines"), "fact_lines")
        )
    assert values(warehouse.fact.read(), "sales_key") == [1, 2, 3]

    first_report, second_report = (
        row_multiset(
            maintenance.migrate_to_monthly_partitions(warehouse).filter("row_count > 0")
        )
        for _ in range(2)
    )
    assert (
        first_report
        == second_report
        == Counter([("2009_12", 2, 1, 2), ("out_of_range", 1, 1, 1)])
    )
    assert values(warehouse.fact.read(), "sales_key") == [2, 3]
    assert values(warehouse.table("fact_rejects").read(), "sales_key") == [1]
    assert set(caplog.messages) == {
        "Partition 2009_12 holds 2 rows but only 1 sale ids"
    }


def test_archiving_recovers_from_crash_without_data_loss_or_duplicates(
    spark, warehouse
):
    populate_tables(
        warehouse,
        fact_lines=[
            fact_row(1, "2010-02-28"),
            fact_row(2, "2010-03-01"),
            fact_row(3, "2011-02-01"),
        ],
    )
    with pytest.raises(SimulatedCrash):
        maintenance.archive_old_months(CrashingWarehouse(warehouse, "fact_lines"))
    maintenance.archive_old_months(warehouse)
    warehouse.fact.append(
        create_dataframe(spark, FACT_LINES, [fact_row(4, "2010-02-02")])
    )
    maintenance.archive_old_months(warehouse)

    assert values(warehouse.fact.read(), "sales_key") == [2, 3]
    assert values(warehouse.fact_archive.read(), "sales_key") == [1, 4]
    versions = warehouse.fact.version(), warehouse.fact_archive.version()
    maintenance.archive_old_months(warehouse)
    assert (warehouse.fact.version(), warehouse.fact_archive.version()) == versions


def test_erasure_updates_archive_and_leaves_no_orphan_keys(warehouse):
    closed_account_sales = [
        fact_row(1, "2010-01-05", customer_key=3),
        fact_row(2, "2011-05-05", customer_key=3),
    ]
    populate_tables(
        warehouse,
        dim_customer=[GUEST, OPEN, CLOSED],
        fact_lines=[*closed_account_sales, fact_row(3, "2011-06-05")],
    )
    maintenance.archive_old_months(warehouse)
    june_files = [
        path for path in warehouse.fact.read().inputFiles() if "2011-06" in path
    ]
    with pytest.raises(SimulatedCrash):
        erasure.erase_closed_accounts(CrashingWarehouse(warehouse, "fact_archive"))
    assert values(warehouse.dim_customer.read(), "customer_key") == [1, 2, 3]

    erasure.erase_closed_accounts(warehouse)
    all_facts_df = warehouse.fact.read().unionByName(warehouse.fact_archive.read())
    assert row_multiset(all_facts_df, "customer_key", "is_guest_purchase") == {
        (1, True): 2,
        (2, False): 1,
    }
    assert values(warehouse.dim_customer.read(), "customer_key") == [1, 2]
    assert set(june_files) < set(all_facts_df.inputFiles())


def test_partition_inventory_counts_files_per_month(spark, warehouse, tmp_path):
    write_table(tmp_path, "fact_lines", [fact_row(1, "2010-01-05")])
    warehouse.adopt(tmp_path, "fact_lines")
    warehouse.fact.append(
        create_dataframe(
            spark, FACT_LINES, [fact_row(2, "2010-01-06"), fact_row(3, "2010-02-06")]
        )
    )
    inventory_df = maintenance.partition_inventory(warehouse.fact.read())

    assert row_multiset(inventory_df.drop("stored_bytes")) == Counter(
        [(date(2010, 1, 1), 2, 2), (date(2010, 2, 1), 1, 1)]
    )
    assert sum(values(inventory_df, "stored_bytes")) == sum(
        path.stat().st_size for path in tmp_path.rglob("*.parquet")
    )
