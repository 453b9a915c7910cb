"""Tests for full and incremental (per-month) mart refreshes."""

import dataclasses
from collections import Counter
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import lit

from tests.helpers import (
    row_multiset,
    fact_row,
    populate_tables,
    create_dataframe,
    watching_writes,
)
from tillhouse.marts import definitions, refresh
from tillhouse.schemas import FACT_LINES


def test_customer_tier_lower_bounds_are_inclusive(spark):
    expected_tiers = {
        "999.99": "Bronze",
        "1000": "Silver",
        "4999.99": "Silver",
        "5000": "Gold",
        "10000": "VIP",
        "-1": "Bronze",
    }
    result_df = spark.range(1).select(
        *(definitions.customer_tier(lit(Decimal(amount))) for amount in expected_tiers)
    )
    assert list(result_df.first()) == list(expected_tiers.values())


def test_publishing_six_marts_scans_fact_table_seven_times(warehouse, small_tables):
    plans = []
    with watching_writes(plans.append):
        refresh.publish_marts(
            warehouse.adopt(small_tables, "fact_lines", "dim_product", "dim_customer")
        )
    scans = [node for plan in plans for node in plan.splitlines() if "FileScan" in node]
    assert sum("is_valid_sale" in scan for scan in scans) == 7


def test_failed_mart_keeps_previous_version_and_does_not_block_other_marts(warehouse):
    populate_tables(warehouse, fact_lines=[fact_row(1, "2010-01-05")])
    previous_rows = row_multiset(refresh.MONTHLY.publish(warehouse))

    def build_duplicated_summary(fact_df):
        return definitions.monthly_summary(fact_df).union(
            definitions.monthly_summary(fact_df)
        )

    duplicate_key_mart = dataclasses.replace(
        refresh.MONTHLY, definition=build_duplicated_summary
    )
    missing_input_mart = dataclasses.replace(
        refresh.COUNTRIES, inputs=["fact_lines", "unheard_of"]
    )
    results = refresh.refresh_marts(
        warehouse, marts=[duplicate_key_mart, missing_input_mart, refresh.DAILY]
    )

    assert results[0].status == "FAILED: 1 rows repeat the key year, month"
    assert results[1].status.startswith("FAILED") and "unheard_of" in results[1].status
    assert [result.row_count for result in results] == [None, None, 1]
    assert row_multiset(warehouse.table(refresh.MONTHLY.name).read()) == previous_rows


def test_refreshing_changed_months_matches_full_refresh(spark, warehouse):
    populate_tables(
        warehouse, fact_lines=[fact_row(1, "2010-01-05"), fact_row(2, "2010-02-05")]
    )
    refresh.refresh_changed_months(warehouse)
    new_rows = [
        fact_row(3, "2010-01-06", loaded_at=datetime(2010, 3, 9)),
        fact_row(4, "2010-03-09"),
    ]
    warehouse.fact.append(create_dataframe(spark, FACT_LINES, new_rows))

    refreshed_df = refresh.refresh_changed_months(warehouse)
    assert row_multiset(
        refreshed_df, "month", "new_lines", "total_line_items"
    ) == Counter([(1, 1, 2), (3, 1, 1)])
    assert refresh.refresh_changed_months(warehouse).count() == 0
    assert row_multiset(warehouse.table(refresh.MONTHLY.name).read()) == row_multiset(
        refresh.MONTHLY.compute(warehouse)
    )
