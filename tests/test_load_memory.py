"""Test that loads deduplicate rows without holding an entire input split in one task's memory."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_extract, spark_partition_id

from tests.helpers import (
    row_multiset,
    export_row,
    get_physical_plan,
    values,
    watching_writes,
    write_table,
)
from tillhouse.operators import spreading
from tillhouse.operators.aggregates import aggregate_high_cardinality
from tillhouse.queries import all_queries
from tillhouse.schemas import INVOICE_EXPORT
from tillhouse.streaming.feeds import feed_staging
from tillhouse.streaming.runtime import read_parquet_stream

LOADS = [
    "load_run_summary",
    "staging_incremental_load",
    "raw_landing_load",
    "staging_full_load",
    "scheduled_load_backfill",
    "staging_restart_after_failure",
    "dq_rule_metrics",
    "stream_staging_load",
]

FULL_ROW_AGGREGATE_PATTERN = (
    r"Aggregate\(keys?=\[invoice_no#\d+, stock_code#\d+, description#"
)


@pytest.mark.parametrize("name", LOADS)
def test_full_row_aggregation_runs_only_after_shuffle(
    spark, tmp_path, monkeypatch, name
):
    tables = {
        "invoice_export": [export_row(), export_row()],
        "staged_lines": [],
        "batch_log": [],
    }
    for table, rows in tables.items():
        write_table(tmp_path, table, rows)
    plans, dataframe_cls = [], type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "first",
        lambda df: plans.append(get_physical_plan(df)) or df.head(),
    )
    with watching_writes(plans.append):
        plans.append(get_physical_plan(all_queries()[name](spark, str(tmp_path))))
    assert any(re.search(FULL_ROW_AGGREGATE_PATTERN, plan) for plan in plans)
    assert not any(
        re.search(rf"Exchange hashpartitioning.*\n.*{FULL_ROW_AGGREGATE_PATTERN}", plan)
        for plan in plans
    )


@pytest.mark.parametrize("size", [30_000, 90_000])
def test_groups_per_task_stay_bounded_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2000)
    # Skewed input: a third of the rows are identical, a third share one invoice, and the rest are on small invoices.
    df = spark.range(size, numPartitions=1).selectExpr(
        "CASE id % 3 WHEN 1 THEN -1 WHEN 2 THEN id div 30 END AS invoice",
        "if(id % 3 = 0, NULL, id div 4) AS line",
    )
    aggregated_df = aggregate_high_cardinality(
        df, df.columns, F.count("*").alias("copies")
    )
    assert row_multiset(aggregated_df) == Counter(
        (*row, count) for row, count in row_multiset(df).items()
    )
    assert (
        max(values(aggregated_df.groupBy(spark_partition_id()).count(), "count")) < 2000
    )


@pytest.mark.parametrize("size", [3000, 9000])
def test_streamed_digests_per_task_stay_bounded_as_input_grows(
    spark, warehouse, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 500)
    # Skewed input: a third of the rows share one timestamp, and the rest fall in the previous two months.
    dates = (
        f"{n % 3}/{n % 28 + 1}/2011 9:30" if n % 3 else "3/1/2011 9:30"
        for n in range(size)
    )
    rows = [
        export_row(invoice_no=str(n), invoice_date=date) for n, date in enumerate(dates)
    ]
    source_stream = read_parquet_stream(
        spark, write_table(tmp_path, "invoice_export", rows), INVOICE_EXPORT
    )
    feed_staging(warehouse, source_stream).awaitTermination()

    digests_df = warehouse.table("_streamed_digests").read()
    assert (
        len(row_multiset(digests_df, F.hex("row_digest")))
        == digests_df.count()
        == warehouse.staging.read().count()
        == size
    )
    rows_per_task = row_multiset(
        digests_df, regexp_extract(input_file_name(), r"/part-(\d+)-", 1)
    )
    assert max(rows_per_task.values()) < 1000
    # A task writes a second file only if it spans one of the two month boundaries.
    assert len(digests_df.inputFiles()) <= len(rows_per_task) + 2
