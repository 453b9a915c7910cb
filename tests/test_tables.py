"""Tests for table commits, result caching and scratch storage."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.helpers import (
    row_multiset,
    fact_row,
    populate_tables,
    create_dataframe,
    values,
    write_table,
)
from tillhouse.analytics.sales import TimeRange, revenue_in_ranges
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.schemas import FACT_LINES
from tillhouse.sources import keyed
from tillhouse.sources.cache import get_or_compute
from tillhouse.sources.scratch import materialize, scratch_folder, scratch_scope

SALES = [
    fact_row(1, "2010-01-05"),
    fact_row(2, "2010-02-05"),
    fact_row(3, "2010-03-05"),
]


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.fact.read().count() == 0
    with pytest.raises(FileNotFoundError):
        warehouse.table("unheard_of").read()


def test_readers_keep_snapshot_and_ignore_uncommitted_writes(spark, warehouse):
    table = warehouse.table("numbers")
    snapshot_df = table.replace(spark.range(2))
    pending_write = table.draft(table.read().select((col("id") + 10).alias("id")))
    assert values(table.read(), "id") == [0, 1]
    pending_write.replace()
    assert values(table.read(), "id") == [10, 11]
    assert values(snapshot_df, "id") == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            spark.range(9).filter(
                assert_true(col("id") < 8, "made-up failure").isNull()
            )
        )
    assert values(table.read(), "id") == [0, 1]


def test_conflicting_commit_is_rejected(spark, warehouse):
    table = warehouse.table("numbers")
    first_write = table.draft(spark.range(1))
    second_write = table.draft(spark.range(5))
    first_write.append()
    with pytest.raises(FileExistsError):
        second_write.append()
    assert values(table.read(), "id") == [0]


def test_partition_overwrite_preserves_other_partition_files(spark, warehouse):
    populate_tables(warehouse, fact_lines=SALES)
    original_files = set(warehouse.fact.read().inputFiles())
    warehouse.fact.draft(
        create_dataframe(spark, FACT_LINES, [fact_row(9, "2010-02-20")])
    ).replace_partitions()

    assert values(warehouse.fact.read(), "sales_key") == [1, 3, 9]
    (replaced_file,), (unused_dir,) = (
        original_files - set(warehouse.fact.read().inputFiles()),
        warehouse.fact.unused_folders(),
    )
    assert unused_dir.endswith("sale_month=2010-02-01") and unused_dir in unquote(
        replaced_file
    )


def test_append_and_compaction_leave_adopted_files_unchanged(
    spark, warehouse, tmp_path
):
    source_path = Path(write_table(tmp_path, "fact_lines", SALES))
    original_bytes = source_path.read_bytes()
    warehouse.adopt(tmp_path, "fact_lines").fact.append(
        create_dataframe(spark, FACT_LINES, [fact_row(4, "2010-03-06")])
    )
    warehouse.fact.compact()

    assert values(warehouse.fact.read(), "sales_key") == [1, 2, 3, 4]
    assert warehouse.fact.partitions() == ["2010-01-01", "2010-02-01", "2010-03-01"]
    assert source_path.read_bytes() == original_bytes


@pytest.mark.parametrize("size", [4, 100])
def test_patches_are_appended_then_compacted_in_single_rewrite(
    spark, warehouse, monkeypatch, size
):
    def make_customers(start, end, orders):
        return (
            spark.range(start, end)
            .toDF("customer_key")
            .withColumn("total_orders", lit(orders))
        )

    monkeypatch.setattr(keyed, "MAX_PATCHES", 2)
    table = warehouse.dim_customer
    table.replace(make_customers(0, size, 0))
    for orders, start in ((9, -1), (8, 0), (7, 1)):
        table.patch(make_customers(start, start + 2, orders))

    assert row_multiset(table.read(), "total_orders") == {
        (9,): 1,
        (8,): 1,
        (7,): 2,
        (0,): size - 3,
    }
    assert [
        table.read_folders(table.columns, [folder]).count()
        for folder in table.version().folders
    ] == [size + 1, 2]
    assert not any(
        folder in unquote(uri)
        for folder in table.unused_folders()
        for uri in table.read().inputFiles()
    )


def test_incremental_read_selects_rows_by_batch_number_only(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(1))
    stale_write = table.draft(spark.range(2, 3))
    table.append(spark.range(1, 2))
    stale_write.rebased().append()
    # Corrupt the earlier version files so that any attempt to read them fails.
    for version_file in sorted(Path(table.path).glob("versions/*.json"))[:-1]:
        version_file.write_text("not json")

    assert [values(table.appended_since(version), "id") for version in (1, 2, 3)] == [
        [1, 2],
        [2],
        [],
    ]
    table.compact()
    assert table.appended_since(3) is None and table.appended_since(4).isEmpty()


def test_legacy_version_file_is_readable_unless_it_has_unnumbered_patches(warehouse):
    table = warehouse.dim_customer
    versions_dir = Path(table.path, "versions")
    versions_dir.mkdir(parents=True)
    (versions_dir / f"{1:012d}.json").write_text(
        json.dumps({"number": 1, "patches": []})
    )
    assert table.exists() and table.read().isEmpty()
    (versions_dir / f"{2:012d}.json").write_text(
        json.dumps({"number": 2, "patches": ["write_id=wab"]})
    )
    with pytest.raises(ValueError, match="unnumbered patches"):
        table.read()


def test_time_range_query_prunes_partitions(warehouse):
    populate_tables(warehouse, fact_lines=SALES)
    # Corrupt the February partition so that any attempt to read it fails.
    (february_file,) = Path(warehouse.fact.path).glob(
        "data/*/sale_month=2010-02-01/*.parquet"
    )
    february_file.write_bytes(b"not parquet")
    ranges = {
        "january": TimeRange(datetime(2010, 1, 1), datetime(2010, 2, 1)),
        "march": TimeRange(
            datetime(2010, 3, 1), datetime(2010, 3, 5), include_end=True
        ),
    }
    assert row_multiset(revenue_in_ranges(warehouse.fact.read(), ranges)) == Counter(
        [("january", 1, 1), ("march", 1, 1)]
    )


def test_cache_is_invalidated_on_input_change_or_expiry(spark, warehouse):
    compute_calls = []

    def count_rows(numbers):
        compute_calls.append(numbers)
        return numbers.groupBy().count()

    def query_cache(**options):
        return get_or_compute(
            warehouse, "size", count_rows, ["numbers"], **options
        ).first()[0], len(compute_calls)

    warehouse.table("numbers").replace(spark.range(3))
    assert [query_cache(), query_cache(), query_cache(max_age=timedelta(hours=1))] == [
        (3, 1)
    ] * 3
    assert query_cache(max_age=timedelta(0)) == (3, 2)
    warehouse.table("numbers").append(spark.range(1))
    assert query_cache() == (4, 3)
    assert warehouse.table_names() == ["numbers"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in uri for uri in files)


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            scratch_folder(spark),
            *run_concurrently(spark, partial(scratch_folder, spark)),
        ]
        assert all(map(os.path.isdir, scoped_dirs))
    assert os.path.isdir(unscoped_dir) and not any(map(os.path.exists, scoped_dirs))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
