"""Tests comparing the generic operators with brute-force results, using cluster query plans and skewed keys."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tests.helpers import row_multiset, create_dataframe, get_physical_plan, values
from tillhouse.operators import itemsets
from tillhouse.operators.aggregates import DistinctCount, summarize
from tillhouse.operators.asof import asof_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, filter_new_rows
from tillhouse.operators.merge import upsert_table, assign_surrogate_keys
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.running import (
    CHUNK_COLUMN,
    highest,
    lowest,
    assign_range_chunks,
    add_running_aggregates,
    summed,
)
from tillhouse.session import overridden

KEY_VALUE_SCHEMA = {"key": "bigint", "value": "bigint"}


def skewed_rows(num_rows, spread=1000):
    rng = random.Random(1)
    keys = [rng.choice([0, rng.randrange(9)]) for _ in range(num_rows)]
    return [{"key": key, "value": rng.randrange(-spread, spread)} for key in keys]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(cluster, how):
    join_key = when(col("id") % 2 == 0, 2).when(col("id") % 7 > 0, col("id") % 900)
    df = cluster.range(5000, numPartitions=8).withColumn("key", join_key)
    lookup_df = cluster.range(600).select(
        col("id").cast("int").alias("key"), (col("id") * 3).alias("found")
    )
    assert row_multiset(lookup_join(df, lookup_df, "key", how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_join_distributes_hot_key_across_partitions(cluster):
    df = cluster.range(20000, numPartitions=32).withColumn(
        "key", greatest(col("id"), lit(15000))
    )
    lookup_df = cluster.range(20000).toDF("key")
    with overridden(cluster, {"spark.sql.shuffle.partitions": "32"}):
        partition_sizes = values(
            lookup_join(df, lookup_df, "key").groupBy(spark_partition_id()).count(),
            "count",
        )
    assert sum(partition_sizes) == 20000 and max(partition_sizes) < 20000 / 5


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    df = spark.range(100_000).toDF("key")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(df, spark.range(100).toDF("key"), "key")
        )
        assert "Broadcast" not in get_physical_plan(
            lookup_join(df, spark.range(100_000).toDF("key"), "key")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_input_prefilters_large_lookup_table_without_shuffle(spark, how):
    df = spark.range(-5, 5).toDF("key")
    lookup_df = spark.range(100_000).select(col("id").alias("key"), "id")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined_df = lookup_join(df, lookup_df, "key", how)
        assert "BroadcastHashJoin" in get_physical_plan(
            joined_df
        ) and "hashpartitioning" not in get_physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(("new", "old"), [(50, 40), (50, 50_000), (50_000, 50_000)])
def test_filter_new_rows_excludes_existing_keys_regardless_of_input_sizes(
    spark, new, old
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        new_ids = values(
            filter_new_rows(spark.range(new), spark.range(0, old, 2), "id"), "id"
        )
    assert new_ids == sorted(set(range(new)) - set(range(0, old, 2)))


def test_summarize_matches_single_aggregation(cluster):
    df = create_dataframe(
        cluster, KEY_VALUE_SCHEMA, [*skewed_rows(300, 20), {"key": 99}]
    )
    abs_value = F.abs("value")
    result_df = summarize(
        df,
        ["key"],
        kinds=DistinctCount("value"),
        whole=F.sum("value"),
        sizes=DistinctCount(abs_value),
    )
    assert result_df.columns == ["key", "kinds", "whole", "sizes"]
    expected_df = df.groupBy("key").agg(
        count_distinct("value"), F.sum("value"), count_distinct(abs_value)
    )
    assert row_multiset(result_df) == row_multiset(expected_df)


def test_running_aggregates_carry_over_chunk_boundaries(cluster):
    pairs = sorted({(row["key"], row["value"]) for row in skewed_rows(400)})
    chunked_df = assign_range_chunks(
        create_dataframe(
            cluster, KEY_VALUE_SCHEMA, [{"key": k, "value": v} for k, v in pairs]
        ),
        ["key", "value"],
    )
    assert len(set(values(chunked_df.filter("key = 0"), CHUNK_COLUMN))) > 1

    value_col = col("value")
    result_df = add_running_aggregates(
        chunked_df,
        ["key"],
        ["value"],
        {"a": summed(value_col)},
        {"b": lowest(value_col)},
        {"c": highest(value_col)},
    )
    expected = Counter()
    for key, value in pairs:
        group_values = [v for k, v in pairs if k == key]
        preceding = [v for v in group_values if v < value]
        following = [v for v in group_values if v > value]
        expected[
            key, value, sum(preceding), min(following, default=None), max(group_values)
        ] += 1
    assert row_multiset(result_df.drop(CHUNK_COLUMN)) == expected


def test_exact_quantiles_match_nearest_rank_values(cluster):
    rows = (
        skewed_rows(500, spread=30_000)
        + [{"key": 0, "value": 5}] * 100
        + [{"key": 99, "value": 1}]
    )
    probabilities = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "top": Fraction(1),
    }
    result_rows = exact_quantiles(
        create_dataframe(cluster, KEY_VALUE_SCHEMA, rows),
        ["key"],
        "value",
        probabilities,
    ).collect()
    assert {row.key for row in result_rows} == {row["key"] for row in rows}
    for key, count, *quantiles in result_rows:
        group_values = sorted(row["value"] for row in rows if row["key"] == key)
        assert count == len(group_values)
        assert quantiles == [
            group_values[math.ceil(p * count) - 1] for p in probabilities.values()
        ]


def test_asof_join_matches_latest_event_excluding_self(cluster):
    all_rows = [
        row | {"id": row_id} for row_id, row in enumerate(skewed_rows(400, spread=15))
    ]
    probes, events = all_rows[:150], all_rows[50:]
    input_dfs = (
        create_dataframe(cluster, KEY_VALUE_SCHEMA | {"id": "bigint"}, rows)
        for rows in (probes, events)
    )
    joined_df = asof_join(*input_dfs, ["key"], "value", "id")

    def find_latest_event_id(probe):
        same_key_events = (
            event
            for event in events
            if event["key"] == probe["key"] and event is not probe
        )
        candidates = [
            (event["value"], event["id"])
            for event in same_key_events
            if event["value"] <= probe["value"]
        ]
        return max(candidates)[1] if candidates else None

    assert row_multiset(joined_df, "id", "match.id") == Counter(
        (probe["id"], find_latest_event_id(probe)) for probe in probes
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(120)]
        + [(200, leaf) for leaf in range(201, 260)]
        + [(300, 301)] * 2
    )
    edges_df = create_dataframe(
        spark,
        {"one": "bigint", "other": "bigint"},
        [{"one": src, "other": dst} for src, dst in edges],
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(121)),
        set(range(200, 260)),
        {300, 301},
    ]


def test_frequent_itemsets_count_baskets_of_any_size(cluster):
    rng = random.Random(2)
    basket_sizes = [1, 2, 3, 4, 5, 6] * 12 + [33, 34, 40, 70]
    baskets = [
        sorted(rng.sample(range(max(9, 2 * size)), size)) for size in basket_sizes
    ]
    lines = [
        {"key": basket_id, "value": item}
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    itemsets_df = itemsets.find_frequent_itemsets(
        itemsets.build_baskets(
            create_dataframe(cluster, KEY_VALUE_SCHEMA, lines), "key", "value"
        ),
        3,
        4,
    )

    support_counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    expected = sorted(
        (list(items), count) for items, count in support_counts.items() if count >= 3
    )
    assert sorted(map(tuple, itemsets_df.collect())) == expected


def test_new_surrogate_keys_are_unique_and_greater_than_existing_keys(cluster):
    df = cluster.range(100, numPartitions=5).withColumn(
        "key", when(col("id") < 10, col("id"))
    )
    keys = values(assign_surrogate_keys(df, "key", above=50), "key")
    assert keys[:10] == list(range(10)) and keys[10] > 50 and len(set(keys)) == 100


def test_surrogate_key_range_scales_with_row_count_not_partition_count(cluster):
    keys = values(
        assign_surrogate_keys(cluster.range(3000, numPartitions=300), "key", above=0),
        "key",
    )
    assert len(set(keys)) == 3000 and 0 < keys[0] and keys[-1] < 64 * 3000


class TestUpsertTable:
    COLUMNS = {"shop": "string", "till": "int", "state": "string", "day": "int"}

    def rows(self, spark, *rows):
        return create_dataframe(
            spark,
            self.COLUMNS,
            [dict(zip(self.COLUMNS, row, strict=True)) for row in rows],
        )

    def test_nulls_overwrite_values_and_null_keys_match_when_enabled(
        self, spark, warehouse
    ):
        table = warehouse.table("tills")
        upsert_table(
            table,
            self.rows(spark, ("a", 1, "open", 1), ("a", None, "open", 2)),
            ["shop", "till"],
        )
        changes_df = self.rows(spark, ("a", None, None, 0), ("b", 1, "new", 0)).drop(
            "day"
        )
        merged_df = upsert_table(table, changes_df, ["shop", "till"], match_nulls=True)
        assert row_multiset(merged_df) == Counter(
            [("a", 1, "open", 1), ("a", None, None, 2), ("b", 1, "new", None)]
        )

    def test_null_keys_do_not_match_by_default(self, spark, warehouse):
        table = warehouse.table("tills")
        table.replace(self.rows(spark, ("a", None, "old", 1)))
        changes_df = self.rows(spark, ("a", None, "new", 2), ("a", None, "newer", 3))
        assert values(upsert_table(table, changes_df, ["shop", "till"]), "state") == [
            "new",
            "newer",
            "old",
        ]

    def test_duplicate_source_keys_require_ordering_columns(self, spark, warehouse):
        changes_df = self.rows(spark, ("a", 1, "later", 2), ("a", 1, "sooner", 1))
        with pytest.raises(ValueError, match="same shop"):
            upsert_table(warehouse.table("tills"), changes_df, ["shop"])
        assert values(
            upsert_table(warehouse.table("tills"), changes_df, ["shop"], ["day"]),
            "state",
        ) == ["later"]
