"""Test shard assignment against a reference sort and check the source distribution within each shard."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import coalesce, concat, lit, xxhash64

from tests.helpers import row_multiset, values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, edge_case_documents, table
from tillhouse.llm.sharding import assign_shards, write_shards

SOURCES = {"hot": 700, "usual": 250, None: 43, "rare": 10}
ROWS = [
    (doc_id, "", "en", source)
    for doc_id, source in enumerate(Counter(SOURCES).elements())
]


def test_shards_are_contiguous_ranges_of_fractional_rank(cluster):
    docs_df = table(cluster, "documents", ROWS)
    source_key = coalesce(concat(lit("="), "source"), lit(""))
    hashed = docs_df.select(
        xxhash64(lit(3), "doc_id"), xxhash64(lit(3), source_key), "source", "doc_id"
    ).collect()
    ranks, fractional_ranks = Counter(), {}
    for _, source_hash, source, doc_id in sorted(hashed):
        fractional_ranks[doc_id] = (
            ranks[source] + source_hash / 2**64 + 0.5
        ) / SOURCES[source]
        ranks[source] += 1

    sharded_rows = assign_shards(docs_df, 7, seed=3).orderBy("shard", "slot").collect()
    assert [row.doc_id for row in sharded_rows] == sorted(
        fractional_ranks, key=fractional_ranks.get
    )
    for shard in range(7):
        rows = [row for row in sharded_rows if row.shard == shard]
        assert len(rows) in (143, 144) and [row.slot for row in rows] == list(
            range(len(rows))
        )
        assert all(
            abs(sum(row.source == name for row in rows) - count / 7) < 2
            for name, count in SOURCES.items()
        )


def test_assignment_depends_on_seed_not_input_order_or_partitioning(spark, cluster):
    baseline = row_multiset(assign_shards(table(spark, "documents", ROWS), 5))
    assert (
        row_multiset(
            assign_shards(table(cluster, "documents", ROWS[::-1]).repartition(3), 5)
        )
        == baseline
    )
    assert (
        row_multiset(assign_shards(table(spark, "documents", ROWS), 5, seed=1))
        != baseline
    )


def test_assigns_slots_to_edge_case_documents_and_preserves_columns(spark):
    docs_df = edge_case_documents(spark)
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("theirs")), 40)
    assert row_multiset(sharded_df.drop("shard", "slot")) == row_multiset(docs_df)
    assert len(set(values(sharded_df, "shard"))) == len(EDGE_CASE_DOCUMENTS) and set(
        values(sharded_df, "slot")
    ) == {0}
    assert assign_shards(documents(spark, []), 40).count() == 0


def test_writes_one_file_per_shard_sorted_by_slot(spark, tmp_path):
    write_shards(table(spark, "documents", ROWS), str(tmp_path / "shards"), 3)
    slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert slots == [list(range(335)), list(range(334)), list(range(334))]
