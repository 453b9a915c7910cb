"""Sharding by proportional stratified interleaving.

Rows are randomly ordered within each source and given evenly spaced fractional ranks from 0 to 1.
Sorting by fractional rank interleaves the sources proportionally, so any contiguous range matches the
overall source distribution. Per-source and global ranks are both running counts over chunks, so no
single task has to hold an entire source or the full dataset.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from tillhouse.llm.corpus import (
    assign_range_chunks,
    null_safe_key,
    hash_to_unit_interval,
    unpack_struct,
    integer_divide,
)
from tillhouse.operators.running import add_running_aggregates, summed
from tillhouse.sources.scratch import materialize


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive zero-based ``slot`` in it. Shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on input partitioning. Only ``doc_id`` and ``source``
    are required. Null sources form their own stratum, and rows with null or duplicate ids each get a slot.
    Empty input produces empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_count = summed(lit(1))
    ranked_df = materialize(_compute_fractional_ranks(docs, seed))
    ordered_df = add_running_aggregates(
        assign_range_chunks(ranked_df, col("fraction")),
        [],
        ["fraction", "stratum"],
        {"place": row_count},
        overall={"rows": row_count},
    )
    shard = integer_divide(col("place") * num_shards, col("rows"))
    shard_start = integer_divide(shard * col("rows") + num_shards - 1, num_shards)
    sharded_df = ordered_df.withColumns(
        {"shard": shard.cast("int"), "slot": col("place") - shard_start}
    )
    return unpack_struct(sharded_df, "row", "shard", "slot")


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Write the documents to a new directory as one Parquet file per shard, sorted by slot."""
    sharded_df = assign_shards(docs, num_shards, seed).repartition(num_shards, "shard")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _compute_fractional_ranks(docs: DataFrame, seed: int) -> DataFrame:
    row_count = summed(lit(1))
    keyed_df = docs.select(
        struct("*").alias("row"),
        null_safe_key("source").alias("stratum"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    ).withColumn("tie", xxhash64(col("row").cast("string")))
    ranked_df = add_running_aggregates(
        assign_range_chunks(keyed_df, hash_to_unit_interval("draw")),
        ["stratum"],
        ["draw", "tie"],
        {"rank": row_count},
        overall={"rows": row_count},
    )
    # Give each source its own random offset; otherwise very small sources would all land in the middle shard.
    offset = hash_to_unit_interval(xxhash64(lit(seed), "stratum"))
    return ranked_df.select(
        "row", "stratum", ((col("rank") + offset) / col("rows")).alias("fraction")
    )
