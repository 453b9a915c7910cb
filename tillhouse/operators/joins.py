"""Joins that broadcast only within a size threshold and handle key skew above it.

The threshold is the session's ``spark.sql.autoBroadcastJoinThreshold``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.spreading import (
    MAX_HOT_KEYS,
    spread,
    estimate_key_distribution,
)
from tillhouse.sources.scratch import materialize

# Estimated broadcast size of one hash digest or ID.
KEY_BYTES = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated sizes of ``df`` and of its source files are both within the broadcast threshold."""
    plan = df._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    source_bytes = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return max(
        source_bytes, int(plan.stats().sizeInBytes())
    ) <= _get_broadcast_threshold(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per key.

    A small lookup is broadcast to avoid shuffling ``df``. Spark estimates a filtered or aggregated
    table at the size of its input, so a lookup that appears too large is materialized and measured
    first. If ``df`` is small, such as a micro-batch, only the matching lookup rows are materialized.
    A lookup that is still too large uses a shuffle join with salted hot keys. ``how`` is inner, left,
    left_semi or left_anti. Passing a persisted ``sample`` of ``df`` avoids the scan that detects hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not fits_broadcast(lookup):
        if fits_broadcast(df):
            lookup = lookup.join(
                broadcast(df.select(*keys).distinct()), keys, "left_semi"
            )
        lookup = materialize(lookup)
        if not fits_broadcast(lookup):
            return _salted_join(df, lookup, keys, how, sample)
    return df.join(broadcast(lookup), keys, how)


def filter_new_rows(
    df: DataFrame, history: DataFrame, key: str, batch: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``history``. Expects one row per key.

    In the usual case of a small batch and a large history, the history is only scanned for the
    batch's keys and never shuffled. Pass ``batch`` if it provides those keys more cheaply than ``df``.
    Batch size is estimated by row count, since computed keys can be far larger than their source files.
    """
    existing_keys = history.select(key)
    batch_keys = (df if batch is None else batch).select(key)
    if fits_broadcast(existing_keys):
        existing_keys = broadcast(existing_keys)
    elif batch_keys.count() * KEY_BYTES <= _get_broadcast_threshold(df):
        existing_keys = existing_keys.join(broadcast(batch_keys), key, "left_semi")
    else:
        existing_keys = existing_keys.hint("merge")
    return df.join(existing_keys, key, "left_anti")


def find_existing_keys(
    batch: DataFrame, history: DataFrame, key: str, n_rows: int | None = None
) -> DataFrame:
    """Return the ``history`` keys that also occur in ``batch``, with the other columns of the matching batch rows.

    The join uses only a hash of the key, so a rare hash collision can produce a false positive.
    As in ``filter_new_rows``, the history is never shuffled for a small batch.
    The batch is counted unless ``n_rows`` is given.
    """
    existing_keys = history.select(key, xxhash64(key).alias("_hash"))
    incoming = batch.withColumn("_hash", xxhash64(key)).drop(key)
    if fits_broadcast(history.select(key)):
        existing_keys = broadcast(existing_keys)
    elif (
        n_rows := incoming.count() if n_rows is None else n_rows
    ) * KEY_BYTES <= _get_broadcast_threshold(batch):
        incoming = broadcast(incoming)
    else:
        incoming = spread(incoming, n_rows, "_hash").hint("merge")
    return existing_keys.join(incoming, "_hash").drop("_hash")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    sample: DataFrame | None,
) -> DataFrame:
    key_hash = xxhash64(*keys)
    key_stats = estimate_key_distribution(df, key_hash, sample)
    # Salt keys with more than 1/MAX_HOT_KEYS of the rows. Leave the rest to AQE skew join handling.
    is_hot = key_hash.isin(
        [
            key
            for key, count in key_stats.commonest.items()
            if count * MAX_HOT_KEYS > key_stats.rows
        ]
    )
    num_salts = when(is_hot, get_shuffle_partitions(df)).otherwise(1)
    # Salting by input partition ID also separates identical rows, and is stable across task retries.
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    cast_lookup = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_lookup = cast_lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
