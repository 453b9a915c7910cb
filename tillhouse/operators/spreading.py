"""Repartitioning that scales the task count with the row count to keep the work per task bounded.

Row counts and hot keys are estimated from a sample, which affects only partitioning, never results.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, when

# A task needs about 100 MB to sort or aggregate this many invoice lines.
ROWS_PER_TASK = 250_000
# Exclusive upper bound on the number of keys treated as hot.
MAX_HOT_KEYS = 256
SAMPLE_FRACTION = 0.01


class KeyDistribution(NamedTuple):
    """Estimated row counts: the total (``rows``) and those of the most frequent key hashes (``commonest``)."""

    rows: int
    commonest: dict[int, int]

    def crowded(self) -> list[int]:
        """Return the hashes of hot keys, those with more than ``ROWS_PER_TASK`` rows."""
        return [
            key_hash
            for key_hash, rows in self.commonest.items()
            if rows > ROWS_PER_TASK
        ]


def draw_sample(rows: DataFrame) -> DataFrame:
    """Sample ``rows`` for estimating key distributions. Computing the sample requires a full scan."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def estimate_key_distribution(
    rows: DataFrame, key_hash: Column, sample: DataFrame | None = None
) -> KeyDistribution:
    """Estimate the total row count and the counts of the most frequent ``key_hash`` values.

    Several estimates share one scan if they are given the same persisted ``sample`` from ``draw_sample``.
    """
    sample = (draw_sample(rows) if sample is None else sample).select(
        key_hash.alias("fingerprint")
    )
    counts = (
        sample.rollup("fingerprint")
        .count()
        .orderBy(desc("count"), "fingerprint")
        .take(MAX_HOT_KEYS)
    )
    estimates = {key: round(count / SAMPLE_FRACTION) for key, count in counts}
    # The rollup's grand total row has a null key.
    return KeyDistribution(estimates.pop(None, 0), estimates)


def estimate_task_count(rows: int) -> int:
    """Return the number of tasks needed for the given row count."""
    return max(math.ceil(rows / ROWS_PER_TASK), 1)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, deriving the partition count from the estimated number of ``rows``.

    If the input is too small to occupy all cores, Spark chooses the partition count instead.
    """
    num_partitions = estimate_task_count(rows)
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)


def choose_partition_key(
    key_stats: KeyDistribution, coarse_hash: Column, fine_hash: Column
) -> Column:
    """Return ``coarse_hash``, falling back to ``fine_hash`` where ``key_stats`` shows the coarse key is hot.

    Related rows, such as the lines of an invoice, compress far better when shuffled to the same partition.
    """
    hot_keys = key_stats.crowded()
    may_be_truncated = len(hot_keys) == MAX_HOT_KEYS - 1
    return (
        fine_hash
        if may_be_truncated
        else when(coarse_hash.isin(hot_keys), fine_hash).otherwise(coarse_hash)
    )
