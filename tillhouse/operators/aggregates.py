"""Grouped aggregations with support for exact distinct counts and high-cardinality keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, xxhash64

from tillhouse.operators.spreading import (
    choose_partition_key,
    spread,
    estimate_key_distribution,
)


@dataclass(frozen=True)
class DistinctCount:
    """An aggregation for ``summarize`` that counts distinct non-null values exactly."""

    value: Column | str


def summarize(
    df: DataFrame, keys: Sequence[str], **aggregations: Column | DistinctCount
) -> DataFrame:
    """Group by the non-null ``keys`` and return one row per group, with the aggregations in the order given.

    The input is scanned once. Spark expands each row once per distinct-count column and shuffles by
    grouping key and value together, so even a heavily skewed group is distributed across all tasks.
    """
    columns = (
        count_distinct(agg.value) if isinstance(agg, DistinctCount) else agg
        for agg in aggregations.values()
    )
    return df.groupBy(*keys).agg(
        *(
            column.alias(name)
            for name, column in zip(aggregations, columns, strict=True)
        )
    )


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregations)`` in bounded memory when the keys are nearly unique.

    Map-side aggregation would hold a whole input split in memory and barely shrink the shuffle, so rows are first
    repartitioned by the leading key. Only hot keys, with too many rows for one task, are aggregated map-side.
    """
    first_key_hash = xxhash64(keys[0])
    full_key_hash = xxhash64(*keys)
    key_stats = estimate_key_distribution(df, first_key_hash)
    hot_keys = (
        estimate_key_distribution(df, full_key_hash).crowded()
        if key_stats.crowded()
        else []
    )
    keyed = df.filter(~full_key_hash.isin(hot_keys)).withColumn(
        "_route", choose_partition_key(key_stats, first_key_hash, full_key_hash)
    )
    aggregated = (
        spread(keyed, key_stats.rows, "_route")
        .groupBy(*keys, "_route")
        .agg(*aggregations)
        .drop("_route")
    )
    return (
        aggregated.unionByName(
            df.filter(full_key_hash.isin(hot_keys)).groupBy(*keys).agg(*aggregations)
        )
        if hot_keys
        else aggregated
    )
