"""Running aggregates over ordered groups of any size.

A plain window processes a whole group in one task. Here each group is split into ordered chunks
that are scanned independently, and only one partial aggregate row per chunk is exchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from tillhouse.sources.scratch import materialize

CHUNK_COLUMN = "chunk"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ``value``, with a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def summed(value: Column) -> RunningAggregate:
    """Return a running sum, which is zero for an empty window."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def highest(value: Column) -> RunningAggregate:
    """Return a running maximum, which ignores nulls and is null for an empty window."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: Column) -> RunningAggregate:
    """Return a running minimum, which ignores nulls and is null for an empty window."""
    return RunningAggregate(value, F.min, least)


def assign_range_chunks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` into evenly sized chunks, and add an ascending ``chunk`` ID.

    Range boundaries are sampled, so the result is materialized to give every reader the same chunks.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(CHUNK_COLUMN, spark_partition_id())
    )


def add_running_aggregates(
    chunked: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
    overall: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add per-group aggregates over preceding rows (``before``), following rows (``after``) or all rows (``overall``).

    ``before`` and ``after`` exclude the current row. ``chunked`` needs a ``chunk`` column that is
    non-decreasing in ascending ``order`` within each group; neither it nor the ``keys`` may be null.
    """
    before, after, overall = before or {}, after or {}, overall or {}
    aggregates = {**before, **after, **overall}

    def build_window(
        name: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ):
        window = Window.partitionBy(*partition_cols)
        if name in overall:
            return window
        direction = asc if name in before else desc
        return window.orderBy(*map(direction, order_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def finalize_aggregate(name: str, agg: RunningAggregate) -> Column:
        cross_chunk = col(f"_carried_{name}")
        if name in overall:
            return cross_chunk
        return agg.combine(
            cross_chunk,
            agg.aggregate(agg.value).over(
                build_window(name, [*keys, CHUNK_COLUMN], order)
            ),
        )

    partial_aggs = chunked.groupBy(*keys, CHUNK_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_chunk_aggs = partial_aggs.select(
        *keys,
        CHUNK_COLUMN,
        *(
            agg.aggregate(col(name))
            .over(build_window(name, keys, [CHUNK_COLUMN]))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return chunked.join(cross_chunk_aggs, [*keys, CHUNK_COLUMN]).select(
        *chunked.columns,
        *(
            finalize_aggregate(name, agg).alias(name)
            for name, agg in aggregates.items()
        ),
    )
