"""Exact quantiles per group, without collecting a group's values into a single partition."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from tillhouse.operators.running import CHUNK_COLUMN, add_running_aggregates, summed
from tillhouse.sources.scratch import materialize

# Width of each chunk's value range. It bounds how many of a group's distinct values are sorted together.
CHUNK_WIDTH = 4096


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` n and, for each quantile q, the value at rank ceil(q*n).

    Equal values are counted before the shuffle, and ranks are cumulative sums of those counts.
    ``weight`` optionally names a column of frequency weights. Keys and values must not be null.
    """
    counts = df.groupBy(*keys, value_col).agg(
        (F.sum(weight) if weight else count("*")).alias("count")
    )
    counts = materialize(
        counts.withColumn(CHUNK_COLUMN, floor(col(value_col) / CHUNK_WIDTH))
    )
    count_sum = summed(col("count"))
    ranked = add_running_aggregates(
        counts,
        keys,
        [value_col],
        before={"below": count_sum},
        overall={"value_count": count_sum},
    )

    def compute_quantile(q: Fraction) -> Column:
        reaches_rank = (col("below") + col("count")) * q.denominator >= col(
            "value_count"
        ) * q.numerator
        return F.min(when(reaches_rank, col(value_col)))

    return ranked.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"),
        *(compute_quantile(q).alias(name) for name, q in quantiles.items()),
    )
