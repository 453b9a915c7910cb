"""Helpers for combining and reshaping report DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, computing them all in the same job."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def rank_top_n(df: DataFrame, n: int, rank_col: str, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows by ``order``, ranked from 1. Only those rows reach the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order)))
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``value``) rows in a single scan."""
    return df.unpivot([], list(columns), "column_name", "value")
