"""Read input tables with their declared schemas."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from tillhouse.schemas import INPUT_TABLES, Columns, to_ddl


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        input_path(data_dir, name)
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables from ``data_dir``, in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return literal_frame(spark, columns, []).filter(lit(False))


def literal_frame(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a log entry, without using a Python worker."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    records = from_json(
        lit(rows_json), f"array<struct<{to_ddl(columns)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(records))
