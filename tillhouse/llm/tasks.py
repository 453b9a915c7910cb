"""Helpers for running this package's Python code inside Spark tasks, in bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import tillhouse
from tillhouse.sources.files import Location, TemporaryFolder
from tillhouse.sources.scratch import get_shared_folder

LIBRARY_ARCHIVE = "tillhouse.zip"
# Size limit for the slice of an Arrow batch that is converted to Python objects at once.
SLICE_BYTES = 2**20


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless the application was submitted with it."""
    sc = spark.sparkContext
    if any(path.endswith(f"/{LIBRARY_ARCHIVE}") for path in sc.listFiles):
        return
    package_dir = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(
        spark,
        f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/{LIBRARY_ARCHIVE}",
    )
    target.create(buffer.getvalue())
    sc.addPyFile(target.uri)


def python_column(
    spark: SparkSession,
    func: Callable[[list], Iterable],
    return_type: str,
    column: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list and returns one result of SQL type ``return_type`` per value."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(values: pa.Array) -> pa.Array:
        results = [
            pa.array(list(func(chunk.to_pylist())), arrow_type)
            for chunk in _slice_by_bytes(values)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each filter on its result.
    return arrow_udf(apply_to_batch, return_type).asNondeterministic()(column)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples; it must yield tuples matching ``output_schema``."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(_slice_by_bytes, batches))
        rows = chain.from_iterable(
            zip(*(values.to_pylist() for values in chunk.columns)) for chunk in chunks
        )
        for results in iter_batches(transform(rows), 512):
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    return df.mapInArrow(transform_partition, output_schema)


def iter_batches(items: Iterable, batch_size: int) -> Iterator[list]:
    """Yield lists of at most ``batch_size`` items."""
    iterator = iter(items)
    while batch := list(islice(iterator, batch_size)):
        yield batch


def _slice_by_bytes(values: pa.Array | pa.RecordBatch) -> Iterator:
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from _slice_by_bytes(values.slice(0, len(values) // 2))
        yield from _slice_by_bytes(values.slice(len(values) // 2))
    elif len(values):
        yield values
