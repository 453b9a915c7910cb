"""Corpus table schemas and column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    lit,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

from tillhouse.functions.columns import to_column
from tillhouse.operators.joins import get_shuffle_partitions
from tillhouse.operators.running import CHUNK_COLUMN
from tillhouse.sources.inputs import input_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Use more chunks than partitions so that hash partitioning distributes them evenly.
CHUNKS_PER_PARTITION = 4


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.schema(TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string."""
    return coalesce(to_column(text), lit(""))


def null_safe_key(value: Column | str) -> Column:
    """Encode each value as a distinct non-null string key, so that null joins and groups like any other value."""
    return null_to_empty(concat(lit("="), to_column(value).cast("string")))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide two integers, truncating toward zero without losing precision on large values."""
    return call_function("div", to_column(dividend), lit(divisor))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def hash_to_unit_interval(hash_col: Column | str) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return shiftright(to_column(hash_col), 12) / float(2**52) + 0.5


def bounded_sample(
    df: DataFrame, hash_col: Column, max_rows: int, *tiebreakers: str
) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest 64-bit ``hash_col`` values, sorted by hash.

    A pre-filter keeps about twice that many rows. Without it, every task would emit its own ``max_rows`` candidates.
    """
    return (
        df.filter(hash_to_unit_interval(hash_col) * df.count() < 2 * max_rows + 50)
        .orderBy(hash_col, *tiebreakers)
        .limit(max_rows)
    )


def assign_range_chunks(df: DataFrame, fraction: Column) -> DataFrame:
    """Assign rows to running-aggregate chunks by ranges of ``fraction``, which should be uniform between 0 and 1."""
    return df.withColumn(
        CHUNK_COLUMN,
        floor(fraction * (CHUNKS_PER_PARTITION * get_shuffle_partitions(df))),
    )


def add_salt(df: DataFrame, *salt_cols: Column | str) -> DataFrame:
    """Add a salt as the chunk column of an overall aggregate, so that hot keys are spread across tasks."""
    return df.withColumn(
        CHUNK_COLUMN, pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(df)))
    )


def unpack_struct(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select the fields of ``struct_col`` followed by ``extra_cols``, which replace fields with the same names.

    Operators wrap their input columns in a struct to avoid name collisions with intermediate columns.
    """
    field_names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col(struct_col)[name].alias(name) for name in field_names), *extra_cols
    )
