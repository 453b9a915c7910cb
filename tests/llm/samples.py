"""Synthetic documents for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.llm.corpus import TABLES
from tillhouse.sources.inputs import input_path

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
# Names that collide with the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "chunk row key size count rank draw bytes version sketch offset ids votes number state a.b".split()


def prose(seed, words=120):
    rng = random.Random(seed)
    random_words = ("".join(rng.choices(SYLLABLES, k=3)) for _ in range(words))
    return (
        " ".join(rng.choice([word, word, word, "the", "and"]) for word in random_words)
        + "."
    )


def table(spark, name, rows):
    """Build a DataFrame for a corpus table from tuples, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(DataType.fromDDL(TABLES[name]))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table, TABLES[name])


def documents(spark, texts):
    return table(spark, "documents", list(enumerate(texts)))


def with_conflicting_columns(rows):
    return rows.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c", "en", ""),
    (4, prose(4), "en", "web"),
    (4, prose(4), "en", "web"),
    (5, prose(4), "en", "books"),
    (None, prose(6), "en", "web"),
    (
        -(2**63),
        "Ünï\N{NO-BREAK SPACE}cödé \U0001f600\x00 ~ <|endoftext|> e\N{COMBINING ACUTE ACCENT}\x1c!",
        None,
        "é",
    ),
    (2**63 - 1, prose(7, 150_000), "en", None),
]


def edge_case_documents(spark):
    """Build a DataFrame of edge-case documents.

    Covers null, empty, blank and very long texts, null and extreme IDs, a duplicate row, a tie,
    and conflicting column names.
    """
    return with_conflicting_columns(table(spark, "documents", EDGE_CASE_DOCUMENTS))


def stored(data_dir, name):
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).fetchall()
