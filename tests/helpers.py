"""Helpers for building small test tables and comparing results."""

import math
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tillhouse import schemas
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import input_path

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (10, 12, 18, 38)
    },
}
DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def arrow_table(schema, rows):
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schemas.to_ddl(schema))


def write_table(data_dir, name, rows):
    path = input_path(data_dir, name)
    pq.write_table(arrow_table(schemas.INPUT_TABLES[name], rows), path)
    return path


def export_row(**overrides):
    """Build a synthetic export row whose default values pass every load rule."""
    defaults = (
        "1001",
        "AB01",
        "TEA TRAY",
        "2",
        "3/1/2011 9:30",
        "1.50",
        "7",
        "Norland",
    )
    return dict(zip(schemas.EXPORT_FIELDS, defaults, strict=True)) | overrides


def fact_row(key, invoice_time, quantity=1, price="1.00", **overrides):
    """Build a synthetic fact row for a sale, or for a cancellation if ``quantity`` is negative."""
    timestamp = (
        datetime.fromisoformat(invoice_time)
        if isinstance(invoice_time, str)
        else invoice_time
    )
    return {
        "sales_key": key,
        "sales_pk_id": f"id{key}",
        "product_key": 1,
        "customer_key": 2,
        "date_key": int(f"{timestamp:%Y%m%d}"),
        "invoice_no": str(key),
        "invoice_timestamp": timestamp,
        "quantity": quantity,
        "unit_price": Decimal(price),
        "line_total": Decimal(price) * quantity,
        "is_cancellation": quantity < 0,
        "is_valid_sale": quantity > 0,
        "is_return": quantity < 0,
        "is_guest_purchase": False,
        "batch_id": "first",
        "loaded_at": timestamp,
    } | overrides


def staged_row(invoice_no, invoice_time, quantity=1, price="1.00", **overrides):
    """Build a synthetic staged line for a sale, or for a cancellation if ``quantity`` is negative."""
    sale = fact_row(0, invoice_time, quantity, price)
    text_fields = {
        "invoice_no": invoice_no,
        "stock_code": "AB01",
        "description": "TEA TRAY",
        "country": "Norland",
    }
    return (
        sale
        | text_fields
        | {
            "invoice_date": sale["invoice_timestamp"],
            "customer_id": 7,
            "is_adjustment": False,
        }
        | overrides
    )


def customer_row(key, customer_id, **overrides):
    """Build a synthetic customer dimension row, flagged as a guest if ``customer_id`` is None."""
    flags = {"is_guest": customer_id is None, "is_active": True}
    return {"customer_key": key, "customer_id": customer_id} | flags | overrides


def populate_tables(warehouse, **tables):
    """Overwrite each named core warehouse table with the given rows."""
    for name, rows in tables.items():
        warehouse.table(name).replace(
            create_dataframe(warehouse.spark, schemas.INPUT_TABLES[name], rows)
        )


def values(df, name):
    """Collect a column's values into a sorted list, nulls first."""
    return sorted(
        (row[0] for row in df.select(name).collect()),
        key=lambda value: (value is not None, value),
    )


def row_multiset(df, *columns):
    """Collect a DataFrame's rows into a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        if Path(input_path(data_dir, name)).exists():
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
    return connection


def sql_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same schema and rows as a DuckDB query, allowing rounding error in doubles."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in relation.types]
        assert df.dtypes == [
            (name, DUCKDB_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, dtypes)
        ]
        expected = relation.fetchall()
    actual = [tuple(row) for row in df.collect()]

    def drop_floats(row):
        return tuple(
            value for value, dtype in zip(row, dtypes, strict=True) if dtype != "double"
        )

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [(value is None, value) for value in drop_floats(row)]
        )

    actual_counts = Counter(map(drop_floats, actual))
    expected_counts = Counter(map(drop_floats, expected))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected rows {unexpected}, missing rows {missing}"
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _is_close(one, other):
    return one == other or (
        None not in (one, other)
        and math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(callback):
    """Call ``callback`` with the physical plan of each DataFrame written to Parquet within the context."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer, *args, **kwargs):
        callback(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", inspect_and_write):
        yield


@contextmanager
def counting_scans(spark):
    """Count planned scans per table for every collect, count, persist and Parquet write within the context."""
    scan_counts = Counter()
    dataframe_cls = type(spark.range(0))
    scanned_tables = []

    def track_scans(method):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            leaves = (
                df.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
            )
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    path = leaf.relation().location().rootPaths().head().toString()
                    scanned_tables.extend(
                        re.findall(r"(\w+)(?:/data/write_id=|\.parquet$)", path)
                    )
            return method(target, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, name in [
            (dataframe_cls, "collect"),
            (dataframe_cls, "count"),
            (dataframe_cls, "persist"),
            (DataFrameWriter, "parquet"),
        ]:
            patches.enter_context(
                patch.object(cls, name, track_scans(getattr(cls, name)))
            )
        yield scan_counts
    scan_counts.update(scanned_tables)


def damage(paths):
    """Corrupt the given files so that reading any of them as Parquet fails."""
    assert [path.write_bytes(b"not parquet") for path in paths]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


class CrashingWarehouse(Warehouse):
    """Warehouse wrapper that simulates a crash just before publishing to ``fatal_table``.

    The first ``spared`` publishes to that table succeed. After the crash, publishing to any table fails.
    """

    def __init__(self, warehouse, fatal_table, spared=0):
        self.fatal_table = fatal_table
        self.lives = spared + 1
        super().__init__(warehouse.spark, warehouse.root)

    def table(self, name, *args, **kwargs):
        table = super().table(name, *args, **kwargs)
        original_publish = table.publish

        def publish_or_crash(*publish_args, **publish_kwargs):
            self.lives -= name == self.fatal_table
            if self.lives <= 0:
                raise SimulatedCrash(f"killed before {self.fatal_table}")
            original_publish(*publish_args, **publish_kwargs)

        table.publish = publish_or_crash
        return table


@contextmanager
def running_cases(request, run_case):
    """Submit ``run_case(**params)`` to a thread pool for each selected test that uses the requesting fixture.

    Small jobs spend most of their time in query planning, so they run well concurrently.
    Yields a dict of futures keyed by test node ID.
    """
    pool = ThreadPoolExecutor(6)
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    try:
        yield {
            item.nodeid: pool.submit(run_case, **item.callspec.params) for item in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
