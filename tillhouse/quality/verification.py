"""Warehouse data quality checks. Parquet enforces no constraints, so keys and required values are validated here."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    length,
    lit,
    struct,
    xxhash64,
)

from tillhouse.functions.columns import only_if, sum_or_zero
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.reshape import union_by_name
from tillhouse.quality.integrity import (
    duplicate_summary,
    largest_duplicate_groups,
    orphan_keys,
    get_placeholder_customers,
)
from tillhouse.schemas import CLEAN_LINE_COLUMNS, FACT_LINES
from tillhouse.sources.catalog import Warehouse
from tillhouse.star.calendar import DECLARED_PERIOD, Period
from tillhouse.star.dimensions import DIMENSIONS, with_durable_key

log = logging.getLogger(__name__)

MAX_CODE_LENGTH = 50
MAX_COUNTRY_LENGTH = 100

# Columns with NOT NULL and UNIQUE constraints, by table.
NOT_NULL_CONSTRAINTS = {
    "staged_lines": [name for name in CLEAN_LINE_COLUMNS if name != "customer_id"],
    "fact_lines": list(FACT_LINES),
    "dim_product": ["product_key", "stock_code", "description"],
    "dim_customer": ["customer_key", "is_guest"],
    "batch_log": ["batch_id", "batch_start", "status"],
}
UNIQUE_CONSTRAINTS = {
    "fact_lines": ["sales_key", "sales_pk_id"],
    "dim_product": ["product_key", "stock_code", "product_pk_id"],
    "dim_customer": ["customer_key", "customer_id", "customer_pk_id"],
    "batch_log": ["batch_id"],
}


class Check(NamedTuple):
    """The result of a check. If the check could not run, ``violations`` is None and ``passed`` is False."""

    check_name: str
    violations: int | None
    passed: bool


CHECK_COLUMNS = {"check_name": "string", "violations": "bigint", "passed": "boolean"}


def verify(warehouse: Warehouse, period: Period = DECLARED_PERIOD) -> list[Check]:
    """Check for empty tables, orphaned or duplicate keys, and null or overlong staged values.

    All scans run concurrently. An unreadable table fails only the checks that depend on it.
    """
    exceeds_max_length = (
        greatest(length("invoice_no"), length("stock_code")) > MAX_CODE_LENGTH
    ) | (length("country") > MAX_COUNTRY_LENGTH)
    staging_checks = {
        "null_invoice": count_if(isnull("invoice_no")),
        "null_stock_code": count_if(isnull("stock_code")),
        "null_quantity": count_if(isnull("quantity")),
        "null_price": count_if(isnull("unit_price")),
        "overlong_values": count_if(exceeds_max_length),
    }
    orphan_checks = {
        f"orphaned_{dimension}s": sum_or_zero(
            only_if(col("dimension") == dimension, "fact_rows")
        )
        for dimension in ("product", "customer", "date")
    }

    def read_orphan_keys() -> DataFrame:
        return orphan_keys(
            *warehouse.read("fact_lines", "dim_product", "dim_customer"), period
        )

    (_, orphan_counts), *table_results = run_concurrently(
        warehouse.spark,
        partial(_scan, read_orphan_keys, orphan_checks),
        partial(_scan, warehouse.staging.read, staging_checks),
        partial(
            _count_long_key_duplicates,
            warehouse.fact.read,
            "repeated_sales_ids",
            "sales_pk_id",
        ),
        partial(
            _scan,
            warehouse.dim_product.read,
            {"repeated_stock_codes": _count_duplicates("stock_code")},
        ),
        partial(
            _scan,
            warehouse.dim_customer.read,
            {"repeated_customer_ids": _count_duplicates("customer_id")},
        ),
    )
    violation_counts = {
        "empty_tables": sum(not row_count for row_count, _ in table_results),
        **orphan_counts,
    }
    for _, counts in table_results:
        violation_counts |= counts
    return [
        Check(name, violations, violations == 0)
        for name, violations in violation_counts.items()
    ]


def store_duplicate_report(warehouse: Warehouse) -> list[DataFrame]:
    """Write and return three reports: duplicates per table, largest staging duplicate groups, and placeholder customers."""
    staged, fact, products, customers = warehouse.read(
        "staged_lines", "fact_lines", "dim_product", "dim_customer"
    )
    reports = {
        "report_duplicates": duplicate_summary(staged, fact, products, customers),
        "report_duplicate_groups": largest_duplicate_groups(staged),
        "report_placeholders": get_placeholder_customers(customers),
    }
    return run_concurrently(
        warehouse.spark,
        *(partial(warehouse.table(name).replace, df) for name, df in reports.items()),
    )


def check_constraints(
    tables: Mapping[str, DataFrame],
    not_null: Mapping[str, Sequence[str]] = NOT_NULL_CONSTRAINTS,
    unique: Mapping[str, Sequence[str]] = UNIQUE_CONSTRAINTS,
) -> DataFrame:
    """Count violations of each declared NOT NULL and UNIQUE constraint. As in SQL, nulls never count as duplicates."""

    def build_result(constraint: str, column: str, violations: Column) -> Column:
        labels = lit(constraint).alias("constraint_kind"), lit(column).alias(
            "column_name"
        )
        return struct(*labels, violations.alias("violations"))

    def check_table(name: str) -> DataFrame:
        results = [
            build_result("not_null", column, count_if(isnull(column)))
            for column in not_null.get(name, ())
        ]
        results += [
            build_result("unique", key, count(key) - count_distinct(key))
            for key in unique.get(name, ())
        ]
        df = (
            with_durable_key(DIMENSIONS[name], tables[name])
            if name in DIMENSIONS
            else tables[name]
        )
        aggregated = df.agg(array(*results).alias("findings"))
        return aggregated.select(lit(name).alias("table_name"), inline("findings"))

    return union_by_name(map(check_table, tables))


def _count_duplicates(key: Column | str) -> Column:
    """Return the row count minus the distinct key count, treating null as one distinct value."""
    return count("*") - count_distinct(key) - (count_if(isnull(key)) > 0).cast("bigint")


def _count_long_key_duplicates(
    read: Callable[[], DataFrame], check_name: str, key: str
) -> tuple[int | None, dict[str, int | None]]:
    """Count duplicate keys. Unique hashes imply unique keys, so full keys are shuffled only if hashes are duplicated."""
    row_count, counts = _scan(read, {check_name: _count_duplicates(xxhash64(key))})
    return (
        _scan(read, {check_name: _count_duplicates(key)})
        if counts[check_name]
        else (row_count, counts)
    )


def _scan(
    read: Callable[[], DataFrame], checks: Mapping[str, Column]
) -> tuple[int | None, dict[str, int | None]]:
    try:
        row_count, *counts = read().agg(count("*"), *checks.values()).first()
    except Exception:
        log.exception("Could not run the checks %s", ", ".join(checks))
        return None, dict.fromkeys(checks)
    return row_count, dict(zip(checks, counts, strict=True))
