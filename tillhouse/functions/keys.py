"""Durable keys: hashes of business keys that are stable across rebuilds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    md5,
    substring,
    substring_index,
    trim,
    unhex,
    when,
)

from tillhouse.functions.dates import format_timestamp

SOURCE_SYSTEM = "invoices"


def normalize_code(code: Column | str) -> Column:
    """Trim and lowercase a code for matching."""
    return lower(trim(code))


def product_category(stock_code: Column | str) -> Column:
    """Return the product category: the first two characters of the stock code."""
    return substring(stock_code, 1, 2)


def product_identity() -> Column:
    """Compute ``product_pk_id`` from the ``stock_code`` column."""
    return _hash_fields(normalize_code("stock_code"), lit(SOURCE_SYSTEM))


def account_name() -> Column:
    """Return the customer ID as a string. If it is missing, return GUEST for the guest row and null otherwise."""
    return coalesce(col("customer_id").cast("string"), when(col("is_guest"), "GUEST"))


def customer_identity() -> Column:
    """Compute ``customer_pk_id`` from the ``customer_id`` and ``is_guest`` columns."""
    return _hash_fields(coalesce(account_name(), lit("NULL")), lit(SOURCE_SYSTEM))


def sale_id_hash() -> Column:
    """Compute ``sales_pk_id`` for a staged line. Lines that differ only in description or customer get the same ID."""
    return _hash_fields(
        normalize_code("invoice_no"),
        normalize_code("stock_code"),
        format_timestamp("invoice_date"),
        col("quantity").cast("string"),
        col("unit_price").cast("string"),
    )


def sale_invoice_key() -> Column:
    """Return a staged line's invoice key: the first field of the sale ID's hash input, so equal IDs share a key."""
    return substring_index(
        coalesce(normalize_code("invoice_no"), normalize_code("stock_code")), "|", 1
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Compute a 16-byte MD5 digest of string columns. The separator and null marker bytes never occur in UTF-8."""
    separator, null_marker = (
        lit(marker).cast("string") for marker in (b"\xff", b"\xfe")
    )
    return unhex(
        md5(
            concat_ws(
                "",
                *(
                    part
                    for name in columns
                    for part in (coalesce(name, null_marker), separator)
                )
            )
        )
    )


def _hash_fields(*fields: Column) -> Column:
    return md5(concat_ws("|", *fields))
