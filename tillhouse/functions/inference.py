"""Schema inference for raw tables: column names from headers and column types from values."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, translate, when

from tillhouse.functions.text import padded_pattern, read_timestamp, trimmed

# Per-value type flags. Their bitwise OR over a column captures all that type inference needs from its values.
NULL = 1
INTEGER = 2
DECIMAL = 4
BOOLEAN = 8
OTHER = 16


def normalize_header(header: str) -> str:
    """Convert a header to a raw table column name: lowercase, with underscores for spaces and hyphens."""
    return header.lower().replace(" ", "_").replace("-", "_")


def normalize_header_column(header: Column) -> Column:
    """Apply the ``normalize_header`` rules to a column of headers."""
    return translate(lower(header), " -", "__")


def infer_value_type(text: Column) -> Column:
    """Return the flag of the narrowest type that matches the trimmed string."""
    return (
        when(text.isNull(), NULL)
        .when(text.rlike(padded_pattern(r"[+-]?[0-9]{1,18}+")), INTEGER)
        .when(text.rlike(padded_pattern(r"[+-]?[0-9]++(?:\.[0-9]++)?")), DECIMAL)
        .when(text.rlike(padded_pattern("(?i:true|false)")), BOOLEAN)
        .otherwise(OTHER)
    )


def inferred_type(name: Column, kinds: Column) -> Column:
    """Infer a column's type from its normalized name and the bitwise OR of its values' type flags."""
    non_null_flags = kinds.bitwiseAND(~NULL)
    return (
        when(name.contains("date") & ~name.contains("id"), "timestamp")
        .when(non_null_flags == 0, "text")
        .when(kinds == INTEGER, "bigint")
        .when(non_null_flags.bitwiseAND(BOOLEAN | OTHER) == 0, "numeric")
        .when(kinds == BOOLEAN, "boolean")
        .otherwise("text")
    )


def cast_to_inferred_type(text: Column, type_name: str) -> Column:
    """Cast a string to an inferred non-text type, returning null where the cast fails."""
    if type_name == "timestamp":
        return read_timestamp(text)
    return trimmed(text).try_cast(
        "decimal(38,9)" if type_name == "numeric" else type_name
    )
