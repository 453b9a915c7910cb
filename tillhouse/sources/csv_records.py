"""Parse source CSV files, given as one row per record: ``file_name``, ``record_no``, ``content``.

Spark's CSV reader applies one column order to all files and tolerates malformed quoting. Headers
vary between source files and every record must be accounted for, so records are split with regular
expressions instead. Each record only needs its file's header, so large files stay distributed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    bit_or,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.inference import (
    inferred_type,
    normalize_header_column,
    infer_value_type,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import deduplicate_by_key
from tillhouse.schemas import EXPORT_HEADERS
from tillhouse.sources.scratch import materialize

# The source system's encoding. UTF-8 files are also supported.
ENCODING = "ISO-8859-1"

# Field values that are parsed as null.
NULL_VALUES = ["", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"]

# Data record classes in order of precedence; each record is assigned the first match.
RECORD_CLASSES = ["empty", "broken", "long", "short", "good"]

# Patterns for a quoted or unquoted CSV field.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"({QUOTED_CONTENT_PATTERN})"|([^",]*+))'
# A Unicode noncharacter reserved for internal use, so it should never appear in a field.
_BOUNDARY_SENTINEL = chr(0xFDD0)
_BYTE_ORDER_MARK = chr(0xFEFF)


def parse_file_headers(records: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Materialize one row per file with its ``header`` names, export field ``positions`` and ``missing_columns``."""
    # Files usually start at the same record number, so a small semi join filters down to just the headers.
    first_record_nos = (
        records.groupBy("file_name")
        .agg(F.min("record_no").alias("record_no"))
        .select("record_no")
        .distinct()
    )
    header_records = deduplicate_by_key(
        lookup_join(records, first_record_nos, "record_no", "left_semi"),
        ["file_name"],
        "record_no",
        pick=F.min,
    )
    header_names = coalesce(
        _split_fields(btrim(decode("content", encoding), lit(_BYTE_ORDER_MARK))),
        array(),
    )
    required_names = lit(list(EXPORT_HEADERS.values()))
    headers = header_records.select(
        "file_name", col("record_no").alias("header_no"), header_names.alias("header")
    )
    layout_columns = {
        "width": size("header"),
        "positions": transform(
            required_names, lambda name: array_position("header", name).cast("int") - 1
        ),
        "missing_columns": array_join(array_except(required_names, "header"), ","),
    }
    return materialize(headers.withColumns(layout_columns))


def classify_records(
    records: DataFrame, encoding: str = ENCODING, headers: DataFrame | None = None
) -> DataFrame:
    """Add each record's ``fields`` and its ``record_class``: header, or one of ``RECORD_CLASSES``.

    Pass ``headers`` to reuse an existing ``parse_file_headers`` result.
    """
    headers = parse_file_headers(records, encoding) if headers is None else headers
    record_class = (
        when(col("record_no") == col("header_no"), "header")
        .when(length("content") == 0, "empty")
        .when(col("fields").isNull(), "broken")
        .when(size("fields") > col("width"), "long")
        .when(size("fields") < col("width"), "short")
        .otherwise("good")
    )
    return (
        lookup_join(records, headers.drop("header"), "file_name")
        .withColumn("text", decode("content", encoding))
        .withColumn("fields", evaluate_once(_split_fields(col("text"))))
        .withColumn("record_class", record_class)
    )


def parse_records(records: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Parse each record once, returning an export ``row`` if usable, or its ``content`` and a ``reason`` if rejected."""
    reason = (
        when(
            col("missing_columns") != "", concat(lit("file lacks "), "missing_columns")
        )
        .when(col("record_class") == "broken", "broken quoting")
        .when(col("record_class") == "long", "more fields than the header")
    )
    values = [
        _get_field_value(col("positions")[index]).alias(name)
        for index, name in enumerate(EXPORT_HEADERS)
    ]
    row = when(_is_usable() & (col("missing_columns") == ""), struct(*values))
    rejection_columns = reason.alias("reason"), when(
        reason.isNotNull(), col("content")
    ).alias("content")
    classified = classify_records(records, encoding)
    return classified.select(
        "file_name", "record_no", *rejection_columns, evaluate_once(row).alias("row")
    )


def get_export_rows(parsed_records: DataFrame) -> DataFrame:
    """Return ``file_name`` and the eight export string fields for usable records in files with all required columns."""
    return parsed_records.filter(isnotnull("row")).select("file_name", "row.*")


def get_rejected_records(parsed_records: DataFrame) -> DataFrame:
    """Return malformed records and all records from rejected files, with their raw bytes and rejection ``reason``."""
    return parsed_records.filter(isnotnull("reason")).drop("row")


def validate_files(records: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Report each file's missing required columns, extra column count and record count per class."""
    count_columns = [f"{name}_records" for name in RECORD_CLASSES]
    headers = parse_file_headers(records, encoding)
    counts = (
        classify_records(records, encoding, headers)
        .groupBy("file_name")
        .agg(
            *(
                count_if(col("record_class") == name).alias(f"{name}_records")
                for name in RECORD_CLASSES
            )
        )
    )
    extra_column_count = size(
        F.filter("header", lambda name: ~name.isin(*EXPORT_HEADERS.values()))
    )
    is_accepted = col("missing_columns") == ""
    return counts.join(headers, "file_name").select(
        "file_name",
        "missing_columns",
        extra_column_count.alias("extra_columns"),
        *count_columns,
        is_accepted.alias("accepted"),
    )


def infer_schemas(records: DataFrame, encoding: str = ENCODING) -> DataFrame:
    """Infer each file's schema from all usable records, returning each column's normalized name, type and null count."""
    headers = parse_file_headers(records, encoding)
    values = (
        classify_records(records, encoding, headers)
        .filter(_is_usable())
        .select(
            "file_name",
            "fields",
            explode(sequence(lit(0), col("width") - 1)).alias("place"),
        )
        .withColumn("value", _get_field_value(col("place")))
    )
    column_stats = values.groupBy("file_name", "place").agg(
        bit_or(infer_value_type(col("value"))).alias("kinds"),
        count_if(isnull("value")).alias("null_count"),
    )
    columns = headers.select("file_name", posexplode("header").alias("place", "header"))
    column_name = normalize_header_column(col("header"))
    return (
        columns.join(column_stats, ["file_name", "place"], "left")
        .fillna(0, ["kinds", "null_count"])
        .select(
            "file_name",
            (col("place") + 1).alias("position"),
            column_name.alias("column_name"),
            inferred_type(column_name, col("kinds")).alias("inferred_type"),
            "null_count",
        )
    )


def _is_usable() -> Column:
    return col("record_class").isin("short", "good")


def _split_fields(text: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    delimited = substr(
        regexp_replace(
            concat(lit(","), text), f",{FIELD_PATTERN}", f"{_BOUNDARY_SENTINEL}$1$2"
        ),
        lit(2),
    )
    unquoted_fields = split(replace(delimited, lit('""'), lit('"')), _BOUNDARY_SENTINEL)
    is_well_formed = text.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    return when(~text.contains('"'), split(text, ",")).when(
        is_well_formed, unquoted_fields
    )


def _get_field_value(index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is absent or in ``NULL_VALUES``."""
    field = get("fields", index)
    return when(~array_contains(lit(NULL_VALUES), field), field)
