"""Column and format profiling for the raw export.

Both profiles start from distinct value counts. A skewed value that makes up a third of a column
collapses to one row, and expensive text functions run once per distinct value instead of once per cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    struct,
    when,
)

from tillhouse.functions import text
from tillhouse.operators.reshape import unpivot_columns
from tillhouse.schemas import EXPORT_FIELDS
from tillhouse.sources.inputs import literal_frame

FIELD_PARSERS = {
    "quantity": text.read_number,
    "invoice_date": text.read_timestamp,
    "unit_price": text.read_number,
    "customer_id": text.read_customer_id,
}

FORMATTED_FIELDS = ("invoice_no", "stock_code", "invoice_date")
RARE_PERCENT = 1


def value_counts(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``rows`` for each ``column_name`` and raw ``value``, including nulls."""
    return (
        unpivot_columns(export, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"))
    )


def count_rows_where(condition: Column) -> Column:
    """Build an aggregate over ``value_counts`` output that counts the export rows matching the condition."""
    return F.sum(when(condition, col("rows")).otherwise(0))


def column_profile(export: DataFrame) -> DataFrame:
    """Profile each column: null, blank, unparseable and distinct counts, length range and most frequent value."""
    column_name = col("column_name")
    value = col("value")
    counts = value_counts(export, EXPORT_FIELDS)
    zero_count_rows = [(field, None, 0) for field in EXPORT_FIELDS]
    zero_counts = literal_frame(
        export.sparkSession, dict(counts.dtypes), zero_count_rows
    )
    is_unparseable = coalesce(
        *(
            when(column_name == field, parse(value).isNull())
            for field, parse in FIELD_PARSERS.items()
        )
    )
    most_frequent = F.min(when(value.isNotNull(), struct(-col("rows"), value, "rows")))
    return (
        counts.unionByName(zero_counts)
        .groupBy(column_name)
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(text.is_blank(value)).alias("blank_count"),
            when(
                column_name.isin(*FIELD_PARSERS),
                count_rows_where(value.isNotNull() & is_unparseable),
            ).alias("unreadable_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["rows"].alias("top_count"),
        )
    )


def format_patterns(
    export: DataFrame, columns: Sequence[str] = FORMATTED_FIELDS
) -> DataFrame:
    """Count the character patterns of each column's trimmed values, with an example of each, and flag rare ones."""
    counts = (
        value_counts(export, columns)
        .filter(isnotnull("value"))
        .withColumn("value", text.trimmed("value"))
    )
    patterns = counts.groupBy(
        "column_name", text.character_pattern("value").alias("pattern")
    ).agg(F.sum("rows").alias("row_count"), F.min("value").alias("example"))
    column_totals = broadcast(
        counts.groupBy("column_name").agg(F.sum("rows").alias("filled"))
    )
    is_rare = col("row_count") * 100 < col("filled") * RARE_PERCENT
    return (
        patterns.join(column_totals, "column_name")
        .withColumn("is_rare", is_rare)
        .drop("filled")
    )
