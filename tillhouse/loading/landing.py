"""Load source data into the raw landing table, before any business rules are applied."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, count_if, lit, when

from tillhouse.functions.columns import only_if
from tillhouse.functions.inference import (
    OTHER,
    cast_to_inferred_type,
    inferred_type,
    normalize_header,
    infer_value_type,
)
from tillhouse.functions.text import is_blank
from tillhouse.loading.runs import start_run
from tillhouse.operators.aggregates import aggregate_high_cardinality
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.catalog import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingResult:
    """The stored rows, the inferred type of each source column, and the number of rows removed."""

    stored: DataFrame
    column_types: dict[str, str]
    rows_removed: int

    def texts(self) -> DataFrame:
        """Return the stored rows with every source column as its original string."""
        return self.stored.select(
            *(
                col(_text_column_name(name, column_type)).alias(name)
                for name, column_type in self.column_types.items()
            )
        )


def load_raw_table(
    warehouse: Warehouse, source: DataFrame, table_name: str = "raw_invoice_lines"
) -> LandingResult:
    """Overwrite a raw table with ``source``, whose columns must all be strings.

    Blank strings become null, and empty and duplicate rows are dropped. Each column is cast to its
    inferred type. Cast columns keep their original string in ``<name>_text``, so no value is lost,
    including unparseable dates.
    """
    column_names = [normalize_header(name) for name in source.columns]
    raw_df = source.toDF(*column_names).select(
        *(when(~is_blank(name), col(name)).alias(name) for name in column_names)
    )
    column_types = infer_column_types(raw_df)

    observation = Observation()
    has_value = coalesce(*column_names).isNotNull()
    deduplicated = aggregate_high_cardinality(
        raw_df, column_names, count("*").alias("_copies")
    )
    df = deduplicated.observe(
        observation, (F.sum("_copies") - count_if(has_value)).alias("removed")
    ).filter(has_value)
    cast_types = {
        name: column_type
        for name, column_type in column_types.items()
        if column_type != "text"
    }
    df = df.withColumns(
        {
            _text_column_name(name, column_type): col(name)
            for name, column_type in cast_types.items()
        }
    )
    df = df.withColumns(
        {
            name: cast_to_inferred_type(col(name), column_type)
            for name, column_type in cast_types.items()
        }
    )
    stored = warehouse.table(table_name).replace(
        df.drop("_copies").withColumns(start_run(warehouse).stamps())
    )

    rows_removed = observation.get.get("removed") or 0
    log.info("Landed %s without %d empty or repeated rows", table_name, rows_removed)
    return LandingResult(stored, column_types, rows_removed)


def infer_column_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer a type that fits all values of each string column, ignoring all-null rows.

    A single value that is neither numeric nor boolean determines the column's type, so the scan
    stops at the first one. Only columns with no such value need a full scan.
    """
    has_value = coalesce(*raw_df.columns).isNotNull()

    def build_type_mask(name: str) -> Column:
        value_type = infer_value_type(col(name))
        if not raw_df.filter(value_type == OTHER).isEmpty():
            return lit(OTHER)
        return coalesce(bit_or(only_if(has_value, value_type)), lit(0))

    type_masks = run_concurrently(
        raw_df.sparkSession,
        *(partial(build_type_mask, name) for name in raw_df.columns),
    )
    types = raw_df.agg(
        *map(inferred_type, map(lit, raw_df.columns), type_masks)
    ).first()
    return dict(zip(raw_df.columns, types, strict=True))


def _text_column_name(name: str, column_type: str) -> str:
    return name if column_type == "text" else f"{name}_text"
