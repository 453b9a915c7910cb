"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log1p,
    when,
)


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated only once. Use with ``withColumn``.

    Spark inlines a regular column expression into every filter that uses it, so an expensive one would run repeatedly.
    """
    return explode(array(value))


def only_if(condition: Column | str, value: Column | str) -> Column:
    """Return the value where the condition is true and null otherwise, for conditional aggregation."""
    return when(to_column(condition), to_column(value))


def sum_or_zero(column: Column | str) -> Column:
    """Sum an integer column, returning zero if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def log_scale(value: Column | str) -> Column:
    """Return ln(1 + x) with negatives clipped to zero, so that a few wholesalers don't dominate a model feature."""
    return log1p(greatest(to_column(value).cast("double"), lit(0.0)))
