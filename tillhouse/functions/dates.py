"""Date expressions for timezone-naive timestamps. None depends on the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofweek,
    floor,
    lit,
    substring,
    to_date,
    trunc,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def to_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to a date."""
    return to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_day(timestamp), "month")


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    day = to_day(timestamp)
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def weekday_number(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Return whether the day is a Saturday or a Sunday."""
    return weekday_number(day).isin(0, 6)


def month_name(day: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(day, "MMMM")


def day_name(day: Column | str) -> Column:
    """Return the full English weekday name."""
    return date_format(day, "EEEE")


def format_timestamp(column_name: str) -> Column:
    """Format a timestamp column as ``YYYY-MM-DD HH:MM:SS``, dropping fractional seconds."""
    return substring(col(column_name).cast("string"), 1, 19)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")
