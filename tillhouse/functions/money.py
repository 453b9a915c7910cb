"""Exact arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tillhouse.functions.columns import to_column

PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning zero if there are no non-null values."""
    return coalesce(total(amount), lit(0).cast(TOTAL_TYPE))


def divide_to_cents(
    amount: Column, count: Column, result_type: str = TOTAL_TYPE
) -> Column:
    """Return ``amount / count`` rounded half away from zero to cents.

    Decimal division followed by rounding to cents would round twice, giving the wrong result for a
    quotient just below a half cent. Integer division on cents rounds only once.
    """
    dividend = F.abs(amount.cast("decimal(32,2)")) * 200 + count
    divisor = count * 2
    cents = (dividend - dividend % divisor) / divisor
    return (when(amount < 0, -cents).otherwise(cents) / 100).cast(result_type)


def mean_to_cents(amount: str, result_type: str = AMOUNT_TYPE) -> Column:
    """Return the mean of the amounts, rounded half away from zero to cents."""
    return divide_to_cents(F.sum(amount), F.count(amount), result_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null where the denominator is null or zero."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
