"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_multiply
from pyspark.sql.types import DecimalType

from tallyhouse.model.sales import MONEY_TYPE

TOTAL_TYPE = DecimalType(28, 2)


def convert_currency(amount: Column, rate: Column) -> Column:
    """Return ``amount * rate`` rounded half away from zero to cents, or null on overflow."""
    return (amount * rate).try_cast(MONEY_TYPE)


def convert_currency_total(amount: Column, rate: Column) -> Column:
    """Convert an aggregated amount, with the same rounding as ``convert_currency``.

    The full product exceeds Spark's 38-digit precision and would be rounded twice, so the integer
    and fractional parts of the rate are applied separately. Only the latter needs rounding.
    """
    fractional_rate = rate % 1
    integer_rate = (rate - fractional_rate).cast(DecimalType(10, 0))
    exact_part = try_multiply(amount, integer_rate).try_cast(TOTAL_TYPE)
    rounded_part = (amount * fractional_rate.cast(DecimalType(8, 8))).cast(TOTAL_TYPE)
    return (exact_part + rounded_part).try_cast(TOTAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
