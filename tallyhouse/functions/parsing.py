"""Strict parsing of raw strings into typed values.

Spark's casts accept many values that are invalid in an extract ("1d", " 7 ", "NaN", "2024-1"), so
the format is validated before casting. Parsing never raises on bad data and does not depend on ANSI
mode or the session time zone: invalid text becomes null, and the caller decides if it is an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Accepted formats. Dates are dd/MM/yyyy or yyyy-MM-dd, and year 0000 is rejected.
_INTEGER_PATTERN = r"-?\d+"
_NUMBER_PATTERN = r"-?\d+(?:\.\d*)?"
_DATE_PATTERN = r"(?:\d\d/\d\d/(?!0000)\d{4}|(?!0000)\d{4}-\d\d-\d\d)"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"


def is_number(text: Column) -> Column:
    """Check whether the text is an integer or a decimal of any size."""
    return _matches_pattern(text, _NUMBER_PATTERN)


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed or out of range.

    Decimals are rounded half away from zero to their scale.
    """
    match data_type:
        case StringType():
            return text
        case IntegralType():
            pattern, normalized = _INTEGER_PATTERN, text
        case FractionalType():
            pattern, normalized = _NUMBER_PATTERN, text
        case DateType():
            pattern = _DATE_PATTERN
            normalized = _to_iso_date(text)
        case TimestampNTZType():
            pattern = _TIMESTAMP_PATTERN
            normalized = _to_iso_date(text)
        case _:
            raise TypeError(
                f"Extracts cannot hold values of type {data_type.simpleString()}."
            )
    return when(_matches_pattern(text, pattern), normalized.try_cast(data_type))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _to_iso_date(text: Column) -> Column:
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    time, dash = text.substr(11, 9), lit("-")
    return when(
        text.contains("/"), concat(year, dash, month, dash, day, time)
    ).otherwise(text)
