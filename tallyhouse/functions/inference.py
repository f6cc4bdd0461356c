"""Infer the narrowest type that fits all values in a raw string column."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, when
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.functions.parsing import is_number, parse_as_type

INFERABLE_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}

# Bit flags, so that the value types found in a column can be aggregated with a bitwise OR.
_INTEGER = 1
_NUMBER = 2
_DATE = 4
_TIMESTAMP = 8
_OTHER = 16


def inferred_type(text: Column) -> Column:
    """Aggregate to the first ``INFERABLE_TYPES`` name that fits, or string if all are null."""
    type_mask = bit_or(
        when(parse_as_type(text, LongType()).isNotNull(), _INTEGER)
        .when(is_number(text), _NUMBER)
        .when(parse_as_type(text, DateType()).isNotNull(), _DATE)
        .when(parse_as_type(text, TimestampNTZType()).isNotNull(), _TIMESTAMP)
        .when(text.isNotNull(), _OTHER)
    )
    return (
        when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_NUMBER, _NUMBER | _INTEGER), "double")
        .when(type_mask == _DATE, "date")
        .when(type_mask == _TIMESTAMP, "timestamp")
        .otherwise("string")
    )
