"""Helpers for timestamps and calendar months."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    month,
    sequence,
    substring_index,
    trunc,
    year,
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date_col) * 12 + month(date_col)


def month_label(date_col: Column | str) -> Column:
    """Format the month as ``yyyy-MM``, or ``none`` for null. Safe to use as a folder name."""
    return coalesce(
        substring_index(month_start(date_col).cast("string"), "-", 2), lit("none")
    )


def month_range(start: Column, end: Column) -> Column:
    """Return the array of month start dates from ``start`` to ``end``, inclusive."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))
