"""Skew-tolerant joins, unions and aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return any_of(isnull(column) for column in columns)


def sum_or_zero(column: Column | str, where: Column | None = None) -> Column:
    """Sum the counts in ``column`` over the rows matching ``where``, defaulting to 0."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(column if where is None else when(where, column)), lit(0))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    return df.filter(all_of(isnotnull(column) for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores ahead of a step that multiplies its rows.

    Adaptive query execution (AQE) sizes tasks by input, so it would give that step too few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row per key, comparing ``order_by`` columns in order with nulls lowest.

    The result has the keys, the ``order_by`` columns and any extra per-key ``aggregates``. Using an
    aggregate instead of a window lets hot keys be partially aggregated before the shuffle.
    """
    top_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_best"), *aggregates
    )
    return top_rows.select(*keys, "_best.*", *top_rows.columns[len(keys) + 1 :])


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise AQE splits skewed partitions,
    but only when both join inputs come directly from a shuffle, and a table just aggregated by the
    key would reuse its existing partitioning. Also comparing the key hashes leaves the result
    unchanged but forces a dedicated shuffle on both sides. Consecutive lookups on the same key
    would share that shuffle, so do not chain them directly.
    """
    right_keys = [f"_lookup_{key}" for key in on]
    keys_match = all_of(
        col(left) == col(right) for left, right in zip(on, right_keys, strict=True)
    )
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(on, right_keys, strict=True)))
    return df.join(
        lookup_df, keys_match & (F.hash(*on) == F.hash(*right_keys)), how
    ).drop(*right_keys)
