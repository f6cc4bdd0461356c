"""Primary key checks. Comparisons are null-safe, so null keys can also be duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyhouse.operators.relational import any_null, sum_or_zero


def find_null_key_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the rows in which any key column is null."""
    return df.filter(any_null(key_columns))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicated key with its row count as ``duplicate_count``."""
    counts = df.groupBy(*key_columns).agg(count("*").alias("duplicate_count"))
    return counts.filter(col("duplicate_count") > 1)


def count_rows_and_null_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with ``row_count`` and ``null_key_count``, without shuffling the keys."""
    return df.agg(
        count("*").alias("row_count"),
        count_if(any_null(key_columns)).alias("null_key_count"),
    )


def key_profile(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``null_key_count`` and ``duplicate_groups`` as one row in one scan."""
    key_counts = df.groupBy(*key_columns).agg(count("*").alias("_rows"))
    return key_counts.agg(
        sum_or_zero("_rows").alias("row_count"),
        sum_or_zero("_rows", where=any_null(key_columns)).alias("null_key_count"),
        count_if(col("_rows") > 1).alias("duplicate_groups"),
    )
