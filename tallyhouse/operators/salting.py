"""Key salting for skewed joins of two large tables, independent of the session's skew settings.

AQE only splits a skewed partition above a configured size threshold. This module detects hot keys
up front, spreads them over several partitions and replicates only their matching lookup rows.

A key is hot if it has more than half the rows of an average shuffle partition. There are therefore
fewer than two hot keys per partition, so all of them can be salted.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.operators.relational import lookup_join, sum_or_zero


def find_hot_keys_from_counts(
    counts: DataFrame, key: str, count_column: str, *extra_columns: Column
) -> tuple:
    """Return the number of salts per hot key, followed by the sum of each of ``extra_columns``.

    ``counts`` must have one row per ``key``. A single pass computes the totals and takes the top N
    counts, where N bounds the number of hot keys.
    """
    max_hot_keys = 2 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    observation = Observation()
    sums = (
        sum_or_zero(column).alias(f"sum_{i}")
        for i, column in enumerate((count_column, *extra_columns))
    )
    top_counts = (
        counts.observe(observation, *sums)
        .select(key, count_column)
        .orderBy(desc(count_column))
        .take(max_hot_keys)
    )
    total_rows, *extra_sums = (
        observation.get.values() if top_counts else [0] * (1 + len(extra_columns))
    )
    salt_counts = {
        value: -(-n // (total_rows // max_hot_keys + 1))
        for value, n in top_counts
        if value is not None
    }
    return {value: n for value, n in salt_counts.items() if n > 1}, *extra_sums


def find_hot_keys(rows: DataFrame, column: str) -> dict:
    """Map each hot key in ``column`` to the number of salts it needs."""
    return find_hot_keys_from_counts(rows.groupBy(column).count(), column, "count")[0]


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str, hot: dict, spread_by: str
) -> DataFrame:
    """Run ``lookup_join``, salting the ``hot`` keys with a hash of the ``spread_by`` column.

    The choice of hot keys affects only performance, not the result.
    """
    if not hot:
        return lookup_join(rows, table, [key], how)
    hot_keys = lit(list(hot)).cast(ArrayType(rows.schema[key].dataType))
    salts_by_key = map_from_arrays(hot_keys, lit(list(hot.values())))
    num_salts = when(col(key).isin(list(hot)), salts_by_key[col(key)]).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted, replicated, [key, "_salt"], how).drop("_salt")
