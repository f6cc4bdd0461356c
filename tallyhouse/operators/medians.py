"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from tallyhouse.operators.ordered import RunningSum, SlicedWindow, Total


def exact_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the ``median`` and ``value_count`` of the non-null values for each key.

    Spark's built-in exact median holds all of a group's values in one task's memory. This counts
    each distinct value first, then locates the median using cumulative counts over sorted slices.
    """
    counts = (
        df.filter(isnotnull(value_column))
        .groupBy(*keys, value_column)
        .agg(count("*").alias("_rows"))
    )
    window = SlicedWindow(keys, [value_column])
    ranked = window.measure(
        window.slice(counts), _through=RunningSum("_rows"), _all=Total("_rows")
    )

    # Keep the one or two values whose rank range includes the group's midpoint.
    rank_end = col("_through")
    rank_start = col("_through") - col("_rows")
    middle_values = ranked.filter(col("_all").between(2 * rank_start, 2 * rank_end))
    return middle_values.groupBy(*keys).agg(
        avg(value_column).alias("median"), F.max("_all").alias("value_count")
    )
