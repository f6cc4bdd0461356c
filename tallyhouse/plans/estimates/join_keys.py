"""Low-cost profiling of the large tables' join keys. Shuffles sketches rather than the keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tallyhouse.operators.relational import union_all, filter_not_null
from tallyhouse.plans.io import open_tables

JOIN_COLUMNS = {
    "transactionline": ("transaction_nsid", "item_nsid"),
    "transaction": ("transaction_nsid", "customer_nsid", "bu_nsid"),
}

# 2**14 registers: 8 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_distinct_counts(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""

    def profile_column(column: str) -> Column:
        # The estimate of an unmerged HLL sketch depends on input order. Merging the sketch with
        # itself makes the estimate depend only on the values.
        sketch = hll_sketch_agg(column, SKETCH_BITS)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            hll_sketch_estimate(hll_union(sketch, sketch)).alias("distinct_estimate"),
        )

    return df.agg(array(*map(profile_column, columns)).alias("columns")).select(
        inline("columns")
    )


def approx_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of each join key, as a quick check to run after every load."""
    tables = open_tables(spark, source)
    return union_all(
        estimate_distinct_counts(tables.raw(entity), columns).select(
            lit(tables.model.entity(entity).raw_table).alias("table_name"), "*"
        )
        for entity, columns in JOIN_COLUMNS.items()
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], share: float = 0.01
) -> DataFrame:
    """Return the values that account for at least ``share`` of each id column's non-null rows.

    The result is exact: a first pass over all columns finds candidates with a Misra-Gries summary,
    and a second pass counts only those candidates. The summary holds at most ``2 / share`` values
    per column, which bounds the amount of data broadcast and collected.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    frequent_items = df.freqItems(list(columns), share / 2).toDF(*columns)
    candidates = frequent_items.unpivot([], None, "of", "values").select(
        "of", explode("values").alias("key_value")
    )
    is_candidate = (col("column_name") == col("of")) & (
        col("value") == col("key_value")
    )
    counts = (
        filter_not_null(unpivoted, "value")
        .join(broadcast(candidates), is_candidate, "left")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
    )
    total = (
        F.sum("estimated_rows")
        .over(Window.partitionBy("column_name"))
        .alias("non_null_rows")
    )
    is_hot = col("estimated_rows") / col("non_null_rows") >= share
    counts_with_total = counts.select(
        "column_name", "key_value", total, "estimated_rows"
    )
    return counts_with_total.filter(isnotnull("key_value") & is_hot)


def hot_keys(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    """Find hot keys, such as catch-all items or customers, that skew joins on the large tables."""
    tables = open_tables(spark, source)
    return union_all(
        find_heavy_hitters(tables.raw(entity), columns, share).select(
            lit(tables.model.entity(entity).raw_table).alias("table_name"), "*"
        )
        for entity, columns in JOIN_COLUMNS.items()
    )
