"""Approximate business metrics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from tallyhouse.functions.calendar import month_start, month_range
from tallyhouse.model.sales import MONEY_TYPE
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.plans.estimates.join_keys import SKETCH_BITS
from tallyhouse.plans.io import open_tables, overwrite_table

PERCENTILES = (1, 25, 50, 75, 99)

# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def estimate_amount_quantiles(
    lines: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the line amount for each currency.

    The sketch stores integer cents, so every result is an amount that occurs in the input.
    """
    cents = (col("foreign_amount") * 100).cast("bigint")
    sketch = kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE)
    ranks = lit([percentile / 100 for percentile in percentiles])
    return (
        filter_not_null(lines, "foreign_amount")
        .groupBy("foreign_currency")
        .agg(
            count("*").alias("value_count"),
            lit(list(percentiles)).alias("percentile"),
            kll_sketch_get_quantile_bigint(sketch, ranks).alias("cents"),
        )
        .select(
            "foreign_currency", "value_count", inline(arrays_zip("percentile", "cents"))
        )
        .select(
            "foreign_currency",
            "percentile",
            "value_count",
            (col("cents").cast("decimal(18,0)") / 100).cast(MONEY_TYPE).alias("amount"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distribution of line amounts per currency, for setting outlier thresholds."""
    return estimate_amount_quantiles(
        open_tables(spark, source).staged("transactionline")
    )


def customer_sketches(headers: DataFrame) -> DataFrame:
    """Return the header row count and an HLL sketch of customers per subsidiary and month."""
    return (
        filter_not_null(headers, "bu_nsid", "customer_nsid", "transaction_date")
        .groupBy("bu_nsid", month_start("transaction_date").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("customer_nsid", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_customers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct customers per month and trailing window from ``customer_sketches``."""
    window_end_months = month_range(
        col("own_month"), add_months("own_month", months - 1)
    )
    is_same_month = col("month_start") == col("own_month")
    return (
        sketches.withColumnRenamed("month_start", "own_month")
        .withColumn("month_start", explode(window_end_months))
        .groupBy("bu_nsid", "month_start")
        .agg(
            F.max(when(is_same_month, col("row_count"))).alias("row_count"),
            F.max(when(is_same_month, hll_sketch_estimate("sketch"))).alias(
                "month_customers"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing_customers"),
        )
        .filter(isnotnull("row_count"))
    )


def approx_active_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``customer_sketches`` and use them to estimate active customers per subsidiary."""
    sketches = customer_sketches(open_tables(spark, source).raw("transaction"))
    return estimate_active_customers(
        overwrite_table(sketches, output, "customer_sketches").read()
    )
