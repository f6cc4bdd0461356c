"""Reproducible stratified sampling of transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, least, lit, row_number, sha2

from tallyhouse.operators.relational import filter_not_null
from tallyhouse.plans.io import open_tables


def sample_per_subsidiary(headers: DataFrame, size: int, seed: str) -> DataFrame:
    """Sample the ``size`` transactions per subsidiary with the lowest SHA-256 of ``seed`` and id.

    ``weight`` is the number of the subsidiary's transactions that each sampled row represents.
    """
    valid_headers = filter_not_null(headers, "transaction_nsid")
    ids = valid_headers.select("bu_nsid", "transaction_nsid").distinct()
    sample_hash = sha2(concat(lit(seed), col("transaction_nsid").cast("string")), 256)
    # Filtering on the rank lets Spark keep only each task's top-ranked rows before the shuffle.
    sample_rank = row_number().over(Window.partitionBy("bu_nsid").orderBy(sample_hash))
    sampled = ids.withColumn("draw_no", sample_rank).filter(col("draw_no") <= size)
    strata = ids.groupBy("bu_nsid").count().toDF("stratum", "stratum_size")
    return sampled.join(strata, col("bu_nsid").eqNullSafe(col("stratum"))).select(
        "bu_nsid",
        "draw_no",
        "transaction_nsid",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(size))).alias("weight"),
    )


def audit_sample(
    spark: SparkSession, source: str, size: int = 25, seed: str = "audit-1:"
) -> DataFrame:
    """Sample ``size`` transactions per subsidiary for a manual audit against the source system."""
    return sample_per_subsidiary(
        open_tables(spark, source).raw("transaction"), size, seed
    )
