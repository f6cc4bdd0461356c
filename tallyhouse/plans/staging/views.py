"""The ten staging views. Each keeps every row and column of its raw table and normalizes text.

No rows are filtered or deduplicated, so the quality checks see the data as it was delivered.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.io import open_tables


def stg_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return customers with trimmed names and tiers."""
    return open_tables(spark, source).staged("customer")


def stg_deleted_records(spark: SparkSession, source: str) -> DataFrame:
    """Return deletion notices, which have no text columns to normalize."""
    return open_tables(spark, source).staged("deleted_records")


def stg_fx_avg_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return exchange rates with both currency codes trimmed and uppercased."""
    return open_tables(spark, source).staged("fx_avg_rate")


def stg_item(spark: SparkSession, source: str) -> DataFrame:
    """Return items with trimmed text. Item and project codes keep their case."""
    return open_tables(spark, source).staged("item")


def stg_item_category(spark: SparkSession, source: str) -> DataFrame:
    """Return item categories with trimmed labels."""
    return open_tables(spark, source).staged("item_category")


def stg_item_pattern(spark: SparkSession, source: str) -> DataFrame:
    """Return seasonal patterns with trimmed labels."""
    return open_tables(spark, source).staged("item_pattern")


def stg_sales_budget(spark: SparkSession, source: str) -> DataFrame:
    """Return budget rows with trimmed text and uppercased subsidiary code and currency."""
    return open_tables(spark, source).staged("sales_budget")


def stg_subsidiary(spark: SparkSession, source: str) -> DataFrame:
    """Return subsidiaries with trimmed text and uppercased code, currency and country."""
    return open_tables(spark, source).staged("subsidiary")


def stg_transaction(spark: SparkSession, source: str) -> DataFrame:
    """Return all transaction header versions, with trimmed type, status and number."""
    return open_tables(spark, source).staged("transaction")


def stg_transactionline(spark: SparkSession, source: str) -> DataFrame:
    """Return all transaction line versions, with the currency trimmed and uppercased."""
    return open_tables(spark, source).staged("transactionline")
