"""Apply tombstones (deletion records) to the staged tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.relational import lookup_join
from tallyhouse.plans.io import open_tables, resolve_output_folder, overwrite_table
from tallyhouse.session import run_concurrently


def exclude_deleted(df: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Drop rows whose transaction has a tombstone. Rows with a null id are always kept."""
    deleted_ids = tombstones.select("transaction_nsid").distinct()
    return lookup_join(df, deleted_ids, ["transaction_nsid"], "left_anti")


def apply_tombstones(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all header and line versions of non-deleted transactions, and return the lines."""
    tables = open_tables(spark, source)
    tombstones = tables.staged("deleted_records")
    headers = exclude_deleted(tables.business("transaction"), tombstones)
    lines = exclude_deleted(tables.business("transactionline"), tombstones)

    folder = resolve_output_folder(spark, output)
    _, lines_table = run_concurrently(
        spark,
        lambda: overwrite_table(headers, folder, "undeleted_transactions"),
        lambda: overwrite_table(lines, folder, "undeleted_lines"),
    )
    return lines_table.read()
