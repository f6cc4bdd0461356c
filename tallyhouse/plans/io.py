"""Helpers for reading job inputs and writing job outputs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.model import SALES, Model
from tallyhouse.session import new_scratch_folder
from tallyhouse.sources.tables import ParquetTables, RawTables
from tallyhouse.warehouse import VersionedTable, Warehouse


def open_tables(spark: SparkSession, source: str, model: Model = SALES) -> RawTables:
    """Open ``source`` as a warehouse, falling back to a folder of ``raw_<entity>.parquet``."""
    if Warehouse.exists_at(spark, source):
        return Warehouse(spark, source, model=model)
    return ParquetTables(spark, source, model)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_folder(spark, "output")


def overwrite_table(
    df: DataFrame,
    output: str | None,
    table_name: str,
    partition_by: Column | None = None,
    expected_rows: int | None = None,
    count_rows: Callable[[DataFrame], int] = DataFrame.count,
) -> VersionedTable:
    """Atomically overwrite the table ``<output>/<table_name>`` with ``df``."""
    location = f"{resolve_output_folder(df.sparkSession, output)}/{table_name}"
    table = VersionedTable(df.sparkSession, location, df.schema, partition_by)
    table.overwrite(df, expected_rows=expected_rows, count_rows=count_rows)
    return table
