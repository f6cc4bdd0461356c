"""Checks for records whose current version or deletion status is ambiguous in the source data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from tallyhouse.model import Entity
from tallyhouse.model.sales import TRANSACTION, TRANSACTION_LINE
from tallyhouse.operators.relational import top_row_per_key, union_all, filter_not_null
from tallyhouse.plans.io import open_tables


def find_conflicting_versions(
    versions: DataFrame, entity: Entity, modified_col: str
) -> DataFrame:
    """Return keys whose latest versions tie on ``modified_col`` but have different values."""
    value_cols = [
        name for name in entity.columns if name not in (*entity.key, modified_col)
    ]
    conflicts = [
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1), name
        )
        for name in value_cols
    ]
    version_groups = (
        filter_not_null(versions, *entity.key)
        .groupBy(*entity.key, col(modified_col).alias("modified"))
        .agg(
            count("*").alias("tied_rows"),
            concat_ws(", ", *conflicts).alias("disputed_columns"),
        )
    )
    latest_df = top_row_per_key(
        version_groups, entity.key, ["modified", "tied_rows", "disputed_columns"]
    )
    return latest_df.filter(col("disputed_columns") != "")


def version_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return headers and lines whose current version was chosen by tie-break, not by timestamp.

    The correct values for the ``disputed_columns`` can only be confirmed in the source system.
    """
    tables = open_tables(spark, source)
    modified_col_by_entity = {
        TRANSACTION_LINE: "transaction_line_last_modified_date",
        TRANSACTION: "transaction_last_modified_date",
    }
    return union_all(
        find_conflicting_versions(
            tables.staged(entity.name), entity, modified_col
        ).select(lit(entity.staging_view).alias("table_name"), "*")
        for entity, modified_col in modified_col_by_entity.items()
    )


def deletion_notice_check(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows each deletion excludes from reports, and flag updates made after it.

    Deletion notices always take precedence, so a ``changed_afterwards`` transaction may have been
    restored and now be wrongly excluded. The others are ``still_listed`` or already ``gone``.
    """
    tables = open_tables(spark, source)
    source_dfs = [
        tables.raw("deleted_records").select(
            "transaction_nsid", "deleted_date", _flag_column("notice")
        ),
        tables.raw("transaction").select(
            "transaction_nsid", "transaction_last_modified_date", _flag_column("header")
        ),
        tables.raw("transactionline").select(
            "transaction_nsid",
            "transaction_line_last_modified_date",
            _flag_column("line"),
        ),
    ]
    modified_at = coalesce(
        "transaction_last_modified_date", "transaction_line_last_modified_date"
    )
    finding = (
        when(
            col("last_modified").cast("date") > col("deleted_date"),
            "changed_afterwards",
        )
        .when(col("header_rows") + col("line_rows") > 0, "still_listed")
        .otherwise("gone")
    )
    return (
        filter_not_null(union_all(source_dfs), "transaction_nsid")
        .groupBy("transaction_nsid")
        .agg(
            count("notice").alias("notices"),
            F.max("deleted_date").alias("deleted_date"),
            count("header").alias("header_rows"),
            count("line").alias("line_rows"),
            F.max(modified_at).alias("last_modified"),
        )
        .filter(col("notices") > 0)
        .withColumn("finding", finding)
    )


def _flag_column(name: str) -> Column:
    return lit(True).alias(name)
