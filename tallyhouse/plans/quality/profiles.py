"""Column profiling and load reconciliation for the raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from tallyhouse.model import SALES, Entity, Field, Model
from tallyhouse.operators.relational import sum_or_zero, union_all
from tallyhouse.plans.io import open_tables
from tallyhouse.session import create_metadata_df


def profile_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row of exact statistics per business column, using a single table scan."""
    stats_df = raw_df.agg(array(*map(_column_stats, entity.fields)).alias("columns"))
    return stats_df.select(lit(entity.raw_table).alias("table_name"), inline("columns"))


def column_profile(spark: SparkSession, source: str, model: Model = SALES) -> DataFrame:
    """Count null and distinct values per raw column, plus blank and padded values for text."""
    tables = open_tables(spark, source, model)
    return union_all(
        profile_columns(tables.raw(entity.name), entity) for entity in model.entities
    )


def load_reconciliation(
    spark: SparkSession, source: str, model: Model = SALES
) -> DataFrame:
    """Use the lineage columns to check that each raw table holds one load, from the latest run.

    ``counts_match`` is false if the table has rows from an older load or inserted manually.
    ``is_stale`` is true if it was not refreshed by the most recent run that loaded any table.
    """
    tables = open_tables(spark, source, model)
    lineage = union_all(
        tables.raw(entity.name).select(
            lit(entity.raw_table).alias("table_name"), "run_id", "ingestion_timestamp"
        )
        for entity in model.entities
    )
    run_stats = lineage.groupBy("table_name", "run_id").agg(
        F.max("ingestion_timestamp").alias("loaded_at"), count("*").alias("rows")
    )
    registry = create_metadata_df(
        spark, [(e.raw_table,) for e in model.entities], "table_name string"
    )
    has_run_id = col("run_id").isNotNull()
    table_stats = (
        union_all([registry, run_stats])
        .groupBy("table_name")
        .agg(
            F.max(when(has_run_id, struct("loaded_at", "run_id", "rows"))).alias(
                "last"
            ),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("rows", where=~has_run_id).alias("unstamped_rows"),
        )
    )
    # There is only one row per entity at this point, so collecting them into one array is safe.
    summary_df = table_stats.agg(
        collect_list(struct("*")).alias("all"), F.max("last").alias("newest")
    )
    loaded_count = coalesce("last.rows", lit(0))
    return summary_df.select(inline("all"), "newest").select(
        "table_name",
        col("last.run_id").alias("last_run_id"),
        "row_count",
        loaded_count.alias("loaded_row_count"),
        "unstamped_rows",
        (loaded_count == col("row_count")).alias("counts_match"),
        coalesce(col("last.run_id") != col("newest.run_id"), lit(True)).alias(
            "is_stale"
        ),
    )


def _column_stats(field: Field) -> Column:
    value = col(field.name)
    blank_count = padded_count = max_length = lit(None)
    if field.is_text:
        trimmed = trim(value)
        blank_count = count_if(trimmed == "")
        padded_count = count_if((trimmed != "") & (trimmed != value))
        max_length = F.max(length(value))
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        count_distinct(value).alias("distinct_count"),
        blank_count.cast("bigint").alias("blank_count"),
        padded_count.cast("bigint").alias("padded_count"),
        max_length.cast("int").alias("max_length"),
    )
