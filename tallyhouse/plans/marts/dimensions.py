"""Dimension tables deduplicated to one row per id, so that joins never fan out fact rows.

When rows for an id conflict, the one that sorts highest is kept. The choice is arbitrary but
deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, struct

from tallyhouse.operators.relational import (
    top_row_per_key,
    lookup_join,
    filter_not_null,
)
from tallyhouse.plans.io import open_tables, overwrite_table
from tallyhouse.sources.tables import RawTables


def deduplicate_by_key(
    tables: RawTables, entity_name: str, *aggregates: Column
) -> DataFrame:
    """Return the highest-sorting staged row per non-null key, plus any per-key ``aggregates``."""
    entity = tables.model.entity(entity_name)
    non_key_columns = [name for name in entity.columns if name not in entity.key]
    keyed_df = filter_not_null(tables.staged(entity_name), *entity.key)
    return top_row_per_key(keyed_df, entity.key, non_key_columns, *aggregates)


def customers(tables: RawTables) -> DataFrame:
    attributes = struct("customer_name", "customer_tier")
    return deduplicate_by_key(
        tables,
        "customer",
        count("*").alias("source_rows"),
        (F.min(attributes) != F.max(attributes)).alias("has_conflict"),
    )


def items(tables: RawTables) -> DataFrame:
    items_df = deduplicate_by_key(tables, "item")
    items_df = lookup_join(
        items_df, deduplicate_by_key(tables, "item_category"), ["item_category_nsid"]
    )
    return lookup_join(
        items_df, deduplicate_by_key(tables, "item_pattern"), ["item_pattern_nsid"]
    )


def get_primary_subsidiaries(subsidiaries_df: DataFrame) -> DataFrame:
    """Return the primary subsidiary for each ``bu_code``: the one with the lowest id."""
    by_code = filter_not_null(subsidiaries_df, "bu_code").groupBy("bu_code")
    return by_code.agg(min_by(struct("*"), "bu_nsid").alias("lead")).select("lead.*")


def subsidiaries(tables: RawTables) -> DataFrame:
    subsidiaries_df = deduplicate_by_key(tables, "subsidiary")
    primary_df = get_primary_subsidiaries(subsidiaries_df).select(
        "bu_nsid", lit(True).alias("is_code_lead")
    )
    return lookup_join(subsidiaries_df, primary_df, ["bu_nsid"]).fillna(
        {"is_code_lead": False}
    )


def dim_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the customer dimension, flagging ids with conflicting source rows."""
    return overwrite_table(
        customers(open_tables(spark, source)), output, "dim_customer"
    ).read()


def dim_item(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the item dimension with its category and pattern labels."""
    return overwrite_table(items(open_tables(spark, source)), output, "dim_item").read()


def dim_subsidiary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the subsidiary dimension. Its ``is_code_lead`` rows are safe to join on ``bu_code``."""
    return overwrite_table(
        subsidiaries(open_tables(spark, source)), output, "dim_subsidiary"
    ).read()
