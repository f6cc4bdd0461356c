"""Uniqueness and not-null checks for the declared primary keys."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.model import SALES, Model
from tallyhouse.model.sales import CUSTOMER, TRANSACTION_LINE
from tallyhouse.model.spec import STAGING_PREFIX
from tallyhouse.operators.keys import (
    count_rows_and_null_keys,
    key_profile,
    find_duplicate_keys,
    find_null_key_rows,
)
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.io import open_tables
from tallyhouse.session import create_metadata_df
from tallyhouse.sources.tables import RawTables

logger = logging.getLogger(__name__)

_PROFILE_SCHEMA = """
    table_name string, primary_key string, row_count bigint, null_key_count bigint,
    duplicate_groups bigint
"""


def profile_keys(tables: RawTables) -> DataFrame:
    """Profile the primary key of every ``stg_`` view. Views with no key are logged and skipped."""
    profiles = [create_metadata_df(tables.spark, [], _PROFILE_SCHEMA)]
    for view_name, df in tables.views().items():
        if not view_name.startswith(STAGING_PREFIX):
            continue
        if key := tables.model.view_keys.get(view_name):
            labels = {"table_name": lit(view_name), "primary_key": lit(", ".join(key))}
            profiles.append(key_profile(df, key).withColumns(labels))
        else:
            logger.warning(
                "%s is not profiled, because the registry has no key for it.", view_name
            )
    return union_all(profiles)


def key_profile_all(
    spark: SparkSession, source: str, model: Model = SALES
) -> DataFrame:
    """Count the total rows, null-key rows and duplicate keys in each staging view."""
    return profile_keys(open_tables(spark, source, model))


def list_duplicate_keys(tables: RawTables) -> DataFrame:
    """List each staging view's duplicate keys with their row counts.

    Key columns are cast to strings and named ``key_1``, ``key_2`` and so on.
    """
    duplicate_dfs = (
        find_duplicate_keys(tables.staged(entity.name), entity.key).select(
            lit(entity.staging_view).alias("table_name"),
            *(
                col(c).cast("string").alias(f"key_{i}")
                for i, c in enumerate(entity.key, 1)
            ),
            "duplicate_count",
        )
        for entity in tables.model.staged_entities
        if entity.key
    )
    empty_df = create_metadata_df(
        tables.spark, [], "table_name string, duplicate_count bigint"
    )
    duplicates = union_all([empty_df, *duplicate_dfs])
    return duplicates.select("table_name", *duplicates.columns[2:], "duplicate_count")


def duplicate_keys(spark: SparkSession, source: str, model: Model = SALES) -> DataFrame:
    """Return the duplicate keys counted in the key profile, as strings with their row counts."""
    return list_duplicate_keys(open_tables(spark, source, model))


def customer_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Return customer row counts: in total, with a null ID, and for each duplicate ID."""
    customers = open_tables(spark, source).staged(CUSTOMER.name)
    totals = (
        count_rows_and_null_keys(customers, CUSTOMER.key)
        .toDF("Total rows", "NULL primary keys")
        .unpivot([], None, "check_name", "row_count")
    )
    duplicates = find_duplicate_keys(customers, CUSTOMER.key).select(
        lit("Duplicate primary keys").alias("check_name"),
        "customer_nsid",
        col("duplicate_count").alias("row_count"),
    )
    return union_all([totals, duplicates]).select(*duplicates.columns)


def null_key_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return transaction lines that cannot be referenced because a key column is null."""
    lines = open_tables(spark, source).business(TRANSACTION_LINE.name)
    return find_null_key_rows(lines, TRANSACTION_LINE.key)


def budget_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate budget entries by business key, since load-assigned surrogate keys hide them.

    A ``distinct_amounts`` greater than 1 means the duplicates have conflicting amounts.
    """
    return (
        open_tables(spark, source)
        .staged("sales_budget")
        .groupBy("customer_name", "bu_code", "budget_version", "budget_date")
        .agg(
            count("*").alias("duplicate_count"),
            count_distinct("sales_amount_bu_currency").alias("distinct_amounts"),
            F.min("sales_budget_id").alias("first_id"),
            F.max("sales_budget_id").alias("last_id"),
        )
        .filter(col("duplicate_count") > 1)
    )
