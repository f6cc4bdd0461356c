"""Normalize access grants into a joinable table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit, split, when

from tallyhouse.functions.text import clean_code, clean_lower
from tallyhouse.operators.relational import lookup_join, filter_not_null
from tallyhouse.plans.io import open_tables

# Normalized values are all uppercase or all lowercase, so none can collide with this sentinel.
WILDCARD = "All"

SCOPES = ("bu_code", "customer_name", "item_type")


def normalize_scope(scope: str) -> Column:
    """Normalize a scope column to the letter case used to match grants against rows."""
    return clean_code(scope) if scope == "bu_code" else clean_lower(scope)


def expand_grants(user_rls: DataFrame) -> DataFrame:
    """Explode grants to distinct rows per user and subsidiary code. Blank fields grant nothing."""
    exploded = user_rls.select(
        "user_email",
        explode(split("authorized_bu_code", ",")).alias("bu_code"),
        col("authorized_customer_name").alias("customer_name"),
        col("authorized_item_type").alias("item_type"),
    )

    def normalize_grant(scope: str) -> Column:
        value = normalize_scope(scope)
        is_wildcard = value.isin(WILDCARD.upper(), WILDCARD.lower())
        return when(is_wildcard, WILDCARD).otherwise(value).alias(scope)

    grants = exploded.select(
        clean_lower("user_email").alias("user_email"), *map(normalize_grant, SCOPES)
    )
    return filter_not_null(grants, *grants.columns).distinct()


def access_grants(spark: SparkSession, source: str) -> DataFrame:
    """Return all grants, with flags for whether their code, customer and item type exist."""
    tables = open_tables(spark, source)
    grants = expand_grants(tables.raw("user_rls"))
    for scope, entity, flag in (
        ("bu_code", "subsidiary", "known_bu_code"),
        ("customer_name", "customer", "known_customer"),
        ("item_type", "item", "known_item_type"),
    ):
        known_values = (
            tables.raw(entity).select(normalize_scope(scope), lit(True)).distinct()
        )
        grants = lookup_join(grants, known_values.toDF(scope, flag), [scope])
        grants = grants.withColumn(flag, isnotnull(flag) | (col(scope) == WILDCARD))
    return grants
