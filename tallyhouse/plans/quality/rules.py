"""Business rule checks for errors that type and foreign key validation cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.model import SALES, Model
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.io import open_tables
from tallyhouse.session import create_metadata_df
from tallyhouse.sources.tables import RawTables

_COUNTS_SCHEMA = (
    "table_name string, rule_name string, judged_rows bigint, violation_count bigint"
)


def check_rules(tables: RawTables) -> DataFrame:
    """Return one result row per model rule, scanning each table that has rules once.

    ``judged_rows`` excludes rows for which the rule evaluates to null.
    """
    reports = [create_metadata_df(tables.spark, [], _COUNTS_SCHEMA)]
    for entity in tables.model.entities:
        rule_counts = [
            struct(
                lit(entity.staging_view).alias("table_name"),
                lit(rule.name).alias("rule_name"),
                count(expr(rule.broken_if)).alias("judged_rows"),
                count_if(expr(rule.broken_if)).alias("violation_count"),
            )
            for rule in tables.model.rules
            if rule.entity == entity.name
        ]
        if rule_counts:
            counts_df = tables.staged(entity.name).agg(
                array(*rule_counts).alias("rules")
            )
            reports.append(counts_df.select(inline("rules")))
    status = when(col("violation_count") == 0, "PASS").otherwise("FAIL")
    return union_all(reports).withColumn("status", status)


def rule_report(spark: SparkSession, source: str, model: Model = SALES) -> DataFrame:
    """Count business rule violations, such as a delivery date earlier than the order date."""
    return check_rules(open_tables(spark, source, model))
