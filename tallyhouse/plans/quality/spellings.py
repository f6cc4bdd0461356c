"""Detect case and whitespace variants in text that break joins and groupings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    min_by,
    regexp_replace,
    struct,
)

from tallyhouse.functions.text import clean_lower
from tallyhouse.model import SALES, Model
from tallyhouse.operators.relational import lookup_join, union_all, filter_not_null
from tallyhouse.plans.io import open_tables

# Matches tabs, line breaks and all Unicode spaces, including non-breaking ones.
_WHITESPACE_PATTERN = r"[\t\n\r\p{Z}]+"


def spelling_variants(
    spark: SparkSession, source: str, model: Model = SALES
) -> DataFrame:
    """Find staged values that differ from a more frequent value only in case or whitespace.

    A database with a case-insensitive collation hides many of these. Spark compares strings
    exactly, so each variant forms its own group in reports until changed to ``usual_spelling``.
    """
    tables = open_tables(spark, source, model)
    values = union_all(
        tables.staged(entity.name)
        .unpivot([], text_cols, "column_name", "spelling")
        .withColumn("table_name", lit(entity.staging_view))
        for entity in model.staged_entities
        if (text_cols := [field.name for field in entity.fields if field.is_text])
    )
    spellings = (
        filter_not_null(values, "spelling")
        .groupBy("table_name", "column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("looks", regexp_replace("spelling", _WHITESPACE_PATTERN, " "))
        .withColumn("looks", clean_lower("looks"))
    )
    group_cols = ["table_name", "column_name", "looks"]
    precedence = struct(-col("row_count"), length("spelling"), "spelling")
    canonical_spellings = (
        spellings.groupBy(*group_cols)
        .agg(
            min_by("spelling", precedence).alias("usual_spelling"),
            F.max("row_count").alias("usual_row_count"),
            count("*").alias("ways"),
        )
        .filter(col("ways") > 1)
    )
    return (
        lookup_join(spellings, canonical_spellings, group_cols, "inner")
        .filter(col("spelling") != col("usual_spelling"))
        .select(
            *group_cols[:2],
            "spelling",
            "row_count",
            "usual_spelling",
            "usual_row_count",
        )
    )
