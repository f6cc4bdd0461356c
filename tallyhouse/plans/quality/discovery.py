"""Discover undeclared foreign keys through inclusion dependencies (Kruse et al., 2015).

A single shuffle over all columns collects the set of columns containing each value. The overlap of
every column pair is then computed from the counts of those sets, so no tables are joined.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType

from tallyhouse.functions.text import clean_lower
from tallyhouse.model import SALES, Field, Model
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.io import open_tables


def reference_discovery(
    spark: SparkSession, source: str, min_overlap: float = 0.8, model: Model = SALES
) -> DataFrame:
    """Find pairs of ID or text columns where most distinct child values occur in the parent.

    Text is trimmed and lowercased before comparison. Coincidental overlaps are included; a
    ``parent_uniqueness`` near 1 indicates a likely foreign key.
    """
    tables = open_tables(spark, source, model)
    table_names, column_names, value_dfs = [], [], []
    for entity in model.entities:
        fields = [f for f in entity.fields if f.is_text or f.data_type == LongType()]
        structs = [
            _field_value_struct(field, i)
            for i, field in enumerate(fields, len(column_names))
        ]
        if structs:
            value_dfs.append(tables.raw(entity.name).select(inline(array(*structs))))
        table_names += [entity.raw_table] * len(fields)
        column_names += [field.name for field in fields]

    overlaps = (
        union_all(value_dfs)
        .filter(isnotnull("number") | isnotnull("text"))
        .groupBy("number", "text", "child")
        .count()
        .groupBy("number", "text")
        .agg(sort_array(collect_list(struct("child", "count"))).alias("holders"))
        .select(col("holders.child").alias("parents"), inline("holders"))
        .groupBy("parents", "child")
        .agg(count("*").alias("values"), F.sum("count").alias("rows"))
        .withColumn("parent", explode("parents"))
        .groupBy("child", "parent")
        .agg(F.sum("values").alias("values"), F.sum("rows").alias("rows"))
    )

    def get_total(side: str, metric: str) -> Column:
        self_overlap = when(col("child") == col("parent"), col(metric))
        return F.max(self_overlap).over(Window.partitionBy(side))

    pairs = overlaps.select(
        *(
            get(lit(names), side).alias(f"{side}_{suffix}")
            for side in ("child", "parent")
            for suffix, names in (("table", table_names), ("column", column_names))
        ),
        get_total("child", "values").alias("child_values"),
        col("values").alias("shared_values"),
        (get_total("child", "rows") - col("rows")).alias("orphan_rows"),
        (get_total("parent", "values") / get_total("parent", "rows")).alias(
            "parent_uniqueness"
        ),
    )
    meets_threshold = col("shared_values") >= col("child_values") * Decimal(
        str(min_overlap)
    )
    return pairs.filter(meets_threshold & (col("child_table") != col("parent_table")))


def _field_value_struct(field: Field, column_index: int) -> Column:
    null_value = lit(None)
    return struct(
        (null_value if field.is_text else col(field.name))
        .cast("bigint")
        .alias("number"),
        (clean_lower(field.name) if field.is_text else null_value)
        .cast("string")
        .alias("text"),
        lit(column_index).alias("child"),
    )
