"""Referential integrity checks between tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.types import IntegralType

from tallyhouse.model import Check
from tallyhouse.operators.relational import (
    all_of,
    lookup_join,
    union_all,
    filter_not_null,
)

TableByEntity = Callable[[str], DataFrame]

VALUE_COUNTS_SCHEMA = (
    "check_no int, value string, child_rows bigint, parent_rows bigint"
)


def find_orphan_rows(get_table: TableByEntity, check: Check) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent row."""
    parent_keys = parent_rows(get_table, check).select(
        col(check.parent_key).alias(check.column)
    )
    children = filter_not_null(get_table(check.child), check.column)
    return lookup_join(children, parent_keys.distinct(), [check.column], "left_anti")


def count_key_values(
    get_table: TableByEntity, checks: Mapping[int, Check]
) -> DataFrame:
    """Count the child and parent rows for each check number and non-null key value.

    Orphans, unreferenced parents and join fan-out can all be derived from these counts, so no check
    needs a join. All checks share one shuffle, with hot keys pre-aggregated to one row per task.
    """
    occurrences = []
    for check_no, check in checks.items():
        child = get_table(check.child)
        parent = parent_rows(get_table, check)
        # Group integer keys as integers to avoid a per-row string cast on the largest tables.
        key_fields = child.schema[check.column], parent.schema[check.parent_key]
        is_integer = all(
            isinstance(field.dataType, IntegralType) for field in key_fields
        )
        occurrences.append(
            _select_key_occurrences(
                child, check.column, check_no, is_integer, is_parent=False
            )
        )
        occurrences.append(
            _select_key_occurrences(
                parent, check.parent_key, check_no, is_integer, is_parent=True
            )
        )
    return (
        union_all(occurrences)
        .groupBy("check_no", "integer", "text")
        .agg(
            count_if(~col("is_parent")).alias("child_rows"),
            count_if("is_parent").alias("parent_rows"),
        )
        .select(
            "check_no",
            coalesce("text", col("integer").cast("string")).alias("value"),
            "child_rows",
            "parent_rows",
        )
    )


def parent_rows(get_table: TableByEntity, check: Check) -> DataFrame:
    """Return the parent table filtered by the check's ``parent_scope``."""
    return get_table(check.parent).filter(
        all_of(col(c) == value for c, value in check.parent_scope)
    )


def _select_key_occurrences(
    df: DataFrame, column: str, check_no: int, is_integer: bool, is_parent: bool
) -> DataFrame:
    value, null = col(column), lit(None)
    return df.filter(value.isNotNull()).select(
        lit(check_no).alias("check_no"),
        (value if is_integer else null).cast("bigint").alias("integer"),
        (null if is_integer else value).cast("string").alias("text"),
        lit(is_parent).alias("is_parent"),
    )
