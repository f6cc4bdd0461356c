"""Split transaction lines into clean and quarantined sets using cascading foreign key checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, isnotnull, isnull, lit, when

from tallyhouse.model import ForeignKey
from tallyhouse.model.sales import TRANSACTION_LINE
from tallyhouse.operators.relational import (
    any_null,
    any_of,
    lookup_join,
    filter_not_null,
)
from tallyhouse.operators.relationships import parent_rows
from tallyhouse.plans.io import open_tables, resolve_output_folder
from tallyhouse.sources.tables import RawTables
from tallyhouse.warehouse import VersionedTable

CLEAN, QUARANTINED = "clean", "quarantined"


def with_quarantine_reason(tables: RawTables, entity_name: str) -> DataFrame:
    """Return the entity's staged rows with the first failed check as ``reason``, or null if valid.

    Reasons are checked in order: ``null_key``, then ``missing_<parent>`` or ``bad_<parent>`` for
    each foreign key. A parent is bad if every row with its key has a broken reference itself.
    """
    df = tables.staged(entity_name)
    columns = df.columns
    reason = when(any_null(tables.model.entity(entity_name).key), "null_key")
    for i, fk in enumerate(_get_foreign_keys(tables, entity_name)):
        is_bad = col(f"_bad_{i}")
        status_df = _get_parent_key_status(tables, fk).toDF(fk.column, f"_bad_{i}")
        # Use a shuffle hash join with the narrow status table as the build side, to avoid
        # sorting the wide rows.
        df = lookup_join(df, status_df.hint("shuffle_hash"), [fk.column])
        reason = reason.when(
            isnotnull(fk.column) & is_bad.isNull(), f"missing_{fk.parent}"
        )
        reason = reason.when(is_bad, f"bad_{fk.parent}")
    return df.select(*columns, reason.alias("reason"))


def quarantine_cascade(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the clean and quarantined lines, and return the quarantined IDs with their reasons.

    Both sets are partitions of the ``screened_lines`` table, so they are written in one pass and
    committed atomically, and only if their total row count matches the input.
    """
    tables = open_tables(spark, source)
    lines = with_quarantine_reason(tables, TRANSACTION_LINE.name)
    partition_expr = when(isnull("reason"), CLEAN).otherwise(QUARANTINED)
    table_path = f"{resolve_output_folder(spark, output)}/screened_lines"
    output_table = VersionedTable(spark, table_path, lines.schema, partition_expr)
    line_count = tables.raw(TRANSACTION_LINE.name).count()
    output_table.overwrite(lines, [CLEAN, QUARANTINED], expected_rows=line_count)
    return output_table.read([QUARANTINED]).select(
        *TRANSACTION_LINE.key, "item_nsid", "reason"
    )


def _get_foreign_keys(tables: RawTables, child: str) -> list[ForeignKey]:
    return [
        c for c in tables.model.checks if isinstance(c, ForeignKey) and c.child == child
    ]


def _get_parent_key_status(tables: RawTables, fk: ForeignKey) -> DataFrame:
    """Return each parent key and whether all of its rows have a broken reference."""
    parent_df = filter_not_null(parent_rows(tables.staged, fk), fk.parent_key)
    orphan_conditions = []
    for i, parent_fk in enumerate(_get_foreign_keys(tables, fk.parent)):
        grandparent_keys = parent_rows(tables.staged, parent_fk).select(
            col(parent_fk.parent_key).alias(parent_fk.column),
            lit(True).alias(f"_found_{i}"),
        )
        parent_df = lookup_join(
            parent_df, grandparent_keys.distinct(), [parent_fk.column]
        )
        orphan_conditions.append(isnotnull(parent_fk.column) & isnull(f"_found_{i}"))
    return parent_df.groupBy(fk.parent_key).agg(bool_and(any_of(orphan_conditions)))
