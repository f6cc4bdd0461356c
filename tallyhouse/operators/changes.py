"""Change detection and SCD Type 2 history from full snapshots of a table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.operators.relational import top_row_per_key, filter_not_null


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys whose distinct rows changed, labelled ``INSERT``, ``UPDATE`` or ``DELETE``.

    ``old_records`` and ``new_records`` count a key's distinct rows; rows with a null key are
    ignored. Uses two aggregations instead of a join, which would fan out on duplicate keys.
    """
    before_df = old_df.withColumn("_is_new", lit(False))
    after_df = new_df.withColumn("_is_new", lit(True))
    per_row_df = (
        filter_not_null(before_df.unionByName(after_df), *key)
        .groupBy(*old_df.columns)
        .agg(
            bool_or(~col("_is_new")).alias("_in_old"),
            bool_or("_is_new").alias("_in_new"),
        )
    )
    per_key_df = per_row_df.groupBy(*key).agg(
        count_if("_in_old").alias("old_records"),
        count_if("_in_new").alias("new_records"),
        bool_or(col("_in_old") != col("_in_new")).alias("_differs"),
    )
    change_type = (
        when(col("old_records") == 0, "INSERT")
        .when(col("new_records") == 0, "DELETE")
        .otherwise("UPDATE")
    )
    changed_df = per_key_df.filter("_differs")
    return changed_df.select(
        *key, change_type.alias("change_type"), "old_records", "new_records"
    )


def apply_scd2_snapshot(
    current_df: DataFrame,
    snapshot_df: DataFrame,
    key: Sequence[str],
    snapshot_date: date,
) -> DataFrame:
    """Merge a snapshot into the current SCD Type 2 versions and return the resulting versions.

    A version has the snapshot's columns plus ``valid_from`` and ``valid_to``. It stays open if its
    attributes are unchanged, and is closed on ``snapshot_date`` if they changed or the key was
    deleted. A changed or new key opens a new version. Duplicate keys in the snapshot are resolved
    by keeping the row with the greatest attribute values.
    """
    attributes = [name for name in snapshot_df.columns if name not in key]
    before_df = current_df.select(*key, struct(*attributes).alias("_was"), "valid_from")
    deduplicated_df = top_row_per_key(
        filter_not_null(snapshot_df, *key), key, attributes
    )
    joined_df = before_df.join(
        deduplicated_df.select(*key, struct(*attributes).alias("_is")),
        list(key),
        "full",
    )

    is_changed = ~col("_was").eqNullSafe(col("_is"))
    existing_version = struct(
        col("_was").alias("_state"),
        "valid_from",
        when(is_changed, lit(snapshot_date)).alias("valid_to"),
    )
    new_version = struct(
        when(is_changed, col("_is")).alias("_state"),
        lit(snapshot_date).alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
    )
    versions_df = filter_not_null(
        joined_df.select(*key, inline(array(existing_version, new_version))), "_state"
    )
    return versions_df.select(*key, "_state.*", "valid_from", "valid_to")
