"""Helpers for reading a corpus and joining small results back to it without shuffling the texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, broadcast, col, struct, xxhash64

from tallyhouse.session import materialize
from tallyhouse.sources.files import literal_path

BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{source}/{name}.parquet"))


def document_key(documents: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a key of ``id`` and text hash to distinguish documents with null or duplicate ids."""
    return struct(
        documents[id_column].alias("id"),
        xxhash64(documents[text_column]).alias("text_hash"),
    )


def materialize_for_join(narrow_df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough.

    Without the hint, Spark would learn its size only after starting to shuffle the texts on the
    other side of the join. Above ``BROADCAST_ROWS`` a regular join is used, with the same result.
    """
    return broadcast_if_small(materialize(narrow_df.hint("rebalance")))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def sample_labels(
    labels: DataFrame, id_column: str, label_column: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` ids by hash, returning ``id`` and a boolean ``label``.

    Null ids, null labels and ids with conflicting labels are ignored.
    """
    label = col(label_column).cast("boolean")
    consistent_labels = (
        labels.filter(col(id_column).isNotNull())
        .groupBy(col(id_column).alias("id"))
        .agg(bool_and(label).alias("label"), bool_or(label).alias("any"))
        .filter(col("label") == col("any"))
    )
    return (
        consistent_labels.select("id", "label")
        .orderBy(xxhash64("id"), "id")
        .limit(limit)
    )
