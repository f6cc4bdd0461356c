"""A large merge-on-read table with one row per key, updated by batch upserts."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.warehouse.striped import STRIPE_BITS, BatchPartitionStats, StripedTable
from tallyhouse.warehouse.versioned import Version

# Compact a partition once its pending changes reach this fraction of its already compacted
# changes, or once it has this many layers.
_REWRITE_AT_SHARE = 0.1
_REWRITE_AT_LAYERS = 50


class KeyedTable:
    """A merge-on-read table at ``location``, partitioned by ranges of ``id_column``.

    ``combine`` must reduce its input to one row per key, and be associative and commutative. This
    allows a few late-arriving changes to an old partition to be stored as a delta layer and merged
    at read time. Write cost therefore scales with the batch, not with the partitions it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        id_column: str,
        combine: Callable[[DataFrame], DataFrame],
        stripe_bits: int = STRIPE_BITS,
    ):
        self.layers = StripedTable(spark, location, schema, id_column, stripe_bits)
        self._combine = combine

    def merge(
        self, changes_df: DataFrame, row_counts: dict[str, int] | None = None
    ) -> None:
        """Upsert ``changes_df`` atomically. Pass its per-partition ``row_counts`` if known."""
        if row_counts is None:
            row_counts = self.layers.rows_per_partition(changes_df)
        # Per partition: (changes merged up to the last compaction, changes pending since then).
        change_counts = dict(self.layers.current.notes.get("tallies", {}))
        to_compact = []
        for name, count in row_counts.items():
            compacted, pending = change_counts.get(name, (0, 0))
            pending += count
            num_layers = len(self.layers.current.folders.get(name, []))
            if (
                pending >= compacted * _REWRITE_AT_SHARE
                or num_layers >= _REWRITE_AT_LAYERS
            ):
                to_compact.append(name)
                compacted, pending = compacted + pending, 0
            change_counts[name] = (compacted, pending)

        merged_df = self._combine(self.layers.read(to_compact).unionByName(changes_df))
        self.layers.append(
            merged_df, row_counts, replacing=to_compact, tallies=change_counts
        )

    def read(self) -> DataFrame:
        """Return one row per key, merging any delta layers."""
        return self._combined(
            self.layers.current, self.layers.partitions, lambda df: df
        )

    def read_ids(
        self,
        ids_df: DataFrame,
        batch_stats: BatchPartitionStats,
        version: Version | None = None,
        join: Callable[..., DataFrame] = DataFrame.join,
    ) -> DataFrame:
        """Return one row per key for the ids in ``ids_df``, using ``batch_stats`` to prune files.

        Pass a custom ``join(df, ids_df, column, how)`` to handle heavily skewed ids.
        """

        def filter_by_ids(df: DataFrame) -> DataFrame:
            matched_df = join(
                df.filter(batch_stats.bounds),
                ids_df,
                self.layers.id_column,
                "left_semi",
            )
            return matched_df.select(*df.columns)

        return self._combined(
            version or self.layers.current, batch_stats.rows, filter_by_ids
        )

    def _combined(
        self,
        version: Version,
        partitions: Collection[str],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        uncompacted = {
            name for name in partitions if len(version.folders.get(name, [])) > 1
        }
        compacted_df = filter_fn(
            self.layers.read(set(partitions) - uncompacted, version)
        )
        if not uncompacted:
            return compacted_df
        return compacted_df.unionByName(
            self._combine(filter_fn(self.layers.read(uncompacted, version)))
        )
