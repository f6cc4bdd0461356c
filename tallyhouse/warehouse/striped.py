"""A table partitioned and sorted by an integer id, so reads can skip files by id range."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, shiftright
from pyspark.sql.types import StructType

from tallyhouse.operators.relational import any_of
from tallyhouse.warehouse.versioned import Version, VersionedTable

STRIPE_BITS = 22
STRIPE_PARTITIONS = 1024
NULL_STRIPE = "none"
# Above this limit, id ranges are collapsed into one, since the scan could not use them all.
_MAX_PUSHDOWN_RANGES = 32


def partition_by_id_stripe(column: str, bits: int = STRIPE_BITS) -> Column:
    """Return a partition expression that assigns stripes of ``2**bits`` ids round-robin.

    A stripe is a range of consecutive ids. Because ids are sequential, most daily changes land in
    a few partitions, whereas hash partitioning would spread them across all of them. Any 64-bit id
    is supported, and nulls go to a dedicated partition.
    """
    stripe = pmod(shiftright(column, bits), lit(STRIPE_PARTITIONS))
    return coalesce(stripe.cast("string"), lit(NULL_STRIPE))


class BatchPartitionStats(NamedTuple):
    """A batch's row count per partition (``rows``) and a predicate covering its ids (``bounds``).

    ``sums`` maps each summed column to its per-partition totals, omitting totals of zero.
    """

    rows: dict[str, int]
    bounds: Column
    sums: dict[str, dict[str, int]]


class StripedTable(VersionedTable):
    """A table partitioned with ``partition_by_id_stripe``, with each file sorted by id.

    ``stripe_bits`` is fixed by the first write; values passed for an existing table are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        id_column: str,
        stripe_bits: int = STRIPE_BITS,
    ):
        super().__init__(spark, location, schema)
        if self.current.number and "stripe_bits" not in self.current.notes:
            raise ValueError(f"{location} is not striped by id, and must be rebuilt.")
        self.id_column = id_column
        self.stripe_bits = self.current.notes.setdefault("stripe_bits", stripe_bits)
        self._partition_by = partition_by_id_stripe(id_column, self.stripe_bits)
        self._sort_by = [id_column]

    def footprint(self, batch_df: DataFrame, *sum_columns: str) -> BatchPartitionStats:
        id_col = col(self.id_column)
        by_partition = batch_df.groupBy(self._partition_by)
        sum_exprs = (F.sum(column).alias(column) for column in sum_columns)
        stats = by_partition.agg(
            count("*"), F.min(id_col), F.max(id_col), *sum_exprs
        ).collect()
        ranges = [(low, high) for _, _, low, high, *_ in stats if low is not None]
        null_filters = [id_col.isNull()] if len(ranges) < len(stats) else []
        if len(ranges) > _MAX_PUSHDOWN_RANGES:
            ranges = [(min(map(min, ranges)), max(map(max, ranges)))]
        bounds = any_of(
            [*null_filters, *(id_col.between(low, high) for low, high in ranges)]
        )
        sums = {
            column: {row[0]: row[column] for row in stats if row[column]}
            for column in sum_columns
        }
        return BatchPartitionStats(
            {name: row_count for name, row_count, *_ in stats}, bounds, sums
        )

    def read_within(
        self, batch_stats: BatchPartitionStats, version: Version | None = None
    ) -> DataFrame:
        """Read a superset of the rows matching the batch's ids, using predicate pushdown."""
        return self.read(batch_stats.rows, version).filter(batch_stats.bounds)
