"""Split stored tables into batches to replay their history through an incremental job."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from tallyhouse.model import Entity
from tallyhouse.operators.relational import union_all
from tallyhouse.session import new_scratch_folder, run_concurrently
from tallyhouse.sources.tables import RawTables
from tallyhouse.warehouse.striped import STRIPE_BITS, STRIPE_PARTITIONS

DEFAULT_BATCHES = 3
ID_COLUMN = "transaction_nsid"

_STRIPES_PER_BATCH = 4
_ROWS_PER_STRIPE = 4_000_000
_MIN_STRIPE_BITS = 10
# Ignore this fraction of ids at each end so that outliers do not skew the stripe width.
_OUTLIER_FRACTION = 0.02


class BatchedHistory:
    """Splits the raw tables of ``entities`` into ``count`` similar-sized batches by transaction id.

    Rows with a null id go to the first batch. Each stripe (id range) overlaps one or two batches,
    so a backfill writes each row about once. ``stripe_bits`` is derived from the id distribution,
    so it suits both sequential ids and ids spread over the full 64-bit range.
    """

    def __init__(self, tables: RawTables, entities: Sequence[Entity], count: int):
        self._spark = tables.spark
        self._rows = {e.name: tables.raw(e.name).select(*e.columns) for e in entities}
        self._count = count

        fractions = [
            _OUTLIER_FRACTION,
            1 - _OUTLIER_FRACTION,
            *(n / count for n in range(1, count)),
        ]
        ids = union_all(df.select(ID_COLUMN) for df in self._rows.values())
        num_rows, quantiles = ids.agg(
            F.count("*"), percentile_approx(ID_COLUMN, fractions, 1000)
        ).first()
        low, high, *self._borders = quantiles or [0] * len(fractions)
        num_stripes = min(
            max(num_rows // _ROWS_PER_STRIPE, count * _STRIPES_PER_BATCH),
            STRIPE_PARTITIONS,
        )
        bits = max(((high - low) // num_stripes).bit_length(), _MIN_STRIPE_BITS)
        self.stripe_bits = bits if quantiles else STRIPE_BITS

    def batch(self, batch_index: int) -> list[DataFrame]:
        """Return each entity's rows in the batch, without lineage columns.

        The id range filter is pushed down to the file scan.
        """
        return [df.filter(self._is_in(batch_index)) for df in self._rows.values()]

    def write_batches(self, below: str) -> str:
        """Write Parquet files to ``<batch index>/<entity>`` in a new folder and return its path."""
        folder = new_scratch_folder(self._spark, "batches", below)
        writes = (
            partial(df.write.parquet, f"{folder}/{batch_index:04}/{entity}")
            for batch_index in range(self._count)
            for entity, df in zip(self._rows, self.batch(batch_index), strict=True)
        )
        run_concurrently(self._spark, *writes)
        return folder

    def _is_in(self, index: int) -> Column:
        id_col = col(ID_COLUMN)
        below_upper_bound = (
            id_col < self._borders[index] if index < len(self._borders) else lit(True)
        )
        if index == 0:
            return below_upper_bound | id_col.isNull()
        return below_upper_bound & (id_col >= self._borders[index - 1])
