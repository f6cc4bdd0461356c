"""Window functions for groups too large for a single task.

A Spark window sends each group to one task, and an unpartitioned window sends the whole table.
This module range-partitions rows by (keys, order) into evenly sized slices, so a skewed group spans
many slices. Each slice is windowed independently. Values carried across slice boundaries come from
summaries of each slice's first and last group: at most two rows per shuffle partition, regardless
of the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.relational import all_of
from tallyhouse.session import materialize

SLICE_COLUMN = "_slice"
_GLOBAL_KEY_COLUMN = "_whole_table"


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null column from the group's first row through the current row."""

    column: str

    def summary(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.column)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def value(self, row_window: WindowSpec, carry: Column) -> Column:
        running_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(self.column).over(running_window) + coalesce(carry, lit(0))


@dataclass(frozen=True)
class Total:
    """Sum of a non-null column over the whole group."""

    column: str

    def summary(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.column)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(_with_unbounded_frame(slice_window))

    def value(self, row_window: WindowSpec, carry: Column) -> Column:
        return coalesce(
            carry, F.sum(self.column).over(_with_unbounded_frame(row_window))
        )


@dataclass(frozen=True)
class Lag:
    """The previous row's ``column`` wrapped in a struct; null for the group's first row."""

    column: str

    def summary(self, order_by: Sequence[str]) -> Column:
        return max_by(struct(self.column), struct(*order_by))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def value(self, row_window: WindowSpec, carry: Column) -> Column:
        return coalesce(lag(struct(self.column)).over(row_window), carry)


@dataclass(frozen=True)
class Lead:
    """The next row's ``column`` wrapped in a struct; null for the group's last row."""

    column: str

    def summary(self, order_by: Sequence[str]) -> Column:
        return min_by(struct(self.column), struct(*order_by))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def value(self, row_window: WindowSpec, carry: Column) -> Column:
        return coalesce(lead(struct(self.column)).over(row_window), carry)


Measure = RunningSum | Total | Lag | Lead


class SlicedWindow:
    """A window partitioned by ``keys`` (global if empty) and sorted ascending by ``order_by``.

    The ``order_by`` columns must uniquely identify the rows within a group. Call ``slice`` once,
    then ``measure`` as often as needed; rows may be filtered in between.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys) or [_GLOBAL_KEY_COLUMN]
        self._order = list(order_by)

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df`` and add the helper columns that ``measure`` needs.

        Range boundaries are sampled, so the result is materialized to ensure that downstream
        readers, and tasks retried after executor loss, all see the same slices.
        """
        if self._keys == [_GLOBAL_KEY_COLUMN]:
            df = df.withColumn(_GLOBAL_KEY_COLUMN, lit(True))
        partitioned = df.repartitionByRange(*self._keys, *self._order)
        return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def measure(self, sliced: DataFrame, **measures: Measure) -> DataFrame:
        """Add a column to ``sliced`` for each named measure."""
        row_window = Window.partitionBy(SLICE_COLUMN, *self._keys).orderBy(*self._order)
        carries = self._carries(sliced, measures)
        return self._join_by_border(sliced, carries, "left").select(
            *sliced.columns,
            *(
                m.value(row_window, col(f"_carry_{name}")).alias(name)
                for name, m in measures.items()
            ),
        )

    def _carries(self, sliced: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Compute the values carried into each slice's first and last group from other slices."""
        group_key = struct(*self._keys)
        boundary_groups = (
            sliced.groupBy(SLICE_COLUMN)
            .agg(array(F.min(group_key), F.max(group_key)).alias("groups"))
            .select(SLICE_COLUMN, inline("groups"))
        )
        summaries = (
            self._join_by_border(sliced, boundary_groups, "left_semi")
            .groupBy(SLICE_COLUMN, *self._keys)
            .agg(*(m.summary(self._order).alias(name) for name, m in measures.items()))
        )
        slice_window = Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN)
        return summaries.select(
            SLICE_COLUMN,
            *self._keys,
            *(
                m.carry(col(name), slice_window).alias(f"_carry_{name}")
                for name, m in measures.items()
            ),
        )

    def _join_by_border(
        self, sliced: DataFrame, boundary_rows: DataFrame, how: str
    ) -> DataFrame:
        """Join ``boundary_rows``, which is safe to broadcast with at most two rows per slice."""
        renames = {name: f"_border_{name}" for name in (SLICE_COLUMN, *self._keys)}
        join_condition = all_of(
            col(left).eqNullSafe(col(right)) for left, right in renames.items()
        )
        boundary_rows = broadcast(boundary_rows.withColumnsRenamed(renames))
        return sliced.join(boundary_rows, join_condition, how).drop(*renames.values())


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
