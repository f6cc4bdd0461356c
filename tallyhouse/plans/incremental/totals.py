"""Incrementally maintained monthly totals over the transaction and line stores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tallyhouse.functions.calendar import month_label, month_start
from tallyhouse.functions.money import total
from tallyhouse.model.sales import DELETED_RECORDS, TRANSACTION, TRANSACTION_LINE
from tallyhouse.operators.relational import any_null, union_all
from tallyhouse.operators.salting import find_hot_keys_from_counts, salted_lookup
from tallyhouse.plans.incremental.current import filter_live_headers
from tallyhouse.plans.incremental.merges import LineStore, TransactionStore
from tallyhouse.plans.io import open_tables, resolve_output_folder
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.batches import DEFAULT_BATCHES, ID_COLUMN, BatchedHistory
from tallyhouse.warehouse import KeyedTable, VersionedTable
from tallyhouse.warehouse.striped import STRIPE_BITS, BatchPartitionStats
from tallyhouse.warehouse.versioned import Version

_GROUP_COLUMNS = ("month_start", "bu_nsid", "transaction_type", "foreign_currency")
_SCHEMA = """
    month_start date, bu_nsid bigint, transaction_type string, foreign_currency string,
    line_count bigint, foreign_total decimal(28,2)
"""


class MonthlyTotals:
    """Maintains the ``monthly_totals`` table under ``folder`` and the two stores it aggregates.

    Each commit checkpoints the store versions it was computed from. For transactions changed since
    that checkpoint, a refresh subtracts their previous contribution and adds their current one.
    The totals are therefore correct after any crash or replay, and only months whose totals change
    are rewritten. Retention must keep the checkpointed versions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stripe_bits: int = STRIPE_BITS
    ):
        self.transactions = TransactionStore(spark, folder, stripe_bits)
        self.lines = LineStore(spark, folder, stripe_bits)
        self._stores = (self.transactions.table, self.lines.table)
        month_partition = month_label("month_start")
        self.table = VersionedTable(
            spark, f"{folder}/monthly_totals", _SCHEMA, month_partition
        )

    def merge(
        self,
        batch_name: str,
        headers: DataFrame,
        tombstones: DataFrame,
        lines: DataFrame,
    ) -> None:
        """Merge a batch of raw rows into both stores, then update the totals for its transactions.

        The batch's row counts are computed once and reused to plan all three updates.
        """
        self.refresh()
        change_counts = materialize(
            _count_rows_per_id(
                headers.select(ID_COLUMN).union(tombstones.select(ID_COLUMN)), lines
            )
        )
        partition_stats = self._reach(change_counts)
        header_counts = partition_stats[self.transactions.table].sums["headers"]
        line_counts = partition_stats[self.lines.table].sums["lines"]
        run_concurrently(
            lines.sparkSession,
            partial(
                self.transactions.merge, batch_name, headers, tombstones, header_counts
            ),
            partial(self.lines.merge, batch_name, lines, line_counts),
        )
        self._move(change_counts, partition_stats)

    def refresh(self) -> None:
        """Apply store changes not yet included in the totals, e.g. after a crash in ``merge``."""
        checkpoints = self._reflected().items()
        if any(
            version.number != store.layers.current.number
            for store, version in checkpoints
        ):
            headers, lines = (
                store.layers.read(
                    store.layers.current.partitions_changed_since(version)
                )
                for store, version in checkpoints
            )
            change_counts = materialize(_count_rows_per_id(headers, lines))
            self._move(change_counts, self._reach(change_counts))

    def _reflected(self) -> dict[KeyedTable, Version]:
        checkpoints = zip(
            self._stores, self.table.current.notes.get("versions", [0, 0]), strict=True
        )
        return {
            store: store.layers.version(version_no) for store, version_no in checkpoints
        }

    def _reach(self, change_counts: DataFrame) -> dict[KeyedTable, BatchPartitionStats]:
        """Return each store's partition stats for the output of ``_count_rows_per_id``.

        Stores with the same ``stripe_bits`` share one result.
        """
        tables_by_bits = {
            store.layers.stripe_bits: store.layers for store in self._stores
        }
        stats_by_bits = {
            bits: t.footprint(change_counts, "headers", "lines")
            for bits, t in tables_by_bits.items()
        }
        return {
            store: stats_by_bits[store.layers.stripe_bits] for store in self._stores
        }

    def _move(
        self,
        change_counts: DataFrame,
        partition_stats: dict[KeyedTable, BatchPartitionStats],
    ) -> None:
        """Add the changed transactions' current contribution and subtract their previous one."""
        header_store, line_store = self._stores
        changed_ids = change_counts.select(ID_COLUMN)
        checkpoints = self._reflected()
        # A transaction's line count is at most its previous lines plus its changed lines.
        previous_counts = (
            line_store.layers.read_within(
                partition_stats[line_store], checkpoints[line_store]
            )
            .groupBy(ID_COLUMN)
            .count()
        )
        max_counts = change_counts.join(previous_counts, ID_COLUMN, "left")
        max_counts = max_counts.withColumn("lines", col("lines") + zeroifnull("count"))
        hot_keys, previous_line_total = find_hot_keys_from_counts(
            max_counts, ID_COLUMN, "lines", col("count")
        )
        salted_join = partial(
            salted_lookup, hot=hot_keys, spread_by="transaction_line_nsid"
        )

        def read_joined_lines(versions: dict[KeyedTable, Version]) -> DataFrame:
            live_headers = filter_live_headers(
                header_store.read_ids(
                    changed_ids,
                    partition_stats[header_store],
                    versions.get(header_store),
                )
            )
            lines = line_store.read_ids(
                changed_ids,
                partition_stats[line_store],
                versions.get(line_store),
                salted_join,
            )
            return salted_join(lines, live_headers, ID_COLUMN, "inner")

        deltas = _signed_deltas(read_joined_lines({}), 1)
        if previous_line_total:
            deltas = deltas.union(_signed_deltas(read_joined_lines(checkpoints), -1))
        net_deltas = materialize(_aggregate_deltas(deltas))
        affected_months = self.table.rows_per_partition(net_deltas)
        self.table.overwrite(
            _aggregate_deltas(self.table.read(affected_months).unionByName(net_deltas)),
            affected_months,
            versions=[store.layers.current.number for store in self._stores],
        )


def monthly_totals_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill ``MonthlyTotals`` from the raw tables, and return the totals."""
    entities = (TRANSACTION, DELETED_RECORDS, TRANSACTION_LINE)
    history = BatchedHistory(open_tables(spark, source), entities, batches)
    totals = MonthlyTotals(
        spark, resolve_output_folder(spark, output), history.stripe_bits
    )
    for batch_index in range(batches):
        totals.merge(f"backfill-{batch_index}", *history.batch(batch_index))
    return totals.table.read()


def _count_rows_per_id(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count header and line rows per transaction. Null-key rows are counted under a null id."""
    id_if_valid_key = when(~any_null(TRANSACTION_LINE.key), col(ID_COLUMN))
    tagged_ids = [
        headers.select(ID_COLUMN, lit(1).alias("header")),
        lines.select(id_if_valid_key.alias(ID_COLUMN), lit(1).alias("line")),
    ]
    by_id = union_all(tagged_ids).groupBy(ID_COLUMN)
    return by_id.agg(count("header").alias("headers"), count("line").alias("lines"))


def _signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return lines.withColumn("month_start", month_start("transaction_date")).select(
        *_GROUP_COLUMNS,
        lit(sign).alias("line_count"),
        (col("foreign_amount") * sign).alias("foreign_total"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the deltas per group, dropping groups whose count and amount both net to zero."""
    sums = deltas.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("line_count").alias("line_count"),
        total("foreign_total").alias("foreign_total"),
    )
    return sums.filter((col("line_count") != 0) | (col("foreign_total") != 0))
