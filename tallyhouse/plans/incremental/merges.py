"""Tables of current transactions and lines, maintained by incremental batch upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.model import Entity
from tallyhouse.model.sales import DELETED_RECORDS, TRANSACTION, TRANSACTION_LINE
from tallyhouse.operators.keys import find_null_key_rows
from tallyhouse.operators.relational import filter_not_null
from tallyhouse.operators.staging import stage
from tallyhouse.plans.incremental import current
from tallyhouse.plans.io import open_tables, resolve_output_folder
from tallyhouse.session import run_concurrently
from tallyhouse.sources.batches import DEFAULT_BATCHES, ID_COLUMN, BatchedHistory
from tallyhouse.warehouse import KeyedTable, VersionedTable
from tallyhouse.warehouse.striped import NULL_STRIPE, STRIPE_BITS
from tallyhouse.warehouse.versioned import Version


class TransactionStore:
    """Stores the latest header of each transaction in the ``transactions`` table under ``folder``.

    A deleted transaction is kept as an id-only tombstone, so late-arriving versions cannot
    reinsert it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stripe_bits: int = STRIPE_BITS
    ):
        self._folder = folder
        schema = TRANSACTION.schema.add("is_deleted", "boolean")
        location = f"{folder}/transactions"
        self.table = KeyedTable(
            spark, location, schema, ID_COLUMN, current.latest_headers, stripe_bits
        )

    def merge(
        self,
        batch_name: str,
        headers: DataFrame,
        tombstones: DataFrame,
        partition_counts: dict[str, int] | None = None,
    ) -> None:
        """Idempotently merge a batch of raw header versions and tombstones.

        Pass ``partition_counts`` (rows per partition) if known, with null keys in ``NULL_STRIPE``.
        """
        changes = current.build_header_change_feed(
            stage(headers, TRANSACTION), tombstones
        )
        run_concurrently(
            headers.sparkSession,
            lambda: self.table.merge(changes, _drop_null_stripe(partition_counts)),
            lambda: quarantine_null_keys(
                headers, TRANSACTION, self._folder, batch_name, partition_counts
            ),
            lambda: quarantine_null_keys(
                tombstones, DELETED_RECORDS, self._folder, batch_name, partition_counts
            ),
        )

    def read(self) -> DataFrame:
        return current.filter_live_headers(self.table.read())


class LineStore:
    """Stores the latest version of each transaction line in the ``lines`` table under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, stripe_bits: int = STRIPE_BITS
    ):
        self._folder = folder
        location = f"{folder}/lines"
        schema = TRANSACTION_LINE.schema
        self.table = KeyedTable(
            spark, location, schema, ID_COLUMN, current.latest_lines, stripe_bits
        )

    def merge(
        self,
        batch_name: str,
        lines: DataFrame,
        partition_counts: dict[str, int] | None = None,
    ) -> None:
        """Idempotently upsert a batch of raw line versions.

        Pass ``partition_counts`` (rows per partition) if known, with null keys in ``NULL_STRIPE``.
        """
        staged = stage(lines.select(*TRANSACTION_LINE.columns), TRANSACTION_LINE)
        changes = filter_not_null(staged, *TRANSACTION_LINE.key)
        run_concurrently(
            lines.sparkSession,
            lambda: self.table.merge(changes, _drop_null_stripe(partition_counts)),
            lambda: quarantine_null_keys(
                lines, TRANSACTION_LINE, self._folder, batch_name, partition_counts
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()


def quarantine_null_keys(
    df: DataFrame,
    entity: Entity,
    folder: str,
    batch_name: str,
    partition_counts: dict[str, int] | None = None,
) -> None:
    """Write a batch's null-key rows to its own partition of ``<entity>_null_keys``.

    If ``partition_counts`` shows no null keys, the partition is cleared without scanning the batch.
    """
    null_key_rows = find_null_key_rows(df, entity.key)
    null_key_rows = null_key_rows.select(
        *entity.columns, lit(batch_name).alias("batch_name")
    )
    location = f"{folder}/{entity.name}_null_keys"
    quarantine = VersionedTable(
        df.sparkSession, location, null_key_rows.schema, col("batch_name")
    )
    if partition_counts is None or NULL_STRIPE in partition_counts:
        quarantine.overwrite(null_key_rows.hint("rebalance"), [batch_name])
    else:
        quarantine.commit(Version(), replacing=[batch_name])


def transaction_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill a ``TransactionStore`` from the raw tables, and return the live transactions."""
    history = BatchedHistory(
        open_tables(spark, source), (TRANSACTION, DELETED_RECORDS), batches
    )
    store = TransactionStore(
        spark, resolve_output_folder(spark, output), history.stripe_bits
    )
    for batch_index in range(batches):
        store.merge(f"backfill-{batch_index}", *history.batch(batch_index))
    return store.read()


def transactionline_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill a ``LineStore`` from the raw table, and return the current lines."""
    history = BatchedHistory(open_tables(spark, source), (TRANSACTION_LINE,), batches)
    store = LineStore(spark, resolve_output_folder(spark, output), history.stripe_bits)
    for batch_index in range(batches):
        store.merge(f"backfill-{batch_index}", *history.batch(batch_index))
    return store.read()


def _drop_null_stripe(partition_counts: dict[str, int] | None) -> dict[str, int] | None:
    return partition_counts and {
        name: count for name, count in partition_counts.items() if name != NULL_STRIPE
    }
