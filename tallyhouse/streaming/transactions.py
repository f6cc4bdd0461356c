"""Streaming jobs that combine the transaction header stream with a second stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    struct,
    unix_date,
)

from tallyhouse.model.sales import DELETED_RECORDS, TRANSACTION, TRANSACTION_LINE
from tallyhouse.operators.relational import union_all, filter_not_null
from tallyhouse.plans.io import open_tables
from tallyhouse.session import materialize
from tallyhouse.streaming.job import ChangeFeedJob, backfill
from tallyhouse.warehouse import KeyedTable, StripedTable

_ID_COLUMN = "transaction_nsid"
_HEADER_MODIFIED_COLUMN = "transaction_last_modified_date"
_LINE_MODIFIED_COLUMN = "transaction_line_last_modified_date"


class TransactionState(ChangeFeedJob):
    """Maintains ``transaction_state``: each transaction's latest status and deletion flag.

    Each header version or deletion record is treated as a single-event state. States are merged
    with min and max, so the result is unaffected by out-of-order or duplicate events.
    """

    entities = (TRANSACTION, DELETED_RECORDS)

    _SCHEMA = """
        transaction_nsid bigint, transaction_status string, first_modified timestamp_ntz,
        last_modified timestamp_ntz, is_deleted boolean, deleted_date date
    """

    def open_tables(self, stripe_bits: int) -> None:
        location = f"{self.folder}/transaction_state"
        self.table = KeyedTable(
            self.spark, location, self._SCHEMA, _ID_COLUMN, self._combine, stripe_bits
        )

    def stream(self) -> DataFrame:
        versions = self.arriving(TRANSACTION).select(
            _ID_COLUMN,
            "transaction_status",
            col(_HEADER_MODIFIED_COLUMN).alias("first_modified"),
            col(_HEADER_MODIFIED_COLUMN).alias("last_modified"),
            lit(False).alias("is_deleted"),
        )
        deletions = self.arriving(DELETED_RECORDS).withColumn("is_deleted", lit(True))
        return filter_not_null(union_all([versions, deletions]), _ID_COLUMN)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch)

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _combine(states: DataFrame) -> DataFrame:
        latest = F.max(struct("last_modified", "transaction_status"))
        return states.groupBy(_ID_COLUMN).agg(
            latest["transaction_status"].alias("transaction_status"),
            F.min("first_modified").alias("first_modified"),
            latest["last_modified"].alias("last_modified"),
            F.max("is_deleted").alias("is_deleted"),
            F.min("deleted_date").alias("deleted_date"),
        )


class UnmatchedLines(ChangeFeedJob):
    """Maintains ``unmatched_lines``: lines with no header version within ``days`` of their timestamp.

    A line stays in the table until a matching header arrives, however late that is.

    Header timestamps are bucketed into tumbling windows of ``days``, and only the first and last
    timestamp per transaction and window are stored. Those two match every line that the ones
    between them would, so a line is compared with at most three spans, regardless of the number of
    header versions.
    """

    entities = (TRANSACTION_LINE, TRANSACTION)

    _LINES = f"{_ID_COLUMN} bigint, transaction_line_nsid bigint, {_LINE_MODIFIED_COLUMN} timestamp_ntz"
    _SPANS = f"{_ID_COLUMN} bigint, first_time timestamp_ntz, last_time timestamp_ntz"

    def __init__(self, *places, days: int = 30):
        super().__init__(*places)
        self._days = days

    def open_tables(self, stripe_bits: int) -> None:
        spans_path = f"{self.folder}/header_spans"
        lines_path = f"{self.folder}/unmatched_lines"
        self._spans = KeyedTable(
            self.spark, spans_path, self._SPANS, _ID_COLUMN, self._widen, stripe_bits
        )
        self.table = StripedTable(
            self.spark, lines_path, self._LINES, _ID_COLUMN, stripe_bits
        )

    def stream(self) -> DataFrame:
        lines = filter_not_null(
            self.arriving(TRANSACTION_LINE), _ID_COLUMN, _LINE_MODIFIED_COLUMN
        )
        headers = filter_not_null(
            self.arriving(TRANSACTION), _ID_COLUMN, _HEADER_MODIFIED_COLUMN
        )
        return union_all([lines, headers]).select(
            *self.table.schema.names, _HEADER_MODIFIED_COLUMN
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The span merge commits first and is idempotent. The line append is not, so skip batches
        # that it has already committed.
        if batch_id <= self.table.current.notes.get("batch_id", -1):
            return
        header_times = filter_not_null(batch, _HEADER_MODIFIED_COLUMN).select(
            _ID_COLUMN, _HEADER_MODIFIED_COLUMN, _HEADER_MODIFIED_COLUMN
        )
        self._spans.merge(header_times.toDF(_ID_COLUMN, "first_time", "last_time"))

        ids = materialize(batch.select(_ID_COLUMN).distinct())
        spans = self._spans.read_ids(ids, self._spans.layers.footprint(ids))
        footprint = self.table.footprint(ids)
        # Only partitions that contain a newly matched line need to be rewritten.
        matched = self._join_spans(
            self.table.read_within(footprint), spans, "left_semi"
        )
        stale_partitions = self.table.rows_per_partition(matched)
        new_lines = filter_not_null(batch, _LINE_MODIFIED_COLUMN).drop(
            _HEADER_MODIFIED_COLUMN
        )
        unmatched = self._join_spans(
            self.table.read(stale_partitions).unionByName(new_lines), spans, "left_anti"
        )
        self.table.append(
            unmatched, footprint.rows, replacing=stale_partitions, batch_id=batch_id
        )
        self.table.compact(self.appends_before_compaction)

    def result(self) -> DataFrame:
        return self.table.read()

    def _window(self, time_column: str) -> Column:
        return floor(unix_date(col(time_column).cast("date")) / self._days)

    def _widen(self, spans: DataFrame) -> DataFrame:
        return (
            spans.groupBy(_ID_COLUMN, self._window("first_time").alias("window"))
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
            .drop("window")
        )

    def _join_spans(self, lines: DataFrame, spans: DataFrame, how: str) -> DataFrame:
        window = self._window("first_time")
        tolerance = make_dt_interval(lit(self._days))
        match_ranges = spans.select(
            col(_ID_COLUMN).alias("header_id"),
            explode(sequence(window - 1, window + 1)).alias("header_window"),
            (col("first_time") - tolerance).alias("from_time"),
            (col("last_time") + tolerance).alias("until_time"),
        )
        join_condition = (
            (col(_ID_COLUMN) == col("header_id"))
            & (self._window(_LINE_MODIFIED_COLUMN) == col("header_window"))
            & col(_LINE_MODIFIED_COLUMN).between(col("from_time"), col("until_time"))
        )
        return lines.join(match_ranges, join_condition, how)


def stream_transaction_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the raw headers and deletion records into each transaction's current state."""
    return backfill(TransactionState, open_tables(spark, source), output)


def stream_unmatched_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the raw lines and headers, and return lines with no header within the time tolerance."""
    return backfill(UnmatchedLines, open_tables(spark, source), output)
