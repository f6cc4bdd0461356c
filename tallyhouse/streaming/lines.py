"""Streaming jobs on the transaction line change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.money import total
from tallyhouse.model.sales import REPORTING_CURRENCY, TRANSACTION_LINE
from tallyhouse.operators.relational import (
    all_of,
    any_null,
    top_row_per_key,
    lookup_join,
)
from tallyhouse.plans.io import open_tables
from tallyhouse.sources.tables import RawTables
from tallyhouse.streaming.job import ChangeFeedJob, backfill
from tallyhouse.warehouse import StripedTable, VersionedTable

_LINE_MODIFIED_COLUMN = "transaction_line_last_modified_date"


class LineDeduplication(ChangeFeedJob):
    """Deduplicates line versions into ``distinct_lines``, however late a duplicate arrives."""

    entities = (TRANSACTION_LINE,)

    def open_tables(self, stripe_bits: int) -> None:
        location = f"{self.folder}/distinct_lines"
        schema = TRANSACTION_LINE.schema
        self.table = StripedTable(
            self.spark, location, schema, "transaction_nsid", stripe_bits
        )

    def stream(self) -> DataFrame:
        return self.arriving(TRANSACTION_LINE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        footprint = self.table.footprint(batch)
        # Comparing rows as structs is null-safe. Finding duplicates with a semi join first lets a
        # small batch be broadcast, so the stored rows are scanned without a shuffle.
        row_struct = struct("*").alias("row")
        incoming = batch.distinct().select(row_struct)
        duplicates = (
            self.table.read_within(footprint)
            .select(row_struct)
            .join(incoming, "row", "left_semi")
        )
        self.table.append(
            incoming.join(duplicates, "row", "left_anti").select("row.*"),
            footprint.rows,
        )
        self.table.compact(self.appends_before_compaction)

    def result(self) -> DataFrame:
        return self.table.read()


class DailyTotals(ChangeFeedJob):
    """Maintains ``daily_totals``: the count and total amount of changed lines per day and currency.

    The state is just one entry per day and currency, so it uses Spark's streaming aggregation.
    """

    entities = (TRANSACTION_LINE,)
    output_mode = "update"

    _SCHEMA = """
        change_day date, foreign_currency string, line_rows bigint, credit_rows bigint,
        foreign_total decimal(28,2)
    """

    def open_tables(self, stripe_bits: int) -> None:
        self.table = VersionedTable(
            self.spark, f"{self.folder}/daily_totals", self._SCHEMA
        )

    def stream(self) -> DataFrame:
        return (
            self.arriving(TRANSACTION_LINE)
            .filter(isnotnull(_LINE_MODIFIED_COLUMN))
            .groupBy(
                col(_LINE_MODIFIED_COLUMN).cast("date").alias("change_day"),
                "foreign_currency",
            )
            .agg(
                count("*").alias("line_rows"),
                count_if(col("foreign_amount") < 0).alias("credit_rows"),
                total("foreign_amount").alias("foreign_total"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A group's count only increases, so the row with the highest count is the latest.
        combined = self.table.read().unionByName(batch)
        metrics = ["line_rows", "credit_rows", "foreign_total"]
        self.table.overwrite(
            top_row_per_key(combined, ["change_day", "foreign_currency"], metrics)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class QualityMonitor(ChangeFeedJob):
    """Maintains ``line_quality``: counts of data quality violations per month of change.

    Incoming lines are validated against the items and exchange rates in ``tables``.
    """

    entities = (TRANSACTION_LINE,)

    _VIOLATIONS = ("null_key_rows", "missing_item_rows", "missing_rate_rows")
    _COUNTS = ("line_rows", *_VIOLATIONS)

    def __init__(self, *places, tables: RawTables):
        super().__init__(*places)
        self._tables = tables

    def open_tables(self, stripe_bits: int) -> None:
        schema = ", ".join(
            ["month_start date", *(f"{name} bigint" for name in self._COUNTS)]
        )
        self.table = VersionedTable(self.spark, f"{self.folder}/line_quality", schema)

    def stream(self) -> DataFrame:
        return self.arriving(TRANSACTION_LINE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.current.notes.get("batch_id", -1):
            return
        combined = self.table.read().unionByName(self._count_violations(batch))
        totals = combined.groupBy("month_start").agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )
        self.table.overwrite(totals, batch_id=batch_id)

    def result(self) -> DataFrame:
        is_clean = all_of(col(name) == 0 for name in self._VIOLATIONS)
        return self.table.read().withColumn(
            "status", when(is_clean, "PASS").otherwise("FAIL")
        )

    def _count_violations(self, lines: DataFrame) -> DataFrame:
        rates = self._tables.staged("fx_avg_rate")
        reporting_rates = rates.filter(col("target_currency") == REPORTING_CURRENCY)
        reference_keys = {
            "item_nsid": self._tables.raw("item").select("item_nsid"),
            "foreign_currency": reporting_rates.select("original_currency"),
        }
        for column, keys_df in reference_keys.items():
            lookup_df = (
                keys_df.toDF(column).distinct().withColumn(f"known_{column}", lit(True))
            )
            lines = lookup_join(lines, lookup_df, [column])

        def count_unmatched(column: str) -> Column:
            return count_if(isnotnull(column) & isnull(f"known_{column}"))

        return lines.groupBy(
            month_start(_LINE_MODIFIED_COLUMN).alias("month_start")
        ).agg(
            count("*").alias("line_rows"),
            count_if(any_null(TRANSACTION_LINE.key)).alias("null_key_rows"),
            count_unmatched("item_nsid").alias("missing_item_rows"),
            count_unmatched("foreign_currency").alias("missing_rate_rows"),
        )


def stream_line_dedup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the raw lines into a deduplicated table."""
    return backfill(LineDeduplication, open_tables(spark, source), output)


def stream_daily_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the raw lines into running totals per day of change and currency."""
    return backfill(DailyTotals, open_tables(spark, source), output)


def stream_quality_monitor(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream the raw lines into running counts of null keys, unknown items and missing rates."""
    tables = open_tables(spark, source)
    return backfill(QualityMonitor, tables, output, tables=tables)
