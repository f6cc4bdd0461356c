"""Rebuild the history that full-snapshot loads overwrite, using the archived deliveries."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from tallyhouse.model import SALES, Entity
from tallyhouse.model.sales import CUSTOMER, FX_AVG_RATE, TRANSACTION
from tallyhouse.operators.changes import apply_scd2_snapshot, diff_snapshots
from tallyhouse.operators.records import FAULT, parse_typed_records
from tallyhouse.operators.relational import union_all, filter_not_null
from tallyhouse.operators.staging import stage
from tallyhouse.plans.io import resolve_output_folder, overwrite_table
from tallyhouse.session import new_scratch_folder
from tallyhouse.sources.archive import Archive, ArchivedFile
from tallyhouse.sources.files import literal_path
from tallyhouse.warehouse import VersionedTable

logger = logging.getLogger(__name__)

_OPEN_PERIODS_PARTITION = "current"


@dataclass(frozen=True)
class Snapshots:
    """Typed ``rows`` from an entity's valid files. ``refused`` maps rejected files to a reason."""

    rows: DataFrame
    days: list[date]
    refused: dict[ArchivedFile, str]

    def on(self, day: date | None) -> DataFrame:
        """Return the business columns of the snapshot for ``day``, or no rows if it is None."""
        matches_date = col("delivery_date") == lit(day)
        return self.rows.filter(matches_date).drop("delivery_date", "line_no")


def read_snapshots(archive: Archive, entity: Entity) -> Snapshots:
    """Parse all of the entity's files once into shared scratch storage, and log rejected files."""
    headers = {
        file: header
        for file, header in archive.headers.items()
        if file.entity == entity
    }
    rejected_files = {
        file: f"header has {h.complaint()}" for file, h in headers.items() if h.faults()
    }
    valid_files = {
        file.delivery_date: file for file in headers if file not in rejected_files
    }

    typed = parse_typed_records(archive.records(list(valid_files.values())), entity)
    columns = entity.loaded_columns
    typed = typed.select("delivery_date", "line_no", *columns, FAULT)
    folder = new_scratch_folder(archive.spark, f"{entity.name}-snapshots")
    typed.write.partitionBy("delivery_date").parquet(folder)
    parsed = archive.spark.read.schema(typed.schema).parquet(literal_path(folder))

    faults_by_date = filter_not_null(parsed, FAULT).groupBy("delivery_date")
    for day, (line_no, fault) in faults_by_date.agg(
        F.min(struct("line_no", FAULT))
    ).collect():
        rejected_files[valid_files.pop(day)] = f"line {line_no} has {fault}"
    for file, reason in rejected_files.items():
        logger.warning(
            "%s of %s was refused: %s", file.name, file.delivery_date, reason
        )

    valid_rows = parsed.filter(col("delivery_date").isin(list(valid_files)))
    return Snapshots(
        valid_rows.select("delivery_date", "line_no", *columns),
        list(valid_files),
        rejected_files,
    )


def fx_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot every delivered FX rate sheet to one row per currency pair and date column."""
    archive = Archive.open(spark, source, SALES.only(FX_AVG_RATE.name))
    return read_snapshots(archive, FX_AVG_RATE).rows


def snapshot_diff(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a change feed of the transactions that each delivery inserted, updated or deleted.

    It is written to ``transaction_changes``, partitioned by delivery date, for CDC consumers.
    """
    archive = Archive.open(spark, source, SALES.only(TRANSACTION.name))
    snapshots = read_snapshots(archive, TRANSACTION)
    days = snapshots.days or [None]
    change_feed = union_all(
        diff_snapshots(
            snapshots.on(previous_day), snapshots.on(day), TRANSACTION.key
        ).select(lit(day).cast("date").alias("delivery_date"), "*")
        for previous_day, day in zip([None, *days], days, strict=False)
    )
    return overwrite_table(
        change_feed, output, "transaction_changes", col("delivery_date")
    ).read()


class HistoryTable:
    """A type 2 slowly changing dimension (SCD2) with one row per entity key and validity period.

    Closed periods are partitioned by ``valid_to`` and never rewritten, so the cost of applying a
    snapshot does not grow with the history.
    """

    def __init__(self, spark: SparkSession, location: str, entity: Entity):
        self._entity = entity
        schema = f"{entity.schema.toDDL()}, valid_from date, valid_to date"
        partition = coalesce(
            col("valid_to").cast("string"), lit(_OPEN_PERIODS_PARTITION)
        )
        self._table = VersionedTable(spark, location, schema, partition)

    def apply(self, snapshot: DataFrame, day: date) -> None:
        """Merge the snapshot for ``day``, unless it or a later one has already been applied."""
        if str(day) <= self._table.current.notes.get("last_snapshot", ""):
            return
        staged = stage(snapshot, self._entity)
        periods = apply_scd2_snapshot(
            self._table.read([_OPEN_PERIODS_PARTITION]), staged, self._entity.key, day
        )
        self._table.overwrite(
            periods, [_OPEN_PERIODS_PARTITION, str(day)], last_snapshot=str(day)
        )

    def read(self) -> DataFrame:
        return self._table.read().withColumn("is_current", isnull("valid_to"))


def customer_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the SCD2 history of each customer's name and tier across deliveries."""
    snapshots = read_snapshots(
        Archive.open(spark, source, SALES.only(CUSTOMER.name)), CUSTOMER
    )
    history = HistoryTable(
        spark, f"{resolve_output_folder(spark, output)}/customer_history", CUSTOMER
    )
    for day in snapshots.days:
        history.apply(snapshots.on(day), day)
    return history.read()
