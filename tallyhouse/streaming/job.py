"""Base classes and helpers for starting, resuming and backfilling streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model import Entity
from tallyhouse.operators.staging import stage
from tallyhouse.plans.io import resolve_output_folder
from tallyhouse.sources.batches import DEFAULT_BATCHES, BatchedHistory
from tallyhouse.sources.files import FileSystem, literal_path
from tallyhouse.sources.tables import RawTables
from tallyhouse.warehouse.journal import Journal
from tallyhouse.warehouse.striped import STRIPE_BITS


class StreamingJob(ABC):
    """Reads files from ``landing`` and stores its tables and checkpoint under ``folder``.

    A new instance with the same folders resumes from the checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, landing: str, folder: str):
        self.spark = spark
        self.landing = landing
        self.folder = folder

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, as the last batch is replayed after a crash."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``.

        Without an interval, the query processes the available files and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        self.start().awaitTermination()


class ChangeFeedJob(StreamingJob):
    """A streaming job that reads Parquet files of changed rows from ``<landing>/<entity>``.

    ``stripe_bits`` sets the layout of the job's id-partitioned tables if they do not exist yet.
    """

    entities: tuple[Entity, ...]
    files_per_batch = 10_000
    appends_before_compaction = 50

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        stripe_bits: int = STRIPE_BITS,
    ):
        super().__init__(spark, landing, folder)
        self.open_tables(stripe_bits)

    @abstractmethod
    def open_tables(self, stripe_bits: int) -> None:
        """Open the tables stored under the job's folder."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def arriving(self, entity: Entity) -> DataFrame:
        """Return the entity's staged business columns as a streaming DataFrame."""
        folder = f"{self.landing}/{entity.name}"
        FileSystem(self.spark, folder).make_folder(folder)
        reader = self.spark.readStream.schema(entity.schema).options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch
        )
        return stage(reader.parquet(literal_path(folder)), entity)


def prepare_once(spark: SparkSession, output: str, prepare: Callable[[], str]) -> str:
    """Return the folder created by ``prepare``, recording it in ``output`` for reruns to reuse."""
    journal = Journal(spark, f"{output}/backfill")
    if not journal.get("instalments"):
        journal.add("instalments", {"folder": prepare()})
    return journal.get("instalments")["folder"]


def backfill(
    kind: type[ChangeFeedJob],
    raw_tables: RawTables,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    **options,
) -> DataFrame:
    """Backfill a job from the history in stored raw tables and return its current output.

    The job's folder is ``output`` and its landing folder is ``<output>/landing``; a job created on
    these folders continues with newly arriving files. The history is split into ``batches``
    batches, each processed by a separate streaming run. A rerun after an interruption moves only
    the pending batches to the landing folder.
    """
    spark = raw_tables.spark
    folder = resolve_output_folder(raw_tables.spark, output)
    fs = FileSystem(spark, folder)
    landing = f"{folder}/landing"
    history = BatchedHistory(raw_tables, kind.entities, batches)
    pending_folder = prepare_once(
        spark, folder, lambda: history.write_batches(below=folder)
    )

    create_job = partial(kind, spark, landing, folder, history.stripe_bits, **options)
    job = create_job()
    for batch_dir in fs.entries(pending_folder):
        for entity_dir in fs.entries(batch_dir.path):
            fs.make_folder(f"{landing}/{entity_dir.name}")
            fs.rename(
                entity_dir.path,
                f"{landing}/{entity_dir.name}/backfill-{batch_dir.name}",
            )
        job = create_job()
        job.catch_up()
    return job.result()
