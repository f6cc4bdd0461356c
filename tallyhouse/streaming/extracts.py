"""Load CSV snapshots as they arrive, instead of waiting for a complete delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, split, substr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.errors import MalformedFileError
from tallyhouse.functions.text import is_any_of
from tallyhouse.model import SALES, Entity
from tallyhouse.model.sales import TRANSACTION
from tallyhouse.plans.ingestion.loading import validate_file, write_file
from tallyhouse.plans.io import resolve_output_folder
from tallyhouse.sources import deliveries
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.deliveries import DeliveredFile
from tallyhouse.sources.files import FileSystem, literal_path
from tallyhouse.streaming.job import StreamingJob, prepare_once
from tallyhouse.warehouse import Warehouse
from tallyhouse.warehouse.audit import RUNNING
from tallyhouse.warehouse.journal import Journal

RUN_NAME = "streamed_ingestion"
LOADED = "LOADED"
REFUSED = "REFUSED"
SUPERSEDED = "SUPERSEDED"

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_OUTCOME_SCHEMA = (
    "delivery_date date, source_file_name string, outcome string, reason string"
)


class SnapshotWatcher(StreamingJob):
    """Loads each raw table from the latest well-formed file under ``<landing>/<yyyy-MM-dd>``.

    Files may arrive in any order but must appear atomically, for example through a rename. The
    stream contains only file names; each file is then read by a regular distributed batch load.
    """

    def __init__(self, warehouse: Warehouse, landing: str):
        fs = FileSystem(warehouse.spark, landing)
        fs.make_folder(landing)
        super().__init__(
            warehouse.spark, fs.absolute(landing), f"{warehouse.folder}/watcher"
        )
        self.warehouse = warehouse
        self._outcomes = Journal(self.spark, f"{self.folder}/outcomes")

    def outcomes(self) -> DataFrame:
        """Return each file's outcome: LOADED, REFUSED with a reason, or SUPERSEDED by a newer file."""
        return self._outcomes.read(_OUTCOME_SCHEMA)

    def start(self, every: str | None = None) -> StreamingQuery:
        self._close_interrupted_runs()
        return super().start(every)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        files = reader.option("recursiveFileLookup", True).load(
            literal_path(self.landing)
        )
        segments = split(substr("path", lit(len(self.landing) + 2)), "/")
        names_df = files.select(
            get(segments, 0).alias("folder"), get(segments, 1).alias("name")
        )
        return names_df.filter(
            is_any_of("name", *(e.file_name for e in self.warehouse.model.entities))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Process the newest files first to avoid loading snapshots that are already superseded.
        for folder, name in sorted(batch.distinct().collect(), reverse=True):
            day = deliveries.parse_delivery_date(folder)
            key = f"{folder}-{name}"
            if day is None or self._outcomes.get(key):
                continue
            files = deliveries.list_files(self.spark, f"{self.landing}/{folder}")
            entity_files = deliveries.choose_entity_files(files, self.warehouse.model)
            if entity := {
                file_name: entity for entity, file_name in entity_files.items()
            }.get(name):
                outcome = self._take_in(entity, day, files[name])
                self._outcomes.add(
                    key, {"delivery_date": day, "source_file_name": name, **outcome}
                )

    def _take_in(
        self, entity: Entity, day: date, file: DeliveredFile
    ) -> dict[str, str]:
        last = self.warehouse.audit.last_load(entity.raw_table)
        loaded_key = (
            (last.delivery_date or date.min, last.source_file_name)
            if last
            else (date.min, "")
        )
        try:
            if (day, file.name) < loaded_key:
                validate_file(self.spark, entity, file)
                return {"outcome": SUPERSEDED}
            # The file is already loaded if the job crashed before recording its outcome.
            if (day, file.name) != loaded_key:
                with self.warehouse.run(RUN_NAME, day) as run:
                    self.warehouse.publish(
                        write_file(self.warehouse, run, entity, file)
                    )
            return {"outcome": LOADED}
        except MalformedFileError as error:
            return {"outcome": REFUSED, "reason": error.reason}

    def _close_interrupted_runs(self) -> None:
        audit = self.warehouse.audit
        loads = (
            audit.last_load(entity.raw_table)
            for entity in self.warehouse.model.entities
        )
        committed_run_ids = {load.run_id for load in loads if load}
        for run in audit.runs_named(RUN_NAME):
            if run.status == RUNNING:
                error = InterruptedError("stopped before its load")
                audit.finish_run(
                    run, None if run.run_id in committed_run_ids else error
                )


def stream_extract_ingest(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Stream the archived transaction files into a warehouse and return the raw table.

    The warehouse is stored at ``output``, and a watcher on ``<output>/landing`` can continue from
    there. The deliveries are split into ``batches`` groups, each processed by a separate streaming
    run. A rerun after an interruption moves only the pending deliveries to the landing folder.
    """
    model = SALES.only(TRANSACTION.name)
    location = resolve_output_folder(spark, output)
    archive = Archive.open(spark, source, model)
    pending_folder = prepare_once(
        spark, location, lambda: archive.restore(below=location)
    )
    folders = list(deliveries.list_deliveries(spark, pending_folder).items())
    for batch_index in range(batches):
        warehouse = Warehouse(spark, location, model=model)
        watcher = SnapshotWatcher(warehouse, f"{location}/landing")
        for day, folder in folders[batch_index::batches]:
            FileSystem(spark, location).rename(folder, f"{watcher.landing}/{day}")
        watcher.catch_up()

    load = warehouse.audit.last_load(TRANSACTION.raw_table)
    return warehouse.raw(TRANSACTION.name).select(
        *TRANSACTION.columns,
        lit(load and load.delivery_date).cast("date").alias("delivery_date"),
        "source_file_name",
    )
