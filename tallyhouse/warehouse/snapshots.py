"""The warehouse: one raw table per entity, each loaded from full, validated snapshots."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from tallyhouse.errors import RowCountMismatchError
from tallyhouse.functions.calendar import utc_now
from tallyhouse.model import SALES, Entity, Model
from tallyhouse.operators.columns import (
    FieldValidator,
    align_to_schema,
    raw_column_defaults,
    with_lineage,
)
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.operators.staging import build_staging_exprs
from tallyhouse.session import create_metadata_df
from tallyhouse.sources.files import FileSystem, literal_path
from tallyhouse.sources.tables import RawTables
from tallyhouse.warehouse import audit
from tallyhouse.warehouse.audit import AuditTrail, Run, TableLoad
from tallyhouse.warehouse.journal import Journal
from tallyhouse.warehouse.namespace import Namespace

_GENERATIONS_FOLDER = "generations"
_EMPTY_GENERATION = "empty"


@dataclass(frozen=True)
class Snapshot:
    """Data that has been written and counted, but is not visible to readers until published."""

    run: Run
    entity: Entity
    source_file_name: str
    source_row_count: int
    stored_row_count: int
    start_time: datetime
    folder: str
    greatest_identity: int


class Warehouse(RawTables):
    """Raw and audit tables stored under ``location``.

    All state is persisted in that folder, so a new instance sees all earlier commits. If
    ``namespace`` is given, the tables and their staging views are also registered in the catalog.

    Truncating the warehouse starts a new generation: a subfolder that contains no tables yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str | None = None,
        model: Model = SALES,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(spark, model)
        self._storage = FileSystem(spark, location)
        self._clock = clock
        self.location = self._storage.absolute(location)
        self.namespace = Namespace(spark, namespace) if namespace else None
        self._generations = Journal(spark, f"{self.location}/{_GENERATIONS_FOLDER}")
        self._is_set_up = False
        self._open_generation(max(self._generations.last_number(), 1))

    @staticmethod
    def exists_at(spark: SparkSession, location: str) -> bool:
        return Journal(spark, f"{location}/{_GENERATIONS_FOLDER}").exists()

    def raw(self, entity: str) -> DataFrame:
        entity_def = self.model.entity(entity)
        load = self.audit.last_load(entity_def.raw_table)
        if load is None:
            return create_metadata_df(self.spark, [], entity_def.raw_schema)
        return self._read(entity_def, load.snapshot)

    def staged(self, entity: str) -> DataFrame:
        """Return the entity's staging view, from the catalog if it has been registered there."""
        entity_def = self.model.entity(entity)
        if self.namespace and self._is_set_up and entity_def.is_staged:
            return self.spark.table(self.namespace.qualified(entity_def.staging_view))
        return super().staged(entity)

    def views(self) -> dict[str, DataFrame]:
        """Return all views by name, including any user-defined views in the namespace."""
        if not (self.namespace and self._is_set_up):
            return super().views()
        return {
            v: self.spark.table(self.namespace.qualified(v))
            for v in self.namespace.views()
        }

    def set_up(self) -> "Warehouse":
        """Create any missing warehouse objects. This is idempotent and does not modify data.

        It also repairs catalog entries that point at a stale snapshot after a crash.
        """
        if not self._generations.last_number():
            self._generations.add(1, {"start_time": self._clock()})
        if self.namespace:
            self._register_tables()
            self.register_views()
        self._is_set_up = True
        return self

    def register_views(self) -> None:
        """Create the staging and audit views. They reference tables by name to reflect reloads."""
        for entity in self.model.staged_entities:
            columns = ", ".join(build_staging_exprs(entity, entity.raw_schema.names))
            raw_table = self.namespace.qualified(entity.raw_table)
            self.namespace.define_view(
                entity.staging_view, f"SELECT {columns} FROM {raw_table}"
            )
        events_table = self.namespace.qualified(audit.RUN_EVENT_TABLE)
        self.namespace.define_view(
            audit.RUN_VIEW, audit.RUN_STATE_SQL.format(events=events_table)
        )

    @contextmanager
    def run(
        self, name: str, delivery_date: date | None = None, resume: Run | None = None
    ) -> Iterator[Run]:
        """Wrap a block of loads in a new audited run, or continue the unfinished run ``resume``."""
        if not self._is_set_up:
            self.set_up()
        try:
            with self.audit.finishing(
                resume or self.audit.start_run(name, delivery_date)
            ) as run:
                self._refresh_audit_tables()
                yield run
        finally:
            self._refresh_audit_tables()

    def load(
        self,
        run: Run,
        entity: str,
        df: DataFrame,
        source_name: str,
        keep_lineage: bool = False,
    ) -> TableLoad:
        """Atomically overwrite the entity's table with ``df``."""
        return self.publish(
            self.write_snapshot(run, entity, df, source_name, keep_lineage)
        )

    def write_snapshot(
        self,
        run: Run,
        entity: str,
        df: DataFrame,
        source_name: str,
        keep_lineage: bool = False,
        validate: bool = True,
    ) -> Snapshot:
        """Write ``df`` to a new snapshot folder and verify the stored row count.

        Columns are resolved by name. Any value that violates its field definition raises
        ``InvalidValueError``; disable ``validate`` only if the caller runs this check itself.
        This run's lineage columns are added unless ``keep_lineage`` is set, which is meant for data
        copied from another raw table. Different tables can be written concurrently.
        """
        entity_def = self.model.entity(entity)
        start_time = self._clock()
        if entity_def.identity and entity_def.identity not in df.columns:
            df = add_row_numbers(
                df, entity_def.identity, self.next_identity(entity_def)
            )
        if not keep_lineage:
            df = with_lineage(df, run.run_id, start_time, source_name)
        validator = FieldValidator(df, entity_def.fields if validate else ())
        df = align_to_schema(
            validator.rows, entity_def.raw_schema, raw_column_defaults(start_time)
        )

        folder = f"{entity_def.raw_table}/{uuid.uuid4().hex}"
        observation = Observation()
        max_id = coalesce(F.max(entity_def.identity or lit(0)), lit(0))
        observed_df = df.observe(
            observation, count("*").alias("rows"), max_id.alias("identity")
        )
        self.write_rows(entity_def, observed_df, f"{self.folder}/{folder}")
        validator.refuse_if_unfit(source_name)
        expected = observation.get["rows"]
        identity = observation.get["identity"]

        stored_df = self._read(entity_def, folder)
        actual = (
            stored_df if keep_lineage else stored_df.filter(col("run_id") == run.run_id)
        ).count()
        if actual != expected:
            reason = (
                f"expected {expected} rows in {entity_def.raw_table}, stored {actual}"
            )
            raise RowCountMismatchError(source_name, reason)
        return Snapshot(
            run, entity_def, source_name, expected, actual, start_time, folder, identity
        )

    def write_rows(self, entity: Entity, df: DataFrame, path: str) -> None:
        """Write ``df`` as Parquet. Override to set writer options such as the compression codec."""
        df.write.parquet(path)

    def publish(self, snapshot: Snapshot) -> TableLoad:
        """Commit ``snapshot`` as the table's current contents by writing its audit row."""
        table = snapshot.entity.raw_table
        load = TableLoad(
            table_load_id=self.audit.next_load_id(),
            run_id=snapshot.run.run_id,
            delivery_date=snapshot.run.delivery_date,
            table_name=table,
            source_file_name=snapshot.source_file_name,
            source_row_count=snapshot.source_row_count,
            loaded_row_count=snapshot.stored_row_count,
            start_time=snapshot.start_time,
            end_time=max(self._clock(), snapshot.start_time),
            status=audit.SUCCESS,
            snapshot=snapshot.folder,
            last_identity=max(
                self.next_identity(snapshot.entity) - 1, snapshot.greatest_identity
            ),
        )
        self.audit.record_load(load)
        if self.namespace:
            self.namespace.point_table_at(table, self._folder_of(table))
        return load

    def next_identity(self, entity: Entity) -> int:
        """Return the next identity value, one above the highest the table has ever assigned."""
        load = self.audit.last_load(entity.raw_table)
        return load.last_identity + 1 if load else 1

    def truncate_all(self) -> None:
        """Truncate every table, including the audit tables and any others in the namespace.

        Identity values restart at 1. The old files remain in storage; see ``unused_folders``.
        """
        tables = self.namespace.tables() if self.namespace else []
        owned_tables = {entity.raw_table for entity in self.model.entities} | set(
            self.audit.tables
        )
        for table in set(tables) - owned_tables:
            if self.namespace.is_partitioned(table):
                raise ValueError(
                    f"{table} is partitioned; only deleting its files can empty it."
                )
        self._start_generation()

    def drop_all(self) -> None:
        """Drop every table and view in the namespace. A later ``set_up`` starts from scratch."""
        self._start_generation()
        if self.namespace:
            # Detach partitions first, since dropping a managed table would delete their files.
            for table in filter(self.namespace.is_partitioned, self.namespace.tables()):
                self.namespace.point_partitions_at(table, self._folder_of(table))
            self.namespace.drop_everything()
        self._is_set_up = False

    def unused_folders(self) -> list[str]:
        """Return the folders of earlier generations and of superseded or unpublished snapshots.

        A retention job can delete them once all in-flight loads and queries have finished.
        """
        unused = [f"{self.location}/generation-{n}" for n in range(1, self._generation)]
        for entity in self.model.entities:
            load = self.audit.last_load(entity.raw_table)
            in_use = {_EMPTY_GENERATION, load and load.snapshot.rpartition("/")[2]}
            snapshots = self._storage.entries(f"{self.folder}/{entity.raw_table}")
            unused += [entry.path for entry in snapshots if entry.name not in in_use]
        return unused

    def _start_generation(self) -> None:
        generation = self._generations.last_number() + 1
        self._generations.add(generation, {"start_time": self._clock()})
        self._open_generation(generation)
        for table in self.namespace.tables() if self.namespace else []:
            self.namespace.point_table_at(table, self._folder_of(table))

    def _open_generation(self, generation: int) -> None:
        self._generation = generation
        self.folder = f"{self.location}/generation-{generation}"
        self.audit = AuditTrail(self.spark, self.folder, self._clock)

    def _read(self, entity: Entity, snapshot: str) -> DataFrame:
        path = literal_path(f"{self.folder}/{snapshot}")
        return self.spark.read.schema(entity.raw_schema).parquet(path)

    def _folder_of(self, table: str) -> str:
        """Return the folder to use as the table's catalog location, creating it if needed."""
        if load := self.audit.last_load(table):
            return f"{self.folder}/{load.snapshot}"
        if table in self.audit.tables:
            _, folder = self.audit.tables[table]
        else:
            folder = f"{self.folder}/{table}/{_EMPTY_GENERATION}"
        self._storage.make_folder(folder)
        return folder

    def _register_tables(self) -> None:
        self.namespace.create_if_absent(f"{self.location}/namespace")
        table_defs = {
            e.raw_table: (e.raw_schema, "parquet") for e in self.model.entities
        }
        for table, (ddl, _) in self.audit.tables.items():
            table_defs[table] = StructType.fromDDL(ddl), "json"
        existing = self.namespace.tables()
        for table, (schema, file_format) in table_defs.items():
            if table in existing:
                self.namespace.point_table_at(table, self._folder_of(table))
                self.namespace.add_missing_columns(table, schema)
            else:
                self.namespace.create_table(
                    table, schema, file_format, self._folder_of(table)
                )

    def _refresh_audit_tables(self) -> None:
        """Invalidate the catalog's cached file listings so that new audit rows become visible."""
        if self.namespace:
            for table in self.audit.tables:
                self.namespace.refresh_table(table)
