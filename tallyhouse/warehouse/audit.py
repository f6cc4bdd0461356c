"""Audit trail of runs and table loads.

A load's audit row is also its commit record: each raw table resolves to the snapshot referenced by
its latest audit row. A load and its audit row are therefore committed atomically.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tallyhouse.errors import MalformedFileError
from tallyhouse.warehouse.journal import Journal

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

RUN_VIEW = "audit_run"
RUN_EVENT_TABLE = "audit_run_event"
LOAD_TABLE = "audit_table_load"

RUN_SCHEMA = """
    run_id string, run_name string, delivery_date date, start_time timestamp_ntz,
    end_time timestamp_ntz, status string, failed_file string, error_message string,
    superseded_files string
"""
LOAD_SCHEMA = """
    table_load_id bigint, run_id string, delivery_date date, table_name string,
    source_file_name string, source_row_count bigint, loaded_row_count bigint,
    start_time timestamp_ntz, end_time timestamp_ntz, status string, snapshot string,
    last_identity bigint
"""
_REQUIRED_RUN_COLUMNS = ("run_id", "run_name", "start_time", "status")
_REQUIRED_LOAD_COLUMNS = (
    "table_load_id",
    "run_id",
    "table_name",
    "source_file_name",
    "source_row_count",
    "start_time",
    "status",
    "snapshot",
)

# Each run logs a start event and an end event. The latest event is its current state.
RUN_STATE_SQL = """
    SELECT state.*
    FROM (SELECT max_by(struct(*), end_time IS NOT NULL) AS state FROM {events} GROUP BY run_id)
"""


@dataclass(frozen=True)
class Run:
    run_id: str
    run_name: str
    delivery_date: date | None
    start_time: datetime
    end_time: datetime | None = None
    status: str = RUNNING
    failed_file: str | None = None
    error_message: str | None = None
    superseded_files: str | None = None

    @property
    def is_settled(self) -> bool:
        """Whether the run succeeded or failed on a malformed file, so a retry would not help."""
        return self.status == SUCCESS or self.failed_file is not None


@dataclass(frozen=True)
class TableLoad:
    """A committed load. ``last_identity`` is the high-water mark of the table's identity column."""

    table_load_id: int
    run_id: str
    delivery_date: date | None
    table_name: str
    source_file_name: str
    source_row_count: int
    loaded_row_count: int
    start_time: datetime
    end_time: datetime
    status: str
    snapshot: str
    last_identity: int


class AuditTrail:
    """Audit tables stored under ``folder``. Supports a single writer at a time.

    A concurrent writer would fail on a duplicate load id rather than overwrite the other's commit.
    """

    def __init__(self, spark: SparkSession, folder: str, clock: Callable[[], datetime]):
        self._spark = spark
        self._clock = clock
        self._events = Journal(
            spark, f"{folder}/{RUN_EVENT_TABLE}", _REQUIRED_RUN_COLUMNS
        )
        self._loads = Journal(spark, f"{folder}/{LOAD_TABLE}", _REQUIRED_LOAD_COLUMNS)
        self._last_loads = self._read_last_loads()
        self._superseded: dict[str, str] = {}

    @property
    def tables(self) -> dict[str, tuple[str, str]]:
        """The schema and folder of each audit table, keyed by table name."""
        return {
            RUN_EVENT_TABLE: (RUN_SCHEMA, self._events.folder),
            LOAD_TABLE: (LOAD_SCHEMA, self._loads.folder),
        }

    def runs(self) -> DataFrame:
        """Return one row per run with its current state."""
        return self._spark.sql(RUN_STATE_SQL, events=self._events.read(RUN_SCHEMA))

    def loads(self) -> DataFrame:
        """Return one row per committed table load."""
        return self._loads.read(LOAD_SCHEMA)

    def runs_named(self, run_name: str) -> list[Run]:
        """Return the runs with the given name, oldest first."""
        if not self._events.exists():
            return []
        rows = self.runs().filter(col("run_name") == run_name).collect()
        return sorted(
            (Run(**row.asDict()) for row in rows), key=lambda run: run.start_time
        )

    def last_load(self, table_name: str) -> TableLoad | None:
        return self._last_loads.get(table_name)

    def next_load_id(self) -> int:
        return 1 + max(
            (load.table_load_id for load in self._last_loads.values()), default=0
        )

    def start_run(self, run_name: str, delivery_date: date | None = None) -> Run:
        run = Run(str(uuid.uuid4()), run_name, delivery_date, self._clock())
        self._events.add(f"{run.run_id}-start", asdict(run))
        return run

    def note_superseded(self, run: Run, file_names: list[str]) -> None:
        """Track files skipped because newer ones are already loaded, for the run's end event."""
        self._superseded[run.run_id] = ", ".join(file_names)

    def finish_run(self, run: Run, error: Exception | None = None) -> Run:
        """Record the run's end event: ``FAILED`` if ``error`` is given, otherwise ``SUCCESS``."""
        finished_run = replace(
            run,
            end_time=max(self._clock(), run.start_time),
            status=SUCCESS if error is None else FAILED,
            failed_file=(
                error.subject if isinstance(error, MalformedFileError) else None
            ),
            error_message=None if error is None else f"{type(error).__name__}: {error}",
            superseded_files=self._superseded.pop(run.run_id, None),
        )
        self._events.add(f"{run.run_id}-end", asdict(finished_run))
        return finished_run

    @contextmanager
    def finishing(self, run: Run) -> Iterator[Run]:
        """Finish ``run`` when the block exits. Exceptions are recorded and re-raised."""
        try:
            yield run
        except Exception as error:
            self.finish_run(run, error)
            raise
        self.finish_run(run)

    def record_load(self, load: TableLoad) -> None:
        self._loads.add(load.table_load_id, asdict(load))
        self._last_loads[load.table_name] = load

    def _read_last_loads(self) -> dict[str, TableLoad]:
        if not self._loads.exists():
            return {}
        latest_df = (
            self.loads().groupBy("table_name").agg(max_by(struct("*"), "table_load_id"))
        )
        return {
            table_name: TableLoad(**load.asDict())
            for table_name, load in latest_df.collect()
        }
