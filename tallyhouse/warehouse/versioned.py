"""A versioned Parquet table that supports atomic partition overwrites."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import RowCountMismatchError
from tallyhouse.session import default_setting, create_metadata_df
from tallyhouse.sources.files import FileSystem, literal_path
from tallyhouse.warehouse.journal import Journal

_VERSIONS_FOLDER = "versions"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

# Up to this many partitions, each task may write one file per partition to skip a shuffle and sort.
_SMALL_PARTITION_COUNT = 4
# A write task falls back to sorting its rows by partition once it has this many files open.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Version:
    """A table version's manifest: each partition's folders, plus commit metadata in ``notes``."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def partitions_changed_since(self, earlier: "Version") -> list[str]:
        names = self.folders.keys() | earlier.folders.keys()
        return sorted(
            name
            for name in names
            if self.folders.get(name) != earlier.folders.get(name)
        )


class VersionedTable:
    """A versioned table at ``location``. Supports a single writer and concurrent readers.

    Writers provide ``schema`` and, for a partitioned table, ``partition_by``: a non-null expression
    that computes each row's partition name. Readers need neither. Write cost is proportional to
    the affected partitions, and earlier versions remain readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        partition_by: Column | None = None,
    ):
        self.location = location.rstrip("/")
        self._spark = spark
        self._partition_by = (
            None if partition_by is None else partition_by.cast("string")
        )
        self._sort_by: list[str] = []
        self._versions = Journal(spark, f"{location}/{_VERSIONS_FOLDER}")
        self.current = self.version(self._versions.last_number())
        if schema is None and self.current.schema is None:
            raise FileNotFoundError(f"There is no table at {location}.")
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.schema = (schema or StructType.fromJson(self.current.schema)).toNullable()

    @staticmethod
    def exists_at(spark: SparkSession, location: str) -> bool:
        return Journal(spark, f"{location}/{_VERSIONS_FOLDER}").last_number() > 0

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return sorted(self.current.folders)

    def version(self, number: int) -> Version:
        """Return the table version with the given number. Version 0 is the empty table."""
        return Version(**self._versions.get(number)) if number else Version()

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Pruned partitions incur no file listing."""
        paths = self._paths(version or self.current, partitions)
        if not paths:
            return create_metadata_df(self._spark, [], self.schema)
        return self._spark.read.schema(self.schema).parquet(*map(literal_path, paths))

    def rows_per_partition(self, df: DataFrame) -> dict[str, int]:
        """Return the number of rows in ``df`` for each target partition."""
        return dict(df.groupBy(self._partition_by).count().collect())

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        expected_rows: int | None = None,
        count_rows: Callable[[DataFrame], int] = DataFrame.count,
        **metadata,
    ) -> None:
        """Replace the named partitions, or the whole table, by ``rows``.

        A named partition for which there are no rows ends up empty. With ``expected_rows``, the
        table changes only if that many rows were written. ``count_rows`` reads them back for this,
        and may be given to take further figures in the same pass.
        """
        draft = self.draft(df, partitions)
        if expected_rows is not None:
            actual_rows = count_rows(self.read(version=draft))
            if actual_rows != expected_rows:
                reason = f"expected {expected_rows} rows, stored {actual_rows}"
                raise RowCountMismatchError(self.location, reason)
        self.commit(
            draft, self.partitions if partitions is None else partitions, **metadata
        )

    def append(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        replacing: Collection[str] = (),
        **metadata,
    ) -> None:
        """Append ``df``. If ``partitions`` is given, every row must belong to one of them.

        The partitions listed in ``replacing`` are overwritten in the same commit.
        """
        self.commit(self.draft(df, partitions), replacing, **metadata)

    def compact(self, most_appends: int) -> None:
        """Rewrite each partition that is fragmented across more than ``most_appends`` folders."""
        folders = self.current.folders
        fragmented = [name for name in folders if len(folders[name]) > most_appends]
        if fragmented:
            self.overwrite(self.read(fragmented), fragmented)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the folders that no retained version references, for a retention job to delete."""
        oldest_retained = max(self.current.number - keep_versions + 1, 1)
        versions = map(self.version, range(oldest_retained, self.current.number + 1))
        referenced = {
            path for version in versions for path in self._paths(version, None)
        }
        storage = FileSystem(self._spark, self.location)
        unused = []
        for data_dir in storage.entries(f"{self.location}/data"):
            partitions = [
                entry.path
                for entry in storage.entries(data_dir.path)
                if entry.is_folder
            ]
            unused += [
                path for path in partitions or [data_dir.path] if path not in referenced
            ]
        return unused

    def draft(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> Version:
        """Write ``df`` as an uncommitted version, which can be read back before it is committed."""
        if partitions is not None and not partitions:
            return Version()
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self.location}/{folder}"
        df = df.to(self.schema)
        if self._partition_by is None:
            df.write.parquet(path)
            return Version(folders={_DEFAULT_PARTITION: [folder]})

        output_df = df.withColumn(_PARTITION_COLUMN, self._partition_by)
        needs_rebalance = partitions is None or len(partitions) > _SMALL_PARTITION_COUNT
        if needs_rebalance:
            # Rebalancing coalesces each small partition into one file and splits skewed ones.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if needs_rebalance or self._sort_by:
            output_df = output_df.sortWithinPartitions(
                _PARTITION_COLUMN, *self._sort_by
            )
        with default_setting(
            df.sparkSession, _OPEN_FILES_SETTING, str(_SMALL_PARTITION_COUNT + 1)
        ):
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)

        written = {
            unquote(entry.name.removeprefix(f"{_PARTITION_COLUMN}=")): [
                f"{folder}/{entry.name}"
            ]
            for entry in FileSystem(self._spark, path).entries(path)
            if entry.is_folder
        }
        if partitions is not None and (unexpected := written.keys() - set(partitions)):
            raise ValueError(
                f"Some rows fall outside the named partitions: {sorted(unexpected)}."
            )
        return Version(folders=written)

    def commit(
        self, draft: Version, replacing: Collection[str] = (), **metadata
    ) -> None:
        """Commit ``draft`` as a new version, overwriting the partitions listed in ``replacing``."""
        folders = {
            name: f for name, f in self.current.folders.items() if name not in replacing
        }
        for name, added in draft.folders.items():
            folders[name] = folders.get(name, []) + added
        number = self.current.number + 1
        version = Version(
            number, self.schema.jsonValue(), folders, self.current.notes | metadata
        )
        self._versions.add(number, asdict(version))
        self.current = version

    def _paths(self, version: Version, partitions: Collection[str] | None) -> list[str]:
        names = sorted(version.folders if partitions is None else set(partitions))
        return [
            f"{self.location}/{f}"
            for name in names
            for f in version.folders.get(name, [])
        ]
