"""Atomic publishing of multiple tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.warehouse.journal import Journal
from tallyhouse.warehouse.versioned import VersionedTable


class Editions:
    """Consistent sets of versions of the tables at ``<folder>/<name>``, for a single writer.

    Tables are written one at a time, then a manifest (an edition) pins their versions. Readers that
    use the manifest never see a partial build. Retention jobs must keep the pinned versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark = spark
        self._records = Journal(spark, f"{folder}/editions")
        self._number = self._records.last_number()
        latest = self._records.get(self._number) or {}
        self.versions: dict[str, int] = latest.get("versions", {})
        self.label: str | None = latest.get("label")

    def read(self, name: str, partitions: list[str] | None = None) -> DataFrame:
        """Read a table at the version pinned by the latest edition."""
        table = VersionedTable(self._spark, f"{self.folder}/{name}")
        return table.read(partitions, table.version(self.versions[name]))

    def publish(
        self, tables: dict[str, VersionedTable], label: str | None = None
    ) -> None:
        """Publish the tables' current versions as a new edition."""
        versions = {name: table.current.number for name, table in tables.items()}
        self._records.add(self._number + 1, {"versions": versions, "label": label})
        self._number, self.versions, self.label = self._number + 1, versions, label
