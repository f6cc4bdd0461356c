"""Access to a model's raw tables by entity name."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import SALES, Model
from tallyhouse.operators.staging import stage
from tallyhouse.sources.files import literal_path


class RawTables(ABC):
    """Storage-independent access to one raw table per entity of ``model``."""

    def __init__(self, spark: SparkSession, model: Model):
        self.spark = spark
        self.model = model

    @abstractmethod
    def raw(self, entity: str) -> DataFrame:
        """Return the entity's rows as loaded: business columns followed by lineage columns."""

    def staged(self, entity: str) -> DataFrame:
        """Return the entity's rows with text columns cleaned."""
        return stage(self.raw(entity), self.model.entity(entity))

    def business(self, entity: str) -> DataFrame:
        """Return the staged rows without lineage columns."""
        return self.staged(entity).select(*self.model.entity(entity).columns)

    def views(self) -> dict[str, DataFrame]:
        """Return all views over these tables, keyed by view name."""
        return {e.staging_view: self.staged(e.name) for e in self.model.staged_entities}


class ParquetTables(RawTables):
    """Raw tables stored in one folder as ``raw_<entity>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, model: Model = SALES):
        super().__init__(spark, model)
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def raw(self, entity: str) -> DataFrame:
        # Opening a table lists all of its files, so reuse the DataFrame to list them only once.
        if entity not in self._opened:
            entity_def = self.model.entity(entity)
            path = literal_path(f"{self.folder}/{entity_def.raw_table}.parquet")
            self._opened[entity] = self.spark.read.schema(
                entity_def.raw_schema
            ).parquet(path)
        return self._opened[entity]
