"""A Spark catalog namespace that exposes the warehouse to SQL users."""

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quote_identifier, quote_string_literal


class Namespace:
    """Catalog operations for one namespace. All names are qualified, so others are unaffected."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.name = name

    def qualified(self, relation: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(relation)}"

    def create_if_absent(self, location: str) -> None:
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} "
            f"LOCATION {quote_string_literal(location)}"
        )

    def views(self) -> list[str]:
        return self._list("VIEWS")

    def tables(self) -> list[str]:
        return sorted(set(self._list("TABLES")) - set(self.views()))

    def is_partitioned(self, table: str) -> bool:
        return any(
            c.isPartition
            for c in self._spark.catalog.listColumns(self.qualified(table))
        )

    def create_table(
        self, table: str, schema: StructType, file_format: str, folder: str
    ) -> None:
        self._spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({schema.toDDL()}) "
            f"USING {file_format} LOCATION {quote_string_literal(folder)}"
        )

    def add_missing_columns(self, table: str, schema: StructType) -> None:
        existing = self._spark.table(self.qualified(table)).columns
        if missing := StructType(
            [field for field in schema if field.name not in existing]
        ):
            self._spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({missing.toDDL()})"
            )

    def point_table_at(self, table: str, folder: str) -> None:
        """Atomically change the table's location. Running queries keep reading the old files."""
        self._spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {quote_string_literal(folder)}"
        )

    def point_partitions_at(self, table: str, folder: str) -> None:
        """Detach a managed table's partitions from their files by pointing them at ``folder``.

        This is a no-op for unmanaged tables, which do not own their files.
        """
        name = self.qualified(table)
        if self._spark.catalog.getTable(name).tableType != "MANAGED":
            return
        for (path,) in self._spark.sql(f"SHOW PARTITIONS {name}").collect():
            pairs = (map(unquote, segment.split("=")) for segment in path.split("/"))
            spec = ", ".join(
                f"{quote_identifier(key)} = {quote_string_literal(v)}"
                for key, v in pairs
            )
            self._spark.sql(
                f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {quote_string_literal(folder)}"
            )

    def refresh_table(self, table: str) -> None:
        self._spark.catalog.refreshTable(self.qualified(table))

    def define_view(self, view: str, query: str) -> None:
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def drop_everything(self) -> None:
        for view in self.views():
            self._spark.sql(f"DROP VIEW {self.qualified(view)}")
        for table in self.tables():
            self._spark.sql(f"DROP TABLE {self.qualified(table)}")

    def _list(self, object_type: str) -> list[str]:
        if not self._spark.catalog.databaseExists(quote_identifier(self.name)):
            return []
        rows = self._spark.sql(
            f"SHOW {object_type} IN {quote_identifier(self.name)}"
        ).collect()
        return sorted(name for _, name, is_temporary in rows if not is_temporary)
