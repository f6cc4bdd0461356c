"""An append-only log of small records, each stored as a JSON file named after its primary key."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import ConstraintViolationError
from tallyhouse.session import create_metadata_df
from tallyhouse.sources.files import FileSystem, literal_path

_SUFFIX = ".json"


class Journal:
    """An append-only log. Records are written atomically, so adding one can serve as a commit."""

    def __init__(self, spark: SparkSession, folder: str, required: Sequence[str] = ()):
        self.folder = folder
        self._spark = spark
        self._required = required
        self._storage = FileSystem(spark, folder)

    def add(self, key: int | str, record: dict) -> None:
        """Write ``record``, raising if the key already exists or a required column is null."""
        missing = [column for column in self._required if record.get(column) is None]
        if missing:
            raise ConstraintViolationError(
                f"{self.folder} requires a value for {', '.join(missing)}."
            )
        try:
            self._storage.create(
                self._path(key), json.dumps(record, default=_iso_format) + "\n"
            )
        except FileExistsError:
            raise ConstraintViolationError(
                f"{self.folder} already holds the key {key}."
            ) from None

    def get(self, key: int | str) -> dict | None:
        path = self._path(key)
        return (
            json.loads(self._storage.first_line(path))
            if self._storage.exists(path)
            else None
        )

    def last_number(self) -> int:
        """Return the highest key, or 0 if empty. Keys must be consecutive integers starting at 1.

        Uses binary search because streaming jobs add too many records to list efficiently.
        """

        def is_unused(number: int) -> bool:
            return not self._storage.exists(self._path(number))

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def exists(self) -> bool:
        return self._storage.exists(self.folder)

    def read(self, schema: str) -> DataFrame:
        if not self.exists():
            return create_metadata_df(self._spark, [], schema)
        return self._spark.read.json(literal_path(self.folder), schema, mode="FAILFAST")

    def _path(self, key: int | str) -> str:
        return f"{self.folder}/{key}{_SUFFIX}"


def _iso_format(value) -> str:
    return value.isoformat()
