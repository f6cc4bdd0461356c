"""The archive of past deliveries: a table with one row for each line of each delivered file."""

import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, lower, when

from tallyhouse.functions.delimited import parse_header_names, is_blank
from tallyhouse.functions.text import is_any_of
from tallyhouse.model import SALES, Entity, Model
from tallyhouse.model.header import Header
from tallyhouse.operators.records import LAYOUT_SCHEMA
from tallyhouse.operators.relational import union_all
from tallyhouse.session import new_scratch_folder, create_metadata_df
from tallyhouse.sources.deliveries import (
    COMPLETE_MARKER,
    PART_PREFIX,
    choose_entity_files,
    list_files,
    read_numbered_lines,
)
from tallyhouse.sources.files import FileSystem, literal_path

ARCHIVE_TABLE = "extract_lines.parquet"
ARCHIVE_SCHEMA = (
    "delivery_date date, file_name string, line_no bigint, line_text string"
)


@dataclass(frozen=True)
class ArchivedFile:
    delivery_date: date
    name: str
    entity: Entity
    header_line_no: int


def archive_delivery(
    spark: SparkSession, delivery_path: str, day: date, folder: str
) -> bool:
    """Atomically add a delivery's CSV files to the archive in ``folder``.

    Returns False if there are no non-empty CSV files or the date is already archived.
    """
    fs = FileSystem(spark, folder)
    partition = f"{folder}/{ARCHIVE_TABLE}/delivery_date={day}"
    all_files = list_files(spark, delivery_path).values()
    files = [
        file for file in all_files if file.name.lower().endswith(".csv") and file.size
    ]
    if not files or fs.exists(partition):
        return False

    temp_path = f"{folder}/{ARCHIVE_TABLE}/_draft-{uuid.uuid4().hex}"
    lines = (
        read_numbered_lines(spark, f).withColumn("file_name", lit(f.name))
        for f in files
    )
    union_all(lines).write.parquet(temp_path)
    fs.rename(temp_path, partition)
    return True


class Archive:
    """Reads the archived source files for the entities of ``model``.

    Only the file list and headers are held in driver memory: at most one entry per entity and
    delivery, regardless of file size.
    """

    def __init__(self, lines: DataFrame, model: Model = SALES):
        self.spark = lines.sparkSession
        self.lines = lines
        self.model = model

    @classmethod
    def open(cls, spark: SparkSession, folder: str, model: Model = SALES) -> "Archive":
        path = literal_path(f"{folder}/{ARCHIVE_TABLE}")
        return cls(spark.read.schema(ARCHIVE_SCHEMA).parquet(path), model)

    @cached_property
    def deliveries(self) -> dict[date, list[ArchivedFile]]:
        """Map each delivery date, oldest first, to its entity files sorted by entity name."""
        is_entity_file = is_any_of(
            "file_name", *(entity.file_name for entity in self.model.entities)
        )
        grouped = self.lines.groupBy(
            "delivery_date", when(is_entity_file, col("file_name"))
        )
        header_line_nos = defaultdict(dict)
        for day, name, line_no in grouped.agg(F.min("line_no")).collect():
            header_line_nos[day][name] = line_no
        return {
            day: [
                ArchivedFile(day, name, entity, by_name[name])
                for entity, name in choose_entity_files(
                    filter(None, by_name), self.model
                ).items()
            ]
            for day, by_name in sorted(header_line_nos.items())
        }

    @property
    def files(self) -> list[ArchivedFile]:
        return [file for files in self.deliveries.values() for file in files]

    @cached_property
    def headers(self) -> dict[ArchivedFile, Header]:
        # The line number filter is pushed down to the scan, which can then skip most of each file.
        line_no = col("line_no")
        header_rows = (
            self._lines_of(dict.fromkeys(self.files, ()))
            .filter(line_no.isin(list({file.header_line_no for file in self.files})))
            .filter(line_no == col("_header_line_no"))
            .collect()
        )
        names = {
            (r.delivery_date, r.file_name): parse_header_names(r.line_text)
            for r in header_rows
        }
        return {f: Header(f.entity, names[f.delivery_date, f.name]) for f in self.files}

    def records(self, files: Sequence[ArchivedFile]) -> DataFrame:
        """Return the records of ``files`` with each file's column layout, using a single scan."""
        return self.records_with(
            {f: self.headers[f].layout() for f in files}, LAYOUT_SCHEMA
        )

    def records_with(
        self, metadata: dict[ArchivedFile, tuple], schema: str
    ) -> DataFrame:
        """Return the records of the given files, with each file's ``metadata`` as extra columns."""
        lines = self._lines_of(metadata, schema)
        is_record = (col("line_no") > col("_header_line_no")) & ~is_blank(
            col("line_text")
        )
        return lines.filter(is_record).drop("_header_line_no")

    def restore(self, below: str | None = None) -> str:
        """Restore the entity files to a new folder, one subfolder per delivery, and return its path.

        The folder is created under ``below``, or under the shared scratch folder by default. Large
        files are written by multiple tasks, so they are restored as folders of part files.
        """
        return self._restore(
            [(file.delivery_date, file.name) for file in self.files], below
        )

    def restore_every_csv(self) -> str:
        """Like ``restore``, but for all top-level CSV files, including those not in the model."""
        name = col("file_name")
        csv_lines = self.lines.filter(
            lower(name).endswith(".csv") & ~name.contains("/")
        )
        return self._restore(
            csv_lines.select("delivery_date", name).distinct().collect(), None
        )

    def _restore(self, files: Sequence[tuple[date, str]], below: str | None) -> str:
        scratch_folder = new_scratch_folder(self.spark, "restored", below)
        numbered_files = [
            (file_no, day, name) for file_no, (day, name) in enumerate(files)
        ]
        schema = "file_no int, delivery_date date, file_name string"
        file_numbers_df = broadcast(
            create_metadata_df(self.spark, numbered_files, schema)
        )
        (
            self.lines.filter(col("file_name").isin(list({name for _, name in files})))
            .join(file_numbers_df, ["delivery_date", "file_name"])
            .select("file_no", "line_no", "line_text")
            .repartitionByRange("file_no", "line_no")
            .sortWithinPartitions("file_no", "line_no")
            .drop("line_no")
            .write.partitionBy("file_no")
            .text(f"{scratch_folder}/written")
        )
        fs = FileSystem(self.spark, scratch_folder)
        landing = f"{scratch_folder}/deliveries"
        for day in self.deliveries:
            fs.make_folder(f"{landing}/{day}")
        for file_no, day, name in numbered_files:
            temp_path = f"{scratch_folder}/written/file_no={file_no}"
            parts = [e for e in fs.entries(temp_path) if e.name.startswith(PART_PREFIX)]
            if len(parts) == 1:
                temp_path = parts[0].path
            else:
                fs.create(f"{temp_path}/{COMPLETE_MARKER}", "")
            fs.rename(temp_path, f"{landing}/{day}/{name}")
        return landing

    def _lines_of(
        self, metadata: dict[ArchivedFile, tuple], *extra_schema: str
    ) -> DataFrame:
        metadata_df = create_metadata_df(
            self.spark,
            [
                (f.delivery_date, f.name, f.header_line_no, *extra)
                for f, extra in metadata.items()
            ],
            ", ".join(
                [
                    "delivery_date date, file_name string, _header_line_no bigint",
                    *extra_schema,
                ]
            ),
        )
        file_lines = self.lines.filter(
            col("file_name").isin(list({file.name for file in metadata}))
        )
        return file_lines.join(broadcast(metadata_df), ["delivery_date", "file_name"])
