"""List and read delivery folders of CSV extracts.

An extract is usually a single file, which Spark reads in parallel splits. A producer that writes
in parallel may deliver a multi-part file instead: a folder with the file's name that contains
``part-*`` files and a ``_SUCCESS`` marker. The parts are concatenated in name order, so only the
first has a header.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tallyhouse.functions.delimited import parse_header_names, is_blank
from tallyhouse.model import Entity, Model
from tallyhouse.model.header import Header
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.session import new_scratch_folder
from tallyhouse.sources.files import FileSystem, literal_path

COMPLETE_MARKER = "_SUCCESS"
PART_PREFIX = "part-"
# Cap the header size so that a file with no line feed is not read into memory in full.
_HEADER_BYTES = 2**24

# These columns identify a record's input split and sort the splits in file order.
SPLIT_ORDER = ("_part_name_length", "_part_name", "_split_start")


@dataclass(frozen=True)
class DeliveredFile:
    name: str
    parts: tuple[str, ...]
    size: int


def parse_delivery_date(folder_name: str) -> date | None:
    """Parse a ``yyyy-MM-dd`` folder name, returning None if it is not a valid date."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", folder_name):
        return None
    try:
        return date.fromisoformat(folder_name)
    except ValueError:
        return None


def list_deliveries(spark: SparkSession, landing: str) -> dict[date, str]:
    """Return the delivery folders in ``landing``, keyed by date, oldest first."""
    folders = [
        entry
        for entry in FileSystem(spark, landing).entries(landing)
        if entry.is_folder
    ]
    return {
        day: folder.path
        for folder in folders
        if (day := parse_delivery_date(folder.name))
    }


def list_files(spark: SparkSession, folder: str) -> dict[str, DeliveredFile]:
    """Return the files in ``folder``, keyed by name.

    Subfolders are ignored unless they are complete multi-part files.
    """
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"There is no delivery folder {folder}.")
    files = {}
    for entry in fs.entries(folder):
        if not entry.is_folder:
            parts = [entry]
        elif fs.exists(f"{entry.path}/{COMPLETE_MARKER}"):
            parts = [
                p for p in fs.entries(entry.path) if p.name.startswith(PART_PREFIX)
            ]
            parts.sort(key=lambda part: (len(part.name), part.name))
        else:
            continue
        paths = tuple(part.path for part in parts if part.size)
        files[entry.name] = DeliveredFile(
            entry.name, paths, sum(part.size for part in parts)
        )
    return files


def choose_entity_files(file_names: Iterable[str], model: Model) -> dict[Entity, str]:
    """Map each entity to its source file name, sorted by entity name.

    Matching is case-insensitive. If several names match, the last in code point order is used.
    """
    by_lower_name = {name.lower(): name for name in sorted(file_names)}
    entities = sorted(model.entities, key=lambda entity: entity.name)
    return {
        e: by_lower_name[e.file_name] for e in entities if e.file_name in by_lower_name
    }


def read_header(spark: SparkSession, file: DeliveredFile, entity: Entity) -> Header:
    """Read the file's header. An empty file yields one unnamed column, which no entity accepts."""
    return Header(entity, read_column_names(spark, file))


def read_column_names(
    spark: SparkSession, file: DeliveredFile
) -> tuple[str | None, ...]:
    """Parse the column names from the first line, using the same line terminator as records."""
    if not file.parts:
        return parse_header_names("")
    return parse_header_names(
        FileSystem(spark, file.parts[0]).first_line(file.parts[0], _HEADER_BYTES)
    )


def read_records(spark: SparkSession, file: DeliveredFile) -> DataFrame:
    """Read the non-blank lines after the header as ``line_text`` plus ``SPLIT_ORDER`` columns."""
    # When scanning a single file, only its first line has id 0.
    lines = _scan_lines(spark, file.parts[:1]).filter(monotonically_increasing_id() > 0)
    if file.parts[1:]:
        lines = lines.unionByName(_scan_lines(spark, file.parts[1:]))
    return lines.filter(~is_blank(col("line_text")))


def read_numbered_lines(spark: SparkSession, file: DeliveredFile) -> DataFrame:
    """Read all of the file's lines as ``line_no`` (1-based) and ``line_text``."""
    lines = add_row_numbers(
        _scan_lines(spark, file.parts), "line_no", blocks=SPLIT_ORDER
    )
    return lines.select("line_no", "line_text")


def _ensure_visible_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the path of a copy if Spark would skip the file as hidden."""
    if not path.rpartition("/")[2].startswith(("_", ".")):
        return path
    copy_path = new_scratch_folder(spark, "unhidden")
    FileSystem(spark, path).copy(path, copy_path)
    return copy_path


def _scan_lines(spark: SparkSession, paths: tuple[str, ...]) -> DataFrame:
    # Split on "\n" only, so that carriage returns inside a field are preserved.
    lines = spark.read.text(
        [literal_path(_ensure_visible_path(spark, path)) for path in paths],
        lineSep="\n",
    )
    return lines.selectExpr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        "length(_metadata.file_name) AS _part_name_length",
        "_metadata.file_name AS _part_name",
        "_metadata.file_block_start AS _split_start",
    )
