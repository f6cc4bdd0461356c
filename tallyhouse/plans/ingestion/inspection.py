"""Inspect archived deliveries without loading them.

Each job scans the archive once, regardless of the number of files or how their headers differ.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    map_keys,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from tallyhouse.functions.delimited import SEPARATOR, field_text, split_fields
from tallyhouse.functions.inference import inferred_type
from tallyhouse.functions.parsing import parse_as_type
from tallyhouse.model import SALES, Field, Model
from tallyhouse.model.header import Header
from tallyhouse.operators.records import (
    FIELD_COUNT_FAULT,
    classify_field_fault,
    parse_text_records,
)
from tallyhouse.operators.relational import union_all, filter_not_null
from tallyhouse.session import create_metadata_df
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.deliveries import list_deliveries, list_files

_LOCATION_COLUMNS = ("delivery_date", "file_name", "line_no")
_FAULT_SCHEMA = """
    delivery_date date, file_name string, line_no bigint, column_name string, fault string
"""


class _FieldRule(NamedTuple):
    """Validation rule for a field's text. Columns share rules, so a few cover all entities."""

    data_type: DataType
    max_length: int | None
    is_cell: bool

    def fault_of(self, text: Column) -> Column:
        field = Field("", self.data_type, self.max_length)
        return classify_field_fault(
            text, parse_as_type(text, self.data_type), field, self.is_cell
        )


def route_files(listing: DataFrame, model: Model = SALES) -> DataFrame:
    """Determine ingestion actions for a ``listing`` of ``delivery_date`` and ``file_name``.

    Each top-level CSV file gets the ``action`` LOAD or SKIP, and each entity with no file in a
    delivery is reported as MISSING.
    """
    table_by_file = create_map(
        *(lit(x) for e in model.entities for x in (e.file_name, e.raw_table))
    )
    file_name = col("file_name")
    files = listing.select("delivery_date", file_name).distinct()
    csv_files = files.filter(
        lower(file_name).endswith(".csv") & ~file_name.contains("/")
    )
    delivery_dates = files.select("delivery_date").distinct()
    candidates = union_all(
        [
            csv_files.withColumn("spelling", lower(file_name)),
            delivery_dates.withColumn("spelling", explode(map_keys(table_by_file))),
        ]
    )
    target_table = try_element_at(table_by_file, col("spelling"))
    selected_file = F.max(file_name).over(
        Window.partitionBy("delivery_date", "spelling")
    )
    action = (
        when(selected_file.isNull(), "MISSING")
        .when(target_table.isNotNull() & (file_name == selected_file), "LOAD")
        .when(file_name.isNotNull(), "SKIP")
    )
    return filter_not_null(candidates.withColumn("action", action), "action").select(
        "delivery_date",
        file_name.alias("source_file_name"),
        when(col("action") != "SKIP", target_table).alias("table_name"),
        "action",
    )


def route_landing(spark: SparkSession, landing: str, model: Model = SALES) -> DataFrame:
    """Run ``route_files`` on the delivery folders in ``landing`` as an ingestion dry run."""
    folders = list_deliveries(spark, landing).items()
    listing = [
        (day, name) for day, path in folders for name in list_files(spark, path) or [""]
    ]
    return route_files(
        create_metadata_df(spark, listing, "delivery_date date, file_name string"),
        model,
    )


def source_routing(spark: SparkSession, source: str, model: Model = SALES) -> DataFrame:
    """Map each delivery's files to raw tables, and report unrecognized or missing files."""
    return route_files(Archive.open(spark, source).lines, model)


def csv_scan(spark: SparkSession, source: str, entity: str = "customer") -> DataFrame:
    """Read all of an entity's files, including malformed ones, as string columns."""
    entity_def = SALES.entity(entity)
    archive = Archive.open(spark, source, SALES.only(entity))
    text_records = parse_text_records(archive.records(archive.files), entity_def)
    return text_records.select(
        *_LOCATION_COLUMNS, *entity_def.loaded_columns, "malformed"
    )


def infer_column_types(archive: Archive) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file."""
    indexed_headers = list(enumerate(archive.headers.items()))
    file_metadata = {
        file: (file_no, len(header.names))
        for file_no, (file, header) in indexed_headers
    }
    records = archive.records_with(file_metadata, "file_no int, width int")
    text = col("text")
    inferred_types = (
        _explode_fields(records)
        .groupBy("file_no", "slot")
        .agg(inferred_type(text).alias("type"), count(text).alias("value_count"))
    )
    header_columns = create_metadata_df(
        archive.spark,
        [
            (file_no, file.delivery_date, file.name, h.names)
            for file_no, (file, h) in indexed_headers
        ],
        "file_no int, delivery_date date, file_name string, names array<string>",
    ).select("*", posexplode("names").alias("slot", "column_name"))
    return header_columns.join(inferred_types, ["file_no", "slot"], "left").select(
        "delivery_date",
        "file_name",
        (col("slot") + 1).alias("ordinal"),
        "column_name",
        coalesce("type", lit("string")).alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def csv_infer_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer column types from the delivered values, for comparison with the declared schema."""
    return infer_column_types(Archive.open(spark, source))


def list_faults(archive: Archive) -> DataFrame:
    """List all validation errors in each file. Records are not checked if the header is invalid."""
    header_faults = [
        (
            file.delivery_date,
            file.name,
            file.header_line_no,
            fault.column_name,
            fault.kind,
        )
        for file, header in archive.headers.items()
        for fault in header.faults()
    ]
    rule_ids: dict[_FieldRule, int] = {}
    file_metadata = {}
    for file, header in archive.headers.items():
        if not header.faults():
            rules = _get_rules_by_position(header).items()
            rule_id_by_position = {
                position: rule_ids.setdefault(r, len(rule_ids)) for position, r in rules
            }
            file_metadata[file] = (len(header.names), header.names, rule_id_by_position)
    records = archive.records_with(
        file_metadata, "width int, names array<string>, rules map<int,int>"
    )

    fault = when(isnull("slot"), FIELD_COUNT_FAULT)
    for rule, rule_id in rule_ids.items():
        fault = fault.when(col("rule_no") == rule_id, rule.fault_of(col("text")))
    # Explode the fault instead of filtering on it directly, so that Spark does not inline the
    # field parsing expression into every rule.
    record_faults = (
        _explode_fields(records)
        .withColumn("rule_no", try_element_at("rules", "slot"))
        .withColumn("fault", explode(array(fault)))
        .filter(isnotnull("fault"))
        .select(*_LOCATION_COLUMNS, get("names", "slot").alias("column_name"), "fault")
    )
    return create_metadata_df(archive.spark, header_faults, _FAULT_SCHEMA).unionByName(
        record_faults
    )


def conform_schema(spark: SparkSession, source: str, model: Model = SALES) -> DataFrame:
    """Report, by line and column, the errors the sender must fix before each file can load."""
    return list_faults(Archive.open(spark, source, model))


def compare_with_previous(archive: Archive) -> DataFrame:
    """Compare each file's record count and columns with the previous file for the same entity."""
    files = create_metadata_df(
        archive.spark,
        [
            (f.delivery_date, f.name, f.entity.name, h.names)
            for f, h in archive.headers.items()
        ],
        "delivery_date date, file_name string, entity string, names array<string>",
    )
    counts = (
        archive.records(archive.files).groupBy("delivery_date", "file_name").count()
    )
    file_stats = files.join(counts, ["delivery_date", "file_name"], "left").select(
        "delivery_date",
        "entity",
        coalesce("count", lit(0)).alias("record_count"),
        array_distinct("names").alias("names"),
    )
    previous = lag(struct("*")).over(
        Window.partitionBy("entity").orderBy("delivery_date")
    )
    current_cols = col("names")
    previous_cols = col("previous.names")
    return file_stats.withColumn("previous", previous).select(
        "delivery_date",
        "entity",
        "record_count",
        col("previous.delivery_date").alias("previous_date"),
        (col("record_count") - col("previous.record_count")).alias("record_change"),
        _format_array_difference(current_cols, previous_cols).alias("added_columns"),
        _format_array_difference(previous_cols, current_cols).alias("removed_columns"),
        (
            array_intersect(current_cols, previous_cols)
            != array_intersect(previous_cols, current_cols)
        ).alias("reordered"),
    )


def delivery_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report schema and volume drift between deliveries, which may indicate a broken export."""
    return compare_with_previous(Archive.open(spark, source))


def _explode_fields(records: DataFrame) -> DataFrame:
    """Explode records into one row per field, with its position (``slot``) and ``text``.

    A record that does not have exactly ``width`` fields yields a single row with a null ``slot``.
    """
    fields = col("fields")
    valid_fields = when(size(fields) == col("width"), fields)
    return (
        records.withColumn("fields", split_fields(col("line_text")))
        .select(*records.columns, posexplode_outer(valid_fields).alias("slot", "field"))
        .withColumn("text", field_text(col("field")))
    )


def _get_rules_by_position(header: Header) -> dict[int, _FieldRule]:
    """Map a file's column positions to validation rules, omitting positions with no rule."""
    entity, layout = header.entity, header.layout()
    fields = dict(zip(layout.slots, entity.delivered_fields, strict=True))
    fields |= {
        position: entity.field(entity.sheet.value_column)
        for position in layout.date_slots
    }
    return {
        position: _FieldRule(
            field.data_type, field.max_length, is_cell=position in layout.date_slots
        )
        for position, field in fields.items()
        if position >= 0
    }


def _format_array_difference(left: Column, right: Column) -> Column:
    return array_join(sort_array(array_except(left, right)), SEPARATOR)
