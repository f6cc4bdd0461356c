"""Parse raw lines into typed rows, mapping fields by header name.

The input holds the record in ``line_text`` and its file's ``Layout`` in the layout columns. Because
the layout is stored as data, one plan handles a single file or many files with different headers.
Parsing needs no shuffle, and invalid records are flagged without being dropped or raising errors.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    inline,
    is_valid_utf8,
    length,
    lit,
    size,
    when,
)

from tallyhouse.functions.delimited import field_text, split_fields
from tallyhouse.functions.parsing import is_number, parse_as_type
from tallyhouse.model import Entity, Field
from tallyhouse.model.header import Layout

LAYOUT_SCHEMA = (
    "_width int, _slots array<int>, _date_slots array<int>, _days array<date>"
)
_LAYOUT_COLUMNS = ("_width", "_slots", "_date_slots", "_days")

FAULT = "fault"
FIELD_COUNT_FAULT = "field_count"


def with_layout(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add a single file's layout to every line as literal columns."""
    literals = (
        lit(layout.width),
        lit(layout.slots),
        lit(layout.date_slots).cast("array<int>"),
        lit([day.isoformat() for day in layout.days]).cast("array<date>"),
    )
    return lines.withColumns(dict(zip(_LAYOUT_COLUMNS, literals, strict=True)))


def parse_text_records(lines: DataFrame, entity: Entity) -> DataFrame:
    """Add the entity's fields as strings, plus a ``malformed`` flag for field count mismatches.

    A malformed record's fields are null. Sheets are unpivoted to a row per record and date column.
    """
    parser = _get_parser(entity)
    records = lines.withColumn("_fields", parser.fields).withColumn(
        "malformed", parser.is_malformed
    )
    if entity.sheet:
        cells = inline(arrays_zip("_date_slots", "_days"))
        records = records.select(
            "*", cells.alias("_date_slot", entity.sheet.date_column)
        )
    return records.withColumns(parser.texts).drop(
        "_fields", "_date_slot", *_LAYOUT_COLUMNS
    )


def parse_typed_records(lines: DataFrame, entity: Entity) -> DataFrame:
    """Add the entity's typed fields, plus ``fault``: the first validation error, or null."""
    parser = _get_parser(entity)
    return (
        parse_text_records(lines, entity)
        .withColumns(parser.values)
        .withColumn(FAULT, parser.first_fault)
        .drop("malformed", *parser.texts)
        .withColumnsRenamed(dict(zip(parser.values, parser.texts, strict=True)))
    )


def classify_field_fault(
    text: Column, parsed: Column, field: Field, is_sheet_cell: bool
) -> Column:
    """Return the field's fault type, or null if valid. ``parsed`` is the typed value of ``text``.

    Non-numeric text in a sheet cell is treated as a missing value, not as a fault.
    """
    if not field.is_text:
        expects_value = is_number(text) if is_sheet_cell else text.isNotNull()
        return when(parsed.isNull() & expects_value, "bad_value")
    if field.max_length is None:
        return lit(None).cast("string")
    return when(length(text) > field.max_length, "too_long")


class _RecordParser:
    """Column expressions that parse an entity's records. Each depends on the preceding columns."""

    def __init__(self, entity: Entity):
        self.fields = split_fields(col("line_text"))
        self.is_malformed = size("_fields") != col("_width")

        positions = {
            field: get("_slots", i) for i, field in enumerate(entity.delivered_fields)
        }
        if entity.sheet:
            positions[entity.field(entity.sheet.value_column)] = col("_date_slot")

        self.texts, self.values = {}, {}
        faults = [
            when(~is_valid_utf8("line_text"), "bad_encoding"),
            when(col("malformed"), FIELD_COUNT_FAULT),
        ]
        for field, position in positions.items():
            text = col(field.name)
            typed_name = f"_typed_{field.name}"
            self.texts[field.name] = when(
                ~col("malformed"), field_text(get("_fields", position))
            )
            self.values[typed_name] = parse_as_type(text, field.data_type)
            fault_type = classify_field_fault(
                text, col(typed_name), field, field not in entity.delivered_fields
            )
            faults.append(concat(fault_type, lit(f" in {field.name}")))
        self.first_fault = coalesce(*faults)


@cache
def _get_parser(entity: Entity) -> _RecordParser:
    """Return the entity's parser, cached because building it takes hundreds of JVM calls."""
    return _RecordParser(entity)
