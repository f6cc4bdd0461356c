"""Parsing of semicolon-delimited lines.

Lines are split with column expressions because validation needs details that Spark's CSV reader
does not expose: each record's field count, its raw text, and duplicate header names. This also
allows a single scan to read files with different column orders.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

SEPARATOR = ";"
QUOTE = '"'

# Matches a quoted or unquoted field and its trailing separator. Possessive quantifiers prevent
# a stack overflow in the regex engine on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;]*+);'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Such lines are not records."""
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Lines without quotes use a plain split as a fast path."""
    raw_fields = regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(_FIELD_PATTERN), 1
    )
    unquoted_fields = transform(raw_fields, _unquote_column)
    return when(line.contains(QUOTE), unquoted_fields).otherwise(split(line, SEPARATOR))


def field_text(field: Column) -> Column:
    """Return the value of a field from ``split_fields``, or null if it is empty."""
    return nullif(field, lit(""))


def parse_header_names(line: str) -> tuple[str | None, ...]:
    """Parse the column names in a header line, using the same rules as for record fields."""
    return tuple(
        _unquote(field) or None
        for field in re.findall(_FIELD_PATTERN, line + SEPARATOR)
    )


def _unquote_column(field: Column) -> Column:
    is_quoted = field.startswith(QUOTE) & field.endswith(QUOTE) & (field != QUOTE)
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit(QUOTE * 2), lit(QUOTE))).otherwise(
        field
    )


def _unquote(field: str) -> str:
    if len(field) > 1 and field[0] == field[-1] == QUOTE:
        return field[1:-1].replace(QUOTE * 2, QUOTE)
    return field
