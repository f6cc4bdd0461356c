"""Cleaning and normalization of string columns.

The rules are defined as SQL strings because persistent views require SQL. The ``Column`` functions
wrap the same SQL, so views and DataFrames always clean values identically.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` for use as a column, table or namespace identifier in SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_text_sql(col_name: str) -> str:
    return _blank_as_null(quote_identifier(col_name))


def clean_code_sql(col_name: str) -> str:
    return _blank_as_null(_change_case("upper", quote_identifier(col_name)))


def clean_text(col_name: str) -> Column:
    """Trim spaces (but not tabs or non-breaking spaces) and convert empty strings to null."""
    return F.expr(clean_text_sql(col_name))


def clean_code(col_name: str) -> Column:
    """Apply ``clean_text`` and convert to uppercase."""
    return F.expr(clean_code_sql(col_name))


def clean_lower(col_name: str) -> Column:
    """Apply ``clean_text`` and convert to lowercase."""
    return F.expr(_blank_as_null(_change_case("lower", quote_identifier(col_name))))


def is_any_of(col_name: str, *labels: str) -> Column:
    """Check whether the column equals one of ``labels``, ignoring case."""
    return F.expr(_change_case("lower", quote_identifier(col_name))).isin(
        [s.lower() for s in labels]
    )


def normalize_match_key(col_name: str) -> Column:
    """Build a match key by lowercasing the column and removing spaces, periods and commas."""
    lower_sql = _change_case("lower", quote_identifier(col_name))
    return F.expr(_blank_as_null(f"translate({lower_sql}, ' .,', '')"))


def _blank_as_null(expr: str) -> str:
    return f"nullif(trim({expr}), '')"


def _change_case(function: str, expr: str) -> str:
    # For non-ASCII text, upper() and lower() use the JVM locale unless a collation sets one, so a
    # Turkish locale would turn "i" into a dotted capital. ASCII text stays on the fast path.
    unicode_sql = f"CAST({function}(collate({expr}, 'UNICODE')) AS STRING)"
    return (
        f"if(octet_length({expr}) = length({expr}), {function}({expr}), {unicode_sql})"
    )
