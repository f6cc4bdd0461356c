"""Tests for column expressions, using synthetic edge-case strings."""

import csv
import io
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import hypothesis
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, transform
from pyspark.sql.types import BooleanType, DataType

from tallyhouse.functions.calendar import month_label, timestamp_literal
from tallyhouse.functions.delimited import field_text, parse_header_names, split_fields
from tallyhouse.functions.money import convert_currency, convert_currency_total
from tallyhouse.functions.parsing import parse_as_type
from tallyhouse.functions.text import (
    clean_code,
    clean_lower,
    clean_text,
    quote_identifier,
    normalize_match_key,
    quote_string_literal,
)

few_examples = hypothesis.settings(max_examples=15, deadline=None, database=None)


def evaluate(spark, expression, values, schema="x string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_cleaning_trims_only_leading_and_trailing_spaces(spark):
    values = [" a  b ", "   ", "", None, "\ta\t", "\u00a0a", " maß "]
    assert evaluate(spark, clean_text("x"), values) == [
        "a  b",
        None,
        None,
        None,
        "\ta\t",
        "\u00a0a",
        "maß",
    ]
    assert evaluate(spark, clean_code("x"), values) == [
        "A  B",
        None,
        None,
        None,
        "\tA\t",
        "\u00a0A",
        "MASS",
    ]


@few_examples
@given(st.lists(st.text(" aiIİıßΣσé\t.,"), min_size=1))
def test_cleaning_follows_unicode_rules(spark, values):
    cleaned = array(clean_code("x"), clean_lower("x"), normalize_match_key("x"))
    assert evaluate(spark, cleaned, values) == [
        [
            value.strip(" ").upper() or None,
            value.strip(" ").lower() or None,
            value.lower().translate(str.maketrans("", "", " .,")) or None,
        ]
        for value in values
    ]


def test_sql_quoting_escapes_special_characters(spark):
    text = "it's a `b` \\ c"
    result = spark.sql(
        f"SELECT {quote_string_literal(text)} AS {quote_identifier(text)}"
    )
    assert result.first().asDict() == {text: text}


@few_examples
@given(st.lists(st.lists(st.text('a; ",\\é😀'), min_size=1), min_size=1), st.booleans())
def test_fields_round_trip_through_csv(spark, records, quote_all):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()

    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate(spark, transform(split_fields(col("x")), field_text), lines)
        == expected
    )
    assert [list(parse_header_names(line)) for line in lines] == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "bigint",
            {"-7": -7, "007": 7, "9223372036854775807": 2**63 - 1},
            ["9223372036854775808", " 7", "+7", "7.0", "1e3", "7\n", "٣", "-", "7L"],
        ),
        ("int", {"-2147483648": -(2**31)}, ["2147483648"]),
        ("double", {"1.5": 1.5, "-2": -2.0}, ["1d", "NaN", "inf", "1,5", "n/a"]),
        (
            "decimal(18,2)",
            {
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                f"0.004{'9' * 60}": Decimal(0),
            },
            ["9999999999999999.995", "9" * 60, ".5", "1e2", "1.2.3"],
        ),
        (
            "date",
            {
                "29/02/2024": date(2024, 2, 29),
                "01/02/2024": date(2024, 2, 1),
                "0001-01-01": date.min,
            },
            [
                "29/02/2023",
                "1/2/2024",
                "2024-1",
                "2024-01-01 00:00:00",
                "2024/01/01",
                "0000-01-01",
            ],
        ),
        (
            "timestamp_ntz",
            {"10/03/2024 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
            ],
        ),
    ],
)
def test_parsing_is_strict_and_never_raises(
    spark, settings, ansi, data_type, accepted, refused
):
    with settings({"spark.sql.ansi.enabled": ansi}):
        parsed_col = parse_as_type(col("x"), DataType.fromDDL(data_type))
        parsed = evaluate(spark, parsed_col, [*accepted, *refused])
    assert parsed == [*accepted.values(), *(None for _ in refused)]


def test_parsing_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        parse_as_type(col("x"), BooleanType())


def test_conversion_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = [("0.05", "0.1"), ("-0.05", "0.1"), ("0.01", "0.49999999"), ("5e15", "2")]
    values = [(Decimal(amount), Decimal(rate)) for amount, rate in cases]
    converted = evaluate(
        spark, convert_currency(col("a"), col("r")), values, "a dec(18,2), r dec(18,8)"
    )
    assert converted == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), None]


@few_examples
@given(
    st.lists(
        st.tuples(st.decimals(-1e20, 1e20, places=2), st.decimals(0, 1e5, places=8))
    )
)
def test_total_conversion_rounds_only_once(spark, values):
    values = [*values, (Decimal("0.01"), Decimal("0.49999999"))]
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    expected = [
        context.quantize(context.multiply(a, r), Decimal("0.01")) for a, r in values
    ]
    converted = convert_currency_total(col("a"), col("r"))
    assert evaluate(spark, converted, values, "a dec(28,2), r dec(18,8)") == expected


def test_calendar_helpers_ignore_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    assert evaluate(spark, timestamp_literal(dst_gap_time), [""]) == [dst_gap_time]
    dates = [date(2025, 3, 31), None]
    assert evaluate(spark, month_label("x"), dates, "x date") == ["2025-03", "none"]
