"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import re

import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.session import create_metadata_df
from tests.comparing import sort_rows, plan, collect_sorted
from tests.llm.made_up import documents, generate_text, with_clashing_columns

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {}. On the way back {} carries {} bags while {} "
    "carries none. How far does {} walk in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 2, "Bob", "Alice"
)
REWRITTEN_QUESTION = QUESTION_TEMPLATE.format(
    "Élodie", "1,200.5", "km", "Dan", "Élodie", "seven", "Dan", "Élodie"
)
ARITHMETIC_TEXT = " + ".join(map(str, range(20, 36)))
SHORT_QUESTION = "which river flows through both towns?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, ARITHMETIC_TEXT),
    (3, SHORT_QUESTION),
    (4, None),
    (5, ""),
    (6, "to the"),
]

CASES = {
    "verbatim": (
        f"{generate_text(30, 0)} {ORIGINAL_QUESTION} {generate_text(30, 1)}",
        [1],
    ),
    "other parameters": (REWRITTEN_QUESTION, [1]),
    "lower case without marks": (re.sub(r"[.?]", "", ORIGINAL_QUESTION.lower()), [1]),
    "capitals and line breaks": (ORIGINAL_QUESTION.upper().replace(" ", "\n"), [1]),
    "title case": (ORIGINAL_QUESTION.title(), [1]),
    "thirteen words": (" ".join(ORIGINAL_QUESTION.split()[5:18]), [1]),
    "twelve words": (" ".join(ORIGINAL_QUESTION.split()[5:17]), []),
    "inconsistent names": (
        QUESTION_TEMPLATE.format("Al", 3, "km", "Bo", "Cy", 2, "Di", "Ed"),
        [],
    ),
    "a number for a name": (
        QUESTION_TEMPLATE.format(1, "Al", "km", 2, 1, "Bo", 2, 1),
        [],
    ),
    "two items at the end of a long text": (
        f"{generate_text(40_000, 2)} {ARITHMETIC_TEXT} and {SHORT_QUESTION}",
        [2, 3],
    ),
    "any other row of numbers": (" + ".join(map(str, range(50, 80))), []),
    "clean": (f"{generate_text(200, 3)} to the", []),
    "empty": ("", []),
    "null": (None, []),
}
ROWS = [(n, text) for n, (text, _) in enumerate(CASES.values())]


@pytest.fixture(scope="module")
def items(spark):
    return with_clashing_columns(
        create_metadata_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def found(spark, items):
    result_df = find_contamination(
        documents(spark, [*ROWS, ROWS[0], (None, ORIGINAL_QUESTION)]), items
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan(result_df))
    return result_df.collect()


@pytest.mark.parametrize(("number", "case"), list(enumerate(CASES)))
def test_matches_expected_benchmark_items(found, number, case):
    row = next(row for row in found if row.doc_id == number)
    expected = CASES[case][1]
    assert [match.item_id for match in row.matches] == expected
    assert (row.contaminated, row.n_items) == (bool(expected), len(expected))


def test_counts_changed_slots_with_duplicate_rows_and_null_ids(found):
    changed_slots = [
        (r.doc_id, r.matches[0].changed_slots)
        for r in found
        if r.doc_id in (None, 0, 1)
    ]
    assert sort_rows(changed_slots) == [(None, 0), (0, 0), (0, 0), (1, 5)]


def test_drops_only_contaminated_rows_with_duplicate_ids(spark, items, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.rows.BROADCAST_ROWS", 0)
    docs_df = documents(
        spark,
        [
            (1, REWRITTEN_QUESTION),
            (1, "clean"),
            (None, ORIGINAL_QUESTION),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df.select("doc_id", "text")) == [
        (None, None),
        (1, "clean"),
    ]


def test_does_not_shuffle_text_when_benchmark_is_too_large_to_broadcast(
    spark, items, found, settings, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.rows.BROADCAST_ROWS", 0)
    # Shrink the prefilter so that nearly every window passes it.
    monkeypatch.setattr("tallyhouse.llm.decontamination._SIEVE_WORDS", 1)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            documents(spark, [*ROWS, ROWS[0], (None, ORIGINAL_QUESTION)]), items
        )
        shuffle_inputs = " ".join(re.findall(r"\) Exchange\s+Input.*", plan(result_df)))
        assert "filled#" in shuffle_inputs
        assert not re.search(r"\b(text|values|template)#", shuffle_inputs)
        assert sorted(map(str, result_df.collect())) == sorted(map(str, found))


def test_matches_short_items_with_changed_parameters_or_no_spaces(spark):
    items = [
        (1, "Alice runs 3 miles in 20 minutes. How fast does Alice run?"),
        (2, "小明有3个苹果，还剩几个？"),
        (3, "日本で一番高い山は何ですか"),
        (4, f"{generate_text(13, 0)} 1 2 3 4 5 6 7 8 9 10 11 12"),
    ]
    cases = [
        ("Bob runs 5 km in 30 minutes. How fast does Bob run?", [1]),
        ("Bob runs 5 km in 30 minutes. How nice for him.", []),
        ("Bob swims 5 km in 30 minutes. How fast does Bob run?", []),
        ("请问小明有7个苹果，还剩几个呢", [2]),
        ("小明有7个朋友", []),
        ("では日本で一番高い山は何ですか。", [3]),
        (f"{generate_text(13, 0)} 1 2 3 4 5 0 0 0 0 0 0 0", [4]),
    ]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    result_df = find_contamination(
        docs_df, create_metadata_df(spark, items, "item_id long, text string")
    )
    matched_ids = [
        [match.item_id for match in row.matches] for row in sorted(result_df.collect())
    ]
    assert matched_ids == [expected for _, expected in cases]


def test_handles_empty_inputs(spark, items):
    assert find_contamination(documents(spark, []), items).collect() == []
    result_df = find_contamination(documents(spark, ROWS[:1]), items.limit(0))
    assert collect_sorted(result_df) == [(0, False, 0, [])]
