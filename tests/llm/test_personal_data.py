"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import crf
from tallyhouse.llm.identifiers import find_identifier_spans
from tallyhouse.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from tallyhouse.llm.personal_data_examples import (
    EXAMPLE_SCHEMA,
    generate_synthetic_examples,
)
from tallyhouse.session import create_metadata_df
from tests.comparing import collect_sorted
from tests.llm.made_up import documents, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_digits = "".join(
        str(digit * (1 + position % 2)) for position, digit in enumerate(digits[::-1])
    )
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def test_linear_time_search_matches_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"@@..+- (a_é",
        "1",
        "25.",
        "0256.",
        "000007",
        "4111",
        "1111",
        "a.b",
        "+4",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=16))
        expected = {
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid(kind, match[0])
        }
        assert sorted(span[:3] for span in find_identifier_spans(text)) == sorted(
            expected
        ), text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == REFERENCE_PATTERNS.keys()
    assert not list(
        find_identifier_spans("9" * 300_000 + ".1.1.1 " + "a" * 300_000 + "@")
    )


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 1, 5])
    shapes = [3, (4 * len(crf.CONTEXT_OFFSETS), 3), (3, 3), 3]
    model = crf.Crf(*(rng.normal(size=shape) for shape in shapes))
    batch = crf.SequenceBatch(rng.integers(4, size=(lengths.sum(), 2)), lengths)
    emissions = model.emissions(batch)
    decoded = model.decode(batch)
    marginals, transition_counts = model.expectations(batch)

    for start, length in zip(batch.firsts, lengths, strict=True):
        paths = np.array(list(product(range(3), repeat=length)))
        positions = start + np.arange(length)
        transitions = paths[:, :-1], paths[:, 1:]
        path_weights = np.exp(
            emissions[positions, paths].sum(1) + model.transitions[transitions].sum(1)
        )
        assert list(decoded[positions]) == list(paths[path_weights.argmax()])
        assert marginals[positions, 1] == pytest.approx(
            path_weights @ (paths == 1) / path_weights.sum()
        )
        np.subtract.at(
            transition_counts, transitions, (path_weights / path_weights.sum())[:, None]
        )
    assert transition_counts == pytest.approx(0)


@pytest.mark.parametrize("head_start", [2, 5, 8])
def test_pruning_outside_tokens_preserves_best_path(head_start):
    rng = np.random.default_rng(head_start)
    lengths = np.array([6, 1, 3] * 100)
    shapes = [(4 * len(crf.CONTEXT_OFFSETS), 3), (3, 3), 3]
    model = crf.Crf(
        np.array([head_start, 0.0, 0.0]), *(rng.normal(size=s) for s in shapes)
    )
    batch = crf.SequenceBatch(rng.integers(4, size=(lengths.sum(), 2)), lengths)
    emissions = model.emissions(batch)
    decoded = model.decode(batch)
    for start, length in zip(batch.firsts, lengths, strict=True):
        paths = np.array(list(product(range(3), repeat=length)))
        positions = start + np.arange(length)
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        best_index = (emissions[positions, paths].sum(1) + transition_scores).argmax()
        assert list(decoded[positions]) == list(paths[best_index])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


def test_exact_match_accuracy_on_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(spark, 4000).collect()[3000:]
    predictions = tagger.spans([row.text for row in held_out])
    exact_matches = [
        [s[:3] for s in spans] == row.spans
        for spans, row in zip(predictions, held_out, strict=True)
    ]
    assert np.mean(exact_matches) > 0.96


REDACTION_CASES = [
    ("😀 mail jo.4@mail.example.com, or 10.0.0.255.", "😀 mail [EMAIL], or [IP]."),
    (
        "pay with 4111 1111 1111 1111 or ring +1 (555) 555-0100",
        "pay with [CARD] or ring [PHONE]",
    ),
    (
        "then Dr. Odile Varnek moved to 12 Fenwick Road",
        "then Dr. [NAME] moved to [ADDRESS]",
    ),
    ("ring (555) 555-0199 or jo [at] example [dot] org", "ring [PHONE] or [EMAIL]"),
    ("use password=3fa9c0de77b1a2c4e5 there", "use password=[SECRET] there"),
    ("quote SSN 000-12-3456", "quote SSN [NATIONAL_ID]"),
    (
        f"{generate_text(50_000, 0)} jo@example.org",
        f"{generate_text(50_000, 0)} [EMAIL]",
    ),
]
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "In 2019 the New York office sold 1,250 units for $3.50 on 2019-03-04.",
    "order 4111111111111112 at 999.1.1.1",
    "Der Der Der Der Der Der and*** So&&& Wh%%% | Then!!",
    "",
    None,
]


def test_redacts_pii_and_preserves_other_text(spark, tagger):
    cases = REDACTION_CASES + [(text, text) for text in NON_PII_TEXTS]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    redacted_df = redact_personal_data(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted(redacted_df.select("doc_id", "text")) == list(
        enumerate(expected for _, expected in cases)
    )


def test_spans_use_code_point_offsets_and_may_overlap(spark, tagger):
    rows = [(None, "😀 1.2.3.4@b.cd")] * 2 + [(1, None)]
    expected_spans = [("email", 2, 14, False), ("ip", 2, 9, False)]
    spans_df = find_personal_data(documents(spark, rows), tagger)
    assert collect_sorted(spans_df) == [
        (None, expected_spans),
        (None, expected_spans),
        (1, []),
    ]
    assert (
        redact_personal_data(documents(spark, rows[:1]), tagger).first().text
        == "😀 [EMAIL]"
    )


def test_detects_plain_word_entity_type_in_long_text(spark):
    rows = []
    for seed in range(300):
        prefix = f"{generate_text(4, seed)} treated for "
        span = {
            "kind": "illness",
            "start": len(prefix),
            "end": len(prefix) + len("gout"),
        }
        rows += [
            (f"{prefix}gout {generate_text(3, 300 + seed)}", [span]),
            (generate_text(9, seed), []),
        ]
    prefix = f"{generate_text(2000, 999)} treated for "
    custom_tagger = train_tagger(create_metadata_df(spark, rows, EXAMPLE_SCHEMA))
    predictions = custom_tagger.spans(
        [f"{prefix}gout {generate_text(9, 998)}", "", " "]
    )
    assert predictions == [
        [("illness", len(prefix), len(prefix) + len("gout"), True)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("lead", "name"),
    [
        ("my name is ", "Łukasz Żak"),
        ("signed by ", "Иван Петров"),
        ("so. Dr.\n", "Varnek"),
    ],
)
def test_detects_names_in_any_script_and_after_any_whitespace(tagger, lead, name):
    prefix = f"{generate_text(200, 0)} {lead}"
    predictions = tagger.spans(
        [f"{prefix}{name} {generate_text(200, 1)}", generate_text(100, 0)]
    )
    assert predictions == [[("name", len(prefix), len(prefix) + len(name), True)], []]


def test_handles_empty_inputs_and_unlabelled_examples(spark, tagger):
    assert find_personal_data(documents(spark, []), tagger).collect() == []
    unlabelled_examples = [
        (None, None),
        ("", []),
        ("a 1", None),
        ("b 2", [{"kind": None, "start": 0, "end": 1}]),
    ]
    for examples in ([], unlabelled_examples):
        untrained_tagger = train_tagger(
            create_metadata_df(spark, examples, EXAMPLE_SCHEMA)
        )
        assert untrained_tagger.spans(["call 555-555-0100"]) == [[]]
