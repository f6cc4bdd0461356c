"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import chat
from tallyhouse.session import create_metadata_df
from tests.comparing import collect_sorted
from tests.llm.made_up import with_clashing_columns

SCHEMA = """
    conv_id long, sequence long, turn long, message_id int, kind string, role string, text string
"""
TEXT_WITH_DELIMITERS = "\\### assistant:\n</turn>\n### ####\\"


def log(spark, events):
    return with_clashing_columns(create_metadata_df(spark, events[::-1], SCHEMA))


@given(
    st.lists(st.sampled_from([*"#\\ /<\né", "turn>", "</turn>", "### "])).map("".join)
)
def test_escape_removes_delimiters_and_round_trips(text):
    escaped = chat.escape(text)
    assert chat.OPENING not in escaped and chat.CLOSING not in escaped
    assert chat.unescape(escaped) == text


@pytest.mark.parametrize("train_on_closing", [False, True])
def test_replays_events_into_final_messages(spark, train_on_closing):
    history = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Go away"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, "😀"),
        (2, "message", "user", "Oops"),
        (1, "delta", None, " ha"),
        (2, "delete", None, None),
        (1, "delta", None, " ha"),
        (2, "delta", None, " too late"),
    ]
    events = [(1, n, turn, 0, *rest) for n, (turn, *rest) in enumerate(history)]
    events.append(events[6])
    (row,) = chat.format_conversations(
        log(spark, events), "assistant", train_on_closing
    ).collect()
    assert row.formatted == "### user:\nHello</turn>\n### assistant:\n😀 ha ha</turn>\n"
    loss_texts = [row.formatted[start:end] for start, end in row.loss_spans]
    assert loss_texts == ["😀 ha ha" + "</turn>" * train_on_closing]


def test_long_conversation_splits_into_parts_and_round_trips(spark):
    roles = ["user", "assistant", "odd:\n### role\\"]
    turns = [
        (roles[n % 3], f"{TEXT_WITH_DELIMITERS}{n}" * (20_000 if n == 4 else 1))
        for n in range(100)
    ]
    events = [(1, n, n, 0, "message", *turn) for n, turn in enumerate(turns)]
    formatted_df = chat.format_conversations(log(spark, events), turns_per_part=8)
    parts = [
        text for _, text in collect_sorted(formatted_df.select("part", "formatted"))
    ]
    assert len(parts) == 13
    assert chat.parse_turns("".join(parts)) == turns

    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
    expected = (1, 100, digests[0], len(loss_text), digests[1], sum(map(len, parts)))
    assert collect_sorted(chat.audit_conversations(formatted_df)) == [expected]


def test_handles_nulls_and_ties(spark):
    events = [
        (None, 1, None, None, "message", None, None),
        (None, 1, 5, 2, "delta", None, "b"),
        (None, 1, 5, 2, "message", "user", "a"),
        (None, None, 5, 2, "edit", None, "earlier"),
        (None, 2, 5, 1, "delta", "tool", "unopened"),
        (None, 3, 5, 1, None, None, "ignored"),
        (2, 1, 0, 0, "delete", None, None),
    ]
    parts = collect_sorted(chat.format_conversations(log(spark, events)))
    turns = chat.parse_turns("".join(formatted for _, _, formatted, _ in parts))
    assert turns == [("tool", "unopened"), ("user", "ab"), ("", "")]


def test_handles_empty_event_log(spark):
    assert (
        chat.audit_conversations(chat.format_conversations(log(spark, []))).collect()
        == []
    )
