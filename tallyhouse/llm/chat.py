"""Build training text from the event log of a chat service.

The log has the columns ``conv_id``, ``sequence``, ``turn``, ``message_id``, ``kind``, ``role`` and
``text``. Each event targets the message identified by ``turn`` and ``message_id``, per ``kind``:

``message``     creates the message with a role and text
``delta``       appends streamed text
``edit``        replaces the text
``regenerate``  discards the current response and starts a new one with the event's text
``delete``      removes the message, including any deltas still in flight

Each event affects only one message, so a conversation can be replayed in independent parts of a few
hundred turns, which spreads very long conversations across many tasks.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.workers import prepare_workers

OPENING, CLOSING = "### ", "</turn>"
# Matched characters are prefixed with a backslash so neither delimiter can appear in escaped text.
_ESCAPE_PATTERN = re.compile(r"[\\#/](?:(?<=\\)|(?<=##)|(?<=</)(?=turn>))")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(
    rf"{OPENING}((?:[^\\\n]|\\.)*):\n(.*?){CLOSING}\n", re.DOTALL
)
_LAST_PART = 2**63 - 1
_GROUPS_PER_BATCH = 256


@dataclass
class _Message:
    role: str | None = None
    chunks: list[str] = field(default_factory=list)
    deleted: bool = False


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into an unescaped (role, text) pair for each turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def format_conversations(
    events: DataFrame,
    trained_role: str = "assistant",
    train_on_closing: bool = False,
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation's final messages as ``formatted`` text, one row per ``part``.

    Each turn is rendered as ``### role:\\ntext</turn>\\n``, and ``part`` gives the order of the
    rows. ``loss_spans`` holds the (start, end) code point offsets of the ``trained_role`` texts,
    including the closing delimiter if ``train_on_closing`` is set.

    Null text and missing roles are treated as empty strings. Duplicate events are applied once.
    Events are ordered by ``sequence`` (nulls first), with ties broken by ``kind`` in the order
    listed in the module docstring and then by content. Unknown or null kinds are ignored.
    Messages are ordered by ``turn`` and ``message_id``, nulls last. Events with a null ``conv_id``
    form one conversation. Text is never truncated, and parts with no messages produce no row.
    """
    event_kinds = lit(["message", "delta", "edit", "regenerate", "delete"])
    part = coalesce(expr(f"turn div {turns_per_part:d}"), lit(_LAST_PART))
    event_log = events.select(
        "conv_id",
        part.alias("part"),
        "sequence",
        "turn",
        "message_id",
        "kind",
        "role",
        "text",
    )
    precedence = array_position(event_kinds, col("kind"))
    sort_cols = ["sequence", precedence, "turn", "message_id", "role", "text"]

    def render_part(part_events: Iterable[dict]) -> dict | None:
        return _render_messages(
            _replay_events(part_events), trained_role, train_on_closing
        )

    result_ddl = "formatted string, loss_spans array<struct<start long, end long>>"
    return _reduce_sorted_groups(
        event_log.where(precedence > 0),
        ["conv_id", "part"],
        sort_cols,
        render_part,
        result_ddl,
    )


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the training text to reconcile against the source.

    ``turns_sha256`` covers the role, newline, text and newline of each parsed turn, and
    ``loss_sha256`` covers the unescaped text under the loss mask. Hashing is sequential, so all
    parts of a conversation stream through a single task, with one part in memory at a time.
    """

    def compute_digests(parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in parts:
            counts["formatted_chars"] += len(part["formatted"])
            for role, text in parse_turns(part["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                text = unescape(part["formatted"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                counts["loss_chars"] += len(text)
        return counts | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    result_ddl = (
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    parts_df = formatted_df.select("conv_id", "part", "formatted", "loss_spans")
    return _reduce_sorted_groups(
        parts_df, ["conv_id"], ["part"], compute_digests, result_ddl
    )


def _replay_events(events: Iterable[dict]) -> list[_Message]:
    messages: dict[tuple, _Message] = {}
    for event, _ in groupby(events):
        message_key = tuple(
            (event[name] is None, event[name]) for name in ("turn", "message_id")
        )
        message = messages.setdefault(message_key, _Message())
        message.role = event["role"] or message.role
        if event["kind"] != "delta":
            message.chunks, message.deleted = [], event["kind"] == "delete"
        if event["text"]:
            message.chunks.append(event["text"])
    return [messages[key] for key in sorted(messages) if not messages[key].deleted]


def _render_messages(
    messages: list[_Message], trained_role: str, train_on_closing: bool
) -> dict | None:
    turns, loss_spans, offset = [], [], 0
    for message in messages:
        role = escape(message.role or "").replace("\n", "\\\n")
        header = f"{OPENING}{role}:\n"
        text = escape("".join(message.chunks))
        if message.role == trained_role:
            start = offset + len(header)
            loss_spans.append(
                (start, start + len(text) + len(CLOSING) * train_on_closing)
            )
        turns.append(f"{header}{text}{CLOSING}\n")
        offset += len(turns[-1])
    return {"formatted": "".join(turns), "loss_spans": loss_spans} if turns else None


def _reduce_sorted_groups(
    df: DataFrame,
    group_keys: list[str],
    sort_cols: list,
    reduce_fn: Callable[[Iterable[dict]], dict | None],
    result_ddl: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``reduce_fn``.

    Spark does the sorting, so a group does not need to fit in memory.
    """
    schema = StructType(
        [*df.select(*group_keys).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = []
        for key, group in groupby(
            rows, lambda row: {name: row[name] for name in group_keys}
        ):
            if result := reduce_fn(group):
                results.append(key | result)
            if len(results) == _GROUPS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results = []
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    prepare_workers(df.sparkSession)
    sorted_df = df.repartition(*group_keys).sortWithinPartitions(
        *group_keys, *sort_cols
    )
    return sorted_df.mapInArrow(reduce_partition, schema)
