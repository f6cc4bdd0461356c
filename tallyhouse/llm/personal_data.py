"""Detect and redact personal data (PII) using pattern rules and a word-shape sequence tagger.

The tagger is a conditional random field (CRF) trained on a small labelled table. It covers PII that
the rules cannot validate, such as names, addresses, local phone numbers and credentials.
It scores every token and decodes the best tag sequence for the whole text.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, isnotnull, xxhash64

from tallyhouse.llm import crf
from tallyhouse.llm.batches import (
    Words,
    lengths_to_offsets,
    to_code_points,
    concat_ranges,
)
from tallyhouse.llm.identifiers import (
    IDENTIFIER_KINDS,
    Span,
    find_identifier_spans,
    is_card,
)
from tallyhouse.llm.workers import prepare_workers

_TOKEN_PATTERN = re.compile(
    r"(?:Mrs?|Ms|Dr)\.|[(\[](?:at|dot)[)\]]|\w++(?:[-.@/]\w++)*+|\S"
)
_TOKEN_OR_SPACE_PATTERN = re.compile(f" |{_TOKEN_PATTERN.pattern}")
_TOKENS_PER_BATCH = 20_000
# Words that occur less often than this in the training data are represented only by their shape.
_MIN_WORD_COUNT = 4
_LENGTH_BUCKETS = (1, 2, 3, 4, 7, 12, 17, 24)
# Long tokens are truncated because only their prefix is likely to recur, as in API keys.
_LONG_TOKEN, _PREFIX = 16, 4


@dataclass(frozen=True)
class Tagger:
    """A BIO tagger: tag 0 is outside, 2k + 1 begins a ``kinds[k]`` span and 2k + 2 continues it."""

    kinds: list[str]
    attribute_numbers: dict[str, int]
    model: crf.Crf

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        spans_by_text = [[] for _ in texts]
        words = Words.of(pa.array(texts, pa.string()))
        tokens, token_counts = _tokenize_words(words.distinct)
        if not len(tokens):
            return spans_by_text
        rows, row_ids = _build_attribute_rows(tokens, self.attribute_numbers)
        model = self.model.combined(rows)
        offsets = lengths_to_offsets(token_counts)
        lengths = words.sum_by_text(token_counts)
        for batch in _split_into_batches(lengths):
            word_ids = words.ids[words.bounds[batch[0]] : words.bounds[batch[-1] + 1]]
            attributes = (
                row_ids[concat_ranges(offsets[word_ids], token_counts[word_ids]), None]
                + 1
            )
            sequences = crf.SequenceBatch(attributes, lengths[batch])
            decoded = np.split(model.decode(sequences), sequences.firsts[1:])
            for text_index, tags in zip(batch, decoded, strict=True):
                if tags.any():
                    spans_by_text[text_index] = self._tagged_spans(
                        texts[text_index], tags
                    )
        return spans_by_text

    def _tagged_spans(self, text: str, tags: np.ndarray) -> list[Span]:
        spans = []
        for token, tag in zip(
            _TOKEN_PATTERN.finditer(text), tags.tolist(), strict=True
        ):
            if tag:
                kind_index, is_continuation = divmod(tag - 1, 2)
                start = spans.pop().start if is_continuation else token.start()
                spans.append(
                    Span(self.kinds[kind_index], start, token.end(), learned=True)
                )
        return spans


def train_tagger(examples: DataFrame, max_examples: int = 10_000) -> Tagger:
    """Train a tagger on up to ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end).

    Texts should be sentences or short paragraphs. A null ``spans`` array is treated as empty, spans
    with a null field are ignored, and only the first of overlapping spans is used. With no
    examples, the resulting tagger predicts no spans.
    """
    valid_spans = F.filter(
        "spans", lambda s: isnotnull(s["kind"]) & (s["start"] < s["end"])
    )
    rows = examples.filter(isnotnull("text")).select("text", valid_spans.alias("spans"))
    rows = rows.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    labelled = [
        (list(_TOKEN_PATTERN.finditer(text)), spans or []) for text, spans in rows
    ]
    labelled = [(tokens, spans) for tokens, spans in labelled if tokens]

    kinds = sorted({span["kind"] for _, spans in labelled for span in spans})
    counts = Counter(
        a
        for tokens, _ in labelled
        for token in tokens
        for a in _extract_attributes(token[0])
    )
    frequent = sorted(
        attribute for attribute, count in counts.items() if count >= _MIN_WORD_COUNT
    )
    attribute_ids = {attribute: index for index, attribute in enumerate(frequent, 1)}
    from_tag, to_tag = np.indices((2 * len(kinds) + 1,) * 2)
    allowed = (
        (to_tag == 0)
        | (to_tag % 2 == 1)
        | (from_tag == to_tag)
        | (from_tag == to_tag - 1)
    )
    sequences = [
        (_encode_attributes(t, attribute_ids), _spans_to_tags(t, spans, kinds))
        for t, spans in labelled
    ]
    return Tagger(
        kinds, attribute_ids, crf.fit(sequences, len(attribute_ids) + 1, allowed)
    )


def find_personal_data(
    documents: DataFrame,
    tagger: Tagger,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``spans`` (kind, start, end, learned), sorted by start, then kind.

    Offsets are in code points, and the end is exclusive. The result includes all rule-based spans
    and any predicted spans that they do not fully cover. Texts are never truncated. Null and empty
    texts have no spans, and duplicate rows get identical results.
    """
    spans = _spans(documents.sparkSession, documents[text_column], tagger)
    return documents.select(documents[id_column], spans.alias("spans"))


def redact_personal_data(
    documents: DataFrame, tagger: Tagger, text_column: str = "text"
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. All rows are returned, and null
    texts stay null.
    """
    prepare_workers(documents.sparkSession)
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    @arrow_udf("string")
    def redact_udf(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array(
            map(_redact, texts, _detect_spans(texts, broadcast_tagger.value)),
            pa.string(),
        )

    return documents.withColumn(
        text_column, redact_udf(documents[text_column].cast("string"))
    )


def _spans(spark: SparkSession, text: Column, tagger: Tagger) -> Column:
    prepare_workers(spark)
    broadcast_tagger = spark.sparkContext.broadcast(tagger)
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "learned": pa.bool_(),
    }

    @arrow_udf("array<struct<kind string, start int, end int, learned boolean>>")
    def detect_spans_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(batch.to_pylist(), broadcast_tagger.value),
            pa.list_(pa.struct(fields)),
        )

    return detect_spans_udf(text.cast("string"))


def _detect_spans(texts: list[str | None], tagger: Tagger) -> list[list[Span]]:
    texts = [text or "" for text in texts]
    kind_order = [*IDENTIFIER_KINDS, *tagger.kinds]
    spans_by_text = []
    for text, predicted in zip(texts, tagger.spans(texts), strict=True):
        spans = list(find_identifier_spans(text))
        if spans and predicted:
            rule_mask = np.zeros(len(text), bool)
            for span in spans:
                rule_mask[span.start : span.end] = True
            predicted = [
                span for span in predicted if not rule_mask[span.start : span.end].all()
            ]
        spans_by_text.append(
            sorted(spans + predicted, key=lambda s: (s.start, kind_order.index(s.kind)))
        )
    return spans_by_text


def _redact(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:] if spans else text


def _tokenize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the number of tokens in each word."""
    joined = " ".join([*words.to_numpy(zero_copy_only=False), ""])
    matches = pa.array(_TOKEN_OR_SPACE_PATTERN.findall(joined), pa.string())
    is_separator = pc.equal(matches, " ").to_numpy(zero_copy_only=False)
    return (
        matches.filter(~is_separator),
        np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
    )


def _split_into_batches(lengths: np.ndarray) -> list[np.ndarray]:
    """Group the indices of texts that have tokens into batches.

    Texts are never split, so a long one can push its batch over ``_TOKENS_PER_BATCH``.
    """
    text_indices = np.flatnonzero(lengths)
    batch_ids = lengths_to_offsets(lengths)[text_indices] // _TOKENS_PER_BATCH
    return np.split(text_indices, np.flatnonzero(np.diff(batch_ids)) + 1)


def _extract_attributes(token: str) -> tuple[str, ...]:
    """Return a token's CRF attributes.

    These are the word, its shape (``Xx-00``), the shape with repeats collapsed, and its character
    classes combined with a length bucket.
    """
    # The rule-based detector misses card numbers that are adjacent to another number.
    if len(token) > 13 and token.replace("-", "").isdigit() and is_card(token):
        return "word <card>", "shape <card>", "brief <card>", "mix <card>"
    word = token.lower() if len(token) < _LONG_TOKEN else token[:_PREFIX]
    return f"word {word}", *_shape_attributes("".join(map(_char_shape, token)))


def _char_shape(c: str) -> str:
    return "0" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c


@lru_cache(maxsize=2**15)
def _shape_attributes(shape: str) -> tuple[str, ...]:
    short_shape = re.sub(r"(.)\1+", r"\1", shape)
    char_classes = "".join(sorted(set(short_shape)))
    length_bucket = sum(len(shape) > threshold for threshold in _LENGTH_BUCKETS)
    return (
        f"shape {shape[:14]}",
        f"brief {short_shape[:8]}",
        f"mix {char_classes} {length_bucket}",
    )


def _encode_attributes(
    tokens: list[re.Match], attribute_ids: dict[str, int]
) -> np.ndarray:
    flat_ids = [
        attribute_ids.get(attribute, 0)
        for token in tokens
        for attribute in _extract_attributes(token[0])
    ]
    return np.array(flat_ids, np.int32).reshape(len(tokens), -1)


def _build_attribute_rows(
    tokens: pa.Array, attribute_ids: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of attribute ids and each token's row index in it.

    Tokens with the same shape share a row, unless they are in the vocabulary or could be card
    numbers.
    """

    def decode_code_points(code_points: np.ndarray) -> str:
        return code_points.tobytes().decode("utf-32-le")

    def split_tokens(joined: str) -> pa.Array:
        return pc.split_pattern(pa.array([joined]), " ").flatten()[:-1]

    code_points, offsets = to_code_points(tokens)
    shape_lookup = np.zeros(code_points.max() + 1, np.uint32)
    lengths = np.diff(offsets) - 1
    shape_lookup[code_points] = 1
    shape_lookup[shape_lookup > 0] = [
        ord(_char_shape(chr(code_point))) for code_point in np.flatnonzero(shape_lookup)
    ]
    shapes = split_tokens(decode_code_points(shape_lookup[code_points]))
    lowercased = split_tokens(decode_code_points(code_points).lower())
    words = pc.if_else(
        lengths < _LONG_TOKEN, lowercased, pc.utf8_slice_codeunits(tokens, 0, _PREFIX)
    )
    vocabulary = [
        name.removeprefix("word ") for name in attribute_ids if name.startswith("word ")
    ]
    needs_own_row = pc.or_(
        pc.is_in(words, pa.array(vocabulary, pa.string())),
        pc.and_(pa.array(lengths > 13), pc.starts_with(shapes, "0")),
    )
    keys = pc.binary_join_element_wise(
        shapes, pc.if_else(needs_own_row, tokens, ""), " "
    )
    row_ids = keys.dictionary_encode().indices.to_numpy()
    representative_indices = np.empty(row_ids.max() + 1, np.int64)
    representative_indices[row_ids] = np.arange(len(tokens))
    attribute_rows = map(
        _extract_attributes, tokens.take(representative_indices).to_pylist()
    )
    return (
        np.array(
            [[attribute_ids.get(name, 0) for name in row] for row in attribute_rows]
        ),
        row_ids,
    )


def _spans_to_tags(tokens: list[re.Match], spans: list, kinds: list[str]) -> np.ndarray:
    tags = np.zeros(len(tokens), np.int64)
    starts, ends = np.array([token.span() for token in tokens]).T
    for span in spans:
        token_indices = np.flatnonzero((starts < span["end"]) & (ends > span["start"]))
        if len(token_indices) and not tags[token_indices].any():
            tags[token_indices] = 2 * kinds.index(span["kind"]) + 2
            tags[token_indices[0]] -= 1
    return tags
