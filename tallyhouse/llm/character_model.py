"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

Text is tokenized into lowercase words of Unicode letters and marks; any other character is a word
boundary. A model predicts each letter, and the end of the word, from the preceding letters in that
word. Spark counts n-grams over entire corpora, and a model is four arrays sorted by hash key.

N-grams are never pruned. Models are sharded by the last context character, which an n-gram shares
with all of its backoff n-grams except the unigram. Executors estimate the shards and workers
memory-map them from a file, so no process has to load a whole model.
"""

import sys
import unicodedata
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    create_map,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tallyhouse.llm.batches import Words, to_code_points
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.session import materialize

NGRAM_ORDER = 5
SPACE = ord(" ")
# The probability mass reserved for unseen characters is spread uniformly over this many.
_ALPHABET_SIZE = 2**12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 2**16
# Sentinel for the held-out fold of a model trained on all folds.
NO_FOLD = -1

# The n-grams of one order, as (sorted hash keys, code points, counts).
_NgramLevel = tuple[np.ndarray, np.ndarray, np.ndarray]


@cache
def _build_letter_table() -> np.ndarray:
    def normalize_char(char: str) -> int:
        return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE

    return np.fromiter(
        map(normalize_char, map(chr, range(sys.maxunicode + 1))), np.uint32
    )


def normalize_letters(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points, replacing everything except letters and marks with a space."""
    return _build_letter_table()[code_points]


def hash_rows(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points to a 64-bit key. Rows of different widths get different keys."""
    return _hash_columns(ngrams.T, len(ngrams))


def _hash_columns(columns: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
    keys = np.full(n_rows, _HASH_MULTIPLIER)
    for column in columns:
        keys += column
        keys *= _HASH_MULTIPLIER
        keys ^= keys >> np.uint64(29)
    return keys


def extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``words``, and the n-gram and word id of each occurrence."""
    code_points, offsets = to_code_points(words)
    padded = np.concatenate(
        [np.full(NGRAM_ORDER, SPACE, np.uint32), normalize_letters(code_points)]
    )
    is_target = (padded[NGRAM_ORDER:] != SPACE) | (
        padded[NGRAM_ORDER - 1 : -1] != SPACE
    )

    def iter_columns_reversed(positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield n-gram columns last to first. Building all at once would exhaust worker memory."""
        column = None
        for lag in range(NGRAM_ORDER):
            lagged = padded[NGRAM_ORDER - lag : len(padded) - lag][positions]
            if lag > 1:
                lagged[column == SPACE] = SPACE
            yield (column := lagged)

    encoded = pa.array(
        _hash_columns(iter_columns_reversed(is_target), is_target.sum())
    ).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    ngram_positions = np.empty(len(encoded.dictionary), np.int64)
    ngram_positions[ngram_ids] = np.flatnonzero(is_target)
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))[
        is_target
    ]
    return (
        np.stack([*iter_columns_reversed(ngram_positions)][::-1], axis=1),
        ngram_ids,
        word_ids,
    )


@dataclass(frozen=True)
class CharacterModel:
    """In-memory model of n-gram probabilities and context backoff weights, as -log2 values."""

    gram_keys: np.ndarray
    gram_bits: np.ndarray
    context_keys: np.ndarray
    backoff_bits: np.ndarray

    @classmethod
    def estimate(cls, counts: pa.Table) -> "CharacterModel":
        """Estimate a model from ``gram`` and ``count`` columns. Duplicate n-grams are summed."""
        levels = _build_levels(_to_ngram_array(counts), counts["count"].to_numpy())
        return cls.of_shard(levels, _compute_level_stats(levels))

    @classmethod
    def of_shard(cls, levels: list[_NgramLevel], stats: np.ndarray) -> "CharacterModel":
        """Estimate one shard from its own ``levels`` and the ``stats`` summed over all shards."""
        _, alphabet, unigram_counts = stats[stats[:, 0] == 1].T
        ngram_levels, context_levels = [], []
        for keys, ngrams, counts in [
            _merge_duplicate_ngrams(
                alphabet.astype(np.uint32)[:, None], unigram_counts
            ),
            *levels[1:],
        ]:
            lower_order_probs = 1 / _ALPHABET_SIZE
            n1 = (counts == 1).sum()
            n2 = (counts == 2).sum()
            if ngram_levels:
                prev_keys, prev_probs = ngram_levels[-1]
                lower_order_probs = prev_probs[
                    np.searchsorted(prev_keys, hash_rows(ngrams[:, 1:]))
                ]
                count_of_counts = dict(stats[stats[:, 0] == ngrams.shape[1], 1:])
                n1, n2 = count_of_counts[1], count_of_counts[2]
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.5, 0.95)
            context_keys, context_ids = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            backoff_weights = discount * np.bincount(context_ids) / totals
            ngram_levels.append(
                (
                    keys,
                    (counts - discount) / totals[context_ids]
                    + backoff_weights[context_ids] * lower_order_probs,
                )
            )
            context_levels.append((context_keys, backoff_weights))
        return cls(
            *_compute_sorted_bits(ngram_levels), *_compute_sorted_bits(context_levels)
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the -log2 probability of each n-gram's last character given its context."""
        total_bits = np.zeros(len(ngrams))
        unmatched = np.arange(len(ngrams))
        for start in range(NGRAM_ORDER):
            found, bits = _lookup_ngrams(
                self.gram_keys, self.gram_bits, ngrams[unmatched, start:]
            )
            total_bits[unmatched[found]] += bits
            unmatched = unmatched[~found]
            found, bits = _lookup_ngrams(
                self.context_keys, self.backoff_bits, ngrams[unmatched, start:-1]
            )
            total_bits[unmatched[found]] += bits
        total_bits[unmatched] += np.log2(_ALPHABET_SIZE)
        return total_bits


@dataclass(frozen=True)
class StoredModel:
    """A sharded model, memory-mapped from a file distributed through ``SparkFiles``.

    ``shards`` maps each shard id to its byte offset, n-gram count and context count. A shard stores
    its keys once, followed by their -log2 values for each possible held-out ``fold``.
    """

    file_name: str
    fold: int
    n_shards: int
    shards: dict[int, tuple[int, int, int]]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the -log2 probability of each n-gram's last character given its context."""
        total_bits = np.zeros(len(ngrams))
        shard_ids = ngrams[:, -2] % self.n_shards
        for shard_id in np.flatnonzero(np.bincount(shard_ids)):
            rows = np.flatnonzero(shard_ids == shard_id)
            total_bits[rows] = self._shard(shard_id).bits(ngrams.take(rows, axis=0))
        return total_bits

    def _shard(self, shard_id: int) -> CharacterModel:
        # An empty shard would contain only unigrams. Every shard has those, so fall back to any.
        offset, n_grams, n_contexts = self.shards.get(shard_id) or min(
            self.shards.values()
        )
        n_keys = n_grams + n_contexts
        path = SparkFiles.get(self.file_name)
        keys = np.asarray(np.memmap(path, np.uint64, "r", offset, n_keys))
        offset += _bits_offset(n_keys, self.fold)
        bits = np.asarray(np.memmap(path, np.float32, "r", offset, n_keys))
        return CharacterModel(
            keys[:n_grams], bits[:n_grams], keys[n_grams:], bits[n_grams:]
        )


Model = CharacterModel | StoredModel


def _bits_offset(n_keys: int, fold: int) -> int:
    return n_keys * (8 + 4 * (fold - NO_FOLD))


def _to_ngram_array(counts: pa.Table) -> np.ndarray:
    return (
        counts["gram"]
        .to_numpy()
        .astype(f"U{NGRAM_ORDER}")
        .view(np.uint32)
        .reshape(-1, NGRAM_ORDER)
    )


def _merge_duplicate_ngrams(
    ngrams: np.ndarray, weights: np.ndarray | None = None
) -> _NgramLevel:
    keys, first_indices, inverse = np.unique(
        hash_rows(ngrams), return_index=True, return_inverse=True
    )
    return keys, ngrams[first_indices], np.bincount(inverse, weights)


def _build_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[_NgramLevel]:
    """Build one level per order, from unigrams up. Lower orders use continuation counts."""
    levels = [_merge_duplicate_ngrams(ngrams, counts)]
    while len(levels) < NGRAM_ORDER:
        levels.insert(0, _merge_duplicate_ngrams(levels[0][1][:, 1:]))
    return levels


def _compute_level_stats(levels: list[_NgramLevel]) -> np.ndarray:
    """Compute the statistics that shards must share. The last column is additive across shards.

    Each row is either (1, letter, unigram count) or (order, 1 or 2, n-grams with that count).
    """
    (_, alphabet, unigram_counts), *higher_orders = levels
    rows = [
        (1, letter, count)
        for letter, count in zip(alphabet[:, 0], unigram_counts, strict=True)
    ]
    rows += [
        (ngrams.shape[1], n, (counts == n).sum())
        for _, ngrams, counts in higher_orders
        for n in (1, 2)
    ]
    return np.array(rows, np.int64)


def _compute_sorted_bits(
    levels: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, probs = map(np.concatenate, zip(*levels, strict=True))
    order = np.argsort(keys)
    return keys[order], -np.log2(probs[order]).astype(np.float32)


def _lookup_ngrams(
    keys: np.ndarray, values: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of ``ngrams`` found in the sorted ``keys``, and their values. NaN is a miss."""
    query_keys = hash_rows(ngrams)
    # Search in sorted order so that consecutive lookups hit the same memory pages.
    order = np.argsort(query_keys)
    positions = np.empty(len(query_keys), np.int64)
    positions[order] = np.searchsorted(keys, query_keys[order])
    found = positions < len(keys)
    found[found] = keys[positions[found]] == query_keys[found]
    found[found] = ~np.isnan(values[positions[found]])
    return found, values[positions[found]]


def count_ngrams(texts_df: DataFrame, folds: int = 1) -> DataFrame:
    """Count all n-grams in ``text`` for each non-null string ``corpus``.

    Returns (corpus, gram, counts), with one count per fold as assigned by ``assign_fold``.
    """
    prepare_workers(texts_df.sparkSession)
    names = [f"count_{fold}" for fold in range(folds)]
    schema = ", ".join(
        ["corpus string", "gram string", *(f"{name} long" for name in names)]
    )
    return (
        texts_df.select("corpus", "text", assign_fold("text", folds).alias("fold"))
        .mapInArrow(partial(_count_batch_ngrams, names), schema)
        .groupBy("corpus", "gram")
        .agg(array(*map(F.sum, names)).alias("counts"))
    )


def assign_fold(text_column: str, folds: int) -> Column:
    """Assign each text to a fold by hash, so that duplicates end up in the same fold."""
    return pmod(xxhash64(text_column), lit(folds))


def train_character_models(
    texts_df: DataFrame, ngrams_per_shard: int, folds: int = 1
) -> dict[str, dict[int, StoredModel]]:
    """Train models on ``text`` for each ``corpus`` with letters, keyed by corpus and held-out fold.

    The model trained on all texts is keyed by ``NO_FOLD``. A fold that contains the whole corpus
    has no model. ``ngrams_per_shard`` caps the average shard size and does not affect scores.
    """
    counts_df = materialize(count_ngrams(texts_df, folds))
    shards_per_corpus = dict(
        counts_df.groupBy("corpus").agg(ceil(F.count("*") / ngrams_per_shard)).collect()
    )
    if not shards_per_corpus:
        return {}
    n_shards = create_map(
        *(lit(part) for entry in shards_per_corpus.items() for part in entry)
    )
    shard_id = F.ascii(substring("gram", NGRAM_ORDER - 1, 1)) % n_shards[col("corpus")]
    shard_groups = counts_df.withColumn("shard", shard_id).groupBy("corpus", "shard")

    stats_df = (
        shard_groups.applyInArrow(
            _compute_shard_stats,
            "corpus string, fold long, width long, value long, count long",
        )
        .groupBy("corpus", "fold", "width", "value")
        .agg(F.sum("count").alias("count"))
    )
    broadcast_stats = texts_df.sparkSession.sparkContext.broadcast(stats_df.toArrow())
    schema = "corpus string, fold long, shard long, grams long, contexts long, at long, data binary"
    chunks_df = shard_groups.applyInArrow(
        lambda counts: _estimate_shard(counts, broadcast_stats.value), schema
    )
    return _store_models(materialize(chunks_df), shards_per_corpus, folds)


def _build_levels_by_fold(counts: pa.Table) -> Iterator[tuple[int, list[_NgramLevel]]]:
    ngrams = _to_ngram_array(counts)
    fold_counts = pc.list_flatten(counts["counts"]).to_numpy().reshape(len(ngrams), -1)
    total_counts = fold_counts.sum(axis=1)
    for fold, held_out_counts in [(NO_FOLD, 0), *enumerate(fold_counts.T)]:
        if (train_counts := total_counts - held_out_counts).any():
            yield fold, _build_levels(
                ngrams[train_counts > 0], train_counts[train_counts > 0]
            )


def _compute_shard_stats(counts: pa.Table) -> pa.Table:
    corpus = counts["corpus"][0].as_py()
    rows = [
        {"corpus": corpus, "fold": fold, "width": width, "value": value, "count": count}
        for fold, levels in _build_levels_by_fold(counts)
        for width, value, count in _compute_level_stats(levels).tolist()
    ]
    return pa.Table.from_pylist(rows)


def _estimate_shard(counts: pa.Table, stats: pa.Table) -> pa.Table:
    """Estimate one shard of a corpus's models and serialize it in chunks for ``StoredModel``."""
    corpus = counts["corpus"][0].as_py()
    shard = counts["shard"][0].as_py()
    rows = []
    for fold, levels in _build_levels_by_fold(counts):
        fold_stats = stats.filter(
            (pc.field("corpus") == corpus) & (pc.field("fold") == fold)
        )
        fold_stats = np.column_stack(
            [fold_stats[name].to_numpy() for name in ("width", "value", "count")]
        )
        model = CharacterModel.of_shard(levels, fold_stats)
        if fold == NO_FOLD:
            ngram_keys = model.gram_keys
            context_keys = model.context_keys
        bits = np.full(len(ngram_keys) + len(context_keys), np.nan, np.float32)
        bits[np.searchsorted(ngram_keys, model.gram_keys)] = model.gram_bits
        bits[len(ngram_keys) + np.searchsorted(context_keys, model.context_keys)] = (
            model.backoff_bits
        )
        start = _bits_offset(len(bits), fold)
        data = bits.tobytes()
        if fold == NO_FOLD:
            start = 0
            data = b"".join([ngram_keys, context_keys, data])
        metadata = {"corpus": corpus, "fold": fold, "shard": shard}
        metadata |= {"grams": len(ngram_keys), "contexts": len(context_keys)}
        for offset in range(0, len(data), _CHUNK_BYTES):
            rows.append(
                metadata
                | {"at": start + offset, "data": data[offset : offset + _CHUNK_BYTES]}
            )
    return pa.Table.from_pylist(rows)


def _store_models(
    chunks_df: DataFrame, n_shards: dict[str, int], folds: int
) -> dict[str, dict[int, StoredModel]]:
    """Stream the chunks into a file that Spark distributes to executors and deletes on shutdown."""
    file_name = f"character-models-{uuid.uuid4().hex}"
    models, offsets, end = defaultdict(dict), {}, 0
    with open(path := SparkFiles.get(file_name), "xb") as file:
        for (
            corpus,
            fold,
            shard,
            n_grams,
            n_contexts,
            chunk_offset,
            data,
        ) in chunks_df.toLocalIterator():
            if (corpus, shard) not in offsets:
                offsets[corpus, shard] = end
                end += _bits_offset(n_grams + n_contexts, folds)
                end += -end % 8
            model = models[corpus].setdefault(
                fold, StoredModel(file_name, fold, n_shards[corpus], {})
            )
            model.shards[shard] = offsets[corpus, shard], n_grams, n_contexts
            file.seek(offsets[corpus, shard] + chunk_offset)
            file.write(data)
    chunks_df.sparkSession.sparkContext.addFile(path)
    return dict(sorted(models.items()))


def _count_batch_ngrams(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for corpus in batch["corpus"].unique().drop_null():
            rows = batch.filter(pc.equal(batch["corpus"], corpus))
            words = Words.of(rows["text"])
            ngrams, ngram_ids, word_ids = extract_ngrams(words.distinct)
            ngram_strings = pa.array(
                np.ascontiguousarray(ngrams).view(f"U{NGRAM_ORDER}").ravel(),
                pa.string(),
            )
            columns = {"corpus": pa.repeat(corpus, len(ngrams)), "gram": ngram_strings}
            word_folds = np.repeat(rows["fold"].to_numpy(), np.diff(words.bounds))
            for fold, name in enumerate(names):
                word_counts = np.bincount(
                    words.ids[word_folds == fold], minlength=len(words.distinct)
                )
                columns[name] = np.bincount(ngram_ids, word_counts[word_ids]).astype(
                    np.int64
                )
            yield pa.record_batch(columns)
