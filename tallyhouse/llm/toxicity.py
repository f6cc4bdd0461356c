"""Toxicity scoring that is robust to obfuscated spellings.

Texts are restored by ``deobfuscation`` using a character model trained on the corpus itself. The
score is a noisy-OR over learned features, where a feature is the first or second occurrence of a
word stem in a text. Each feature has an independent probability of making the text toxic, so unlike
an average, the score is not diluted in long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    length,
    lit,
    log,
    when,
)

from tallyhouse.llm.batches import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from tallyhouse.llm.character_model import (
    NO_FOLD,
    CharacterModel,
    Model,
    train_character_models,
)
from tallyhouse.llm.deobfuscation import join_words, restore
from tallyhouse.llm.rows import materialize_for_join, sample_labels
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.session import materialize

# A stem is a word prefix of one of these lengths, or the whole word followed by a space.
_STEM_LENGTHS = (4, 5, 6, 7, 8, 10)
# Minimum log-likelihood ratio for a stem to count as overrepresented in toxic texts.
_MIN_EVIDENCE = 5.0
_EM_ITERATIONS = 30
# Regularization for each feature weight: a discount on its expected count of toxic texts, and a
# pseudo-count of clean texts.
_DOUBTED_TEXTS, _PRIOR_CLEAN_TEXTS = 0.5, 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with probabilities for each stem's first and second occurrence.

    ``base_rate`` is the score of a text that contains none of the stems.
    """

    spelling: Model
    weights: dict[str, tuple[float, float]]
    base_rate: float

    def scores(self, restored: Words) -> np.ndarray:
        text_ids, feature_ids, _ = _extract_features(
            restored, pa.array(self.weights, pa.string())
        )
        log_p_clean = np.log1p(-np.ravel(list(self.weights.values())))
        p_clean = np.exp(
            np.bincount(text_ids, log_p_clean[feature_ids], len(restored.bounds) - 1)
        )
        return 1 - (1 - self.base_rate) * p_clean


def train_spelling_model(
    documents: DataFrame, text_column: str = "text", shard_ngrams: int = 1_000_000
) -> Model:
    """Train a character model on all texts. No labels are required."""
    texts_df = documents.select(
        lit("all").alias("corpus"), documents[text_column].cast("string").alias("text")
    )
    if models := train_character_models(texts_df, shard_ngrams):
        return models["all"][NO_FOLD]
    empty_counts = pa.schema({"gram": pa.string(), "count": pa.int64()}).empty_table()
    return CharacterModel.estimate(empty_counts)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train the spelling model on all documents and the stem weights on up to ``max_examples``.

    ``labels`` holds the id and a 0/1 label; null and conflicting labels are ignored. Each id
    contributes one text, and identical examples are deduplicated. Without toxic examples, every
    score is close to 0.
    """
    spelling = train_spelling_model(documents, text_column)
    broadcast_spelling = documents.sparkSession.sparkContext.broadcast(spelling)

    @arrow_udf("string")
    def restore_text(texts: pa.Array) -> pa.Array:
        return join_words(restore(texts, broadcast_spelling.value))

    sample_df = materialize_for_join(
        sample_labels(labels, id_column, label_column, max_examples)
    )
    texts_df = documents.select(
        documents[id_column].alias("id"),
        documents[text_column].cast("string").alias("text"),
    )
    labelled_df = (
        texts_df.join(sample_df, "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )
    examples_df = materialize(
        labelled_df.select("label", restore_text("text").alias("text")).distinct()
    )
    stems = _select_predictive_stems(examples_df)
    weights, base_rate = _fit_noisy_or(
        _count_feature_patterns(examples_df, stems), 2 * len(stems)
    )
    stem_weights = zip(stems, weights.reshape(-1, 2).tolist(), strict=True)
    nonzero_weights = {stem: tuple(probs) for stem, probs in stem_weights if any(probs)}
    return ToxicityModel(spelling, nonzero_weights, base_rate)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_restored_text: bool = False,
) -> DataFrame:
    """Return each row's id, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= 0.5``).

    The score depends only on the row's full text, so duplicate rows get the same score. Null and
    empty texts get the model's base rate. ``with_restored_text`` adds a ``restored`` column with
    the deobfuscated text.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("score double, predicted int" + ", restored string" * with_restored_text)
    def score_batch(texts: pa.Array) -> pa.Array:
        words = restore(texts, broadcast_model.value.spelling)
        scores = broadcast_model.value.scores(words)
        extra_fields = {"restored": join_words(words)} if with_restored_text else {}
        return make_struct_array(
            score=scores, predicted=(scores >= 0.5).astype(np.int32), **extra_fields
        )

    prediction = score_batch(documents[text_column].cast("string"))
    scored_df = documents.select(
        documents[id_column].alias("id"), prediction.alias("verdict")
    )
    return scored_df.select(col("id").alias(id_column), "verdict.*")


def _extract_features(
    restored: Words, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return parallel arrays of text indices and feature ids, plus the stem vocabulary.

    ``vocabulary`` defaults to all stems in the texts. Stem ``n`` maps to features ``2n`` (first
    occurrence) and ``2n + 1`` (second occurrence).
    """
    word_lists = pc.ascii_split_whitespace(restored.distinct)
    words, entry_ids = (
        word_lists.flatten(),
        word_lists.value_parent_indices().to_numpy(),
    )
    lengths = pc.utf8_length(words).to_numpy()
    stems = [pc.binary_join_element_wise(words.filter(lengths > 0), "", " ")]
    stems += [
        pc.utf8_slice_codeunits(words.filter(lengths >= n), 0, n) for n in _STEM_LENGTHS
    ]
    entry_ids = np.concatenate([entry_ids[lengths >= n] for n in (1, *_STEM_LENGTHS)])
    stems = pa.concat_arrays(stems)
    vocabulary = stems.unique() if vocabulary is None else vocabulary
    stem_ids = pc.index_in(stems, vocabulary).fill_null(-1).to_numpy()
    entry_ids, stem_ids = entry_ids[stem_ids >= 0], stem_ids[stem_ids >= 0]

    stem_counts = np.bincount(entry_ids, minlength=len(restored.distinct))
    has_stems = stem_counts[restored.ids] > 0
    text_ids = restored.text_numbers()[has_stems]
    matched_entries = restored.ids[has_stems]
    matched_stems = stem_ids[np.argsort(entry_ids)][
        concat_ranges(
            lengths_to_offsets(stem_counts)[matched_entries],
            stem_counts[matched_entries],
        )
    ]
    packed_pairs = np.sort(
        np.repeat(text_ids, stem_counts[matched_entries]) << 32 | 2 * matched_stems
    )
    packed_pairs += np.diff(packed_pairs, prepend=-1) == 0
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, vocabulary


def _select_predictive_stems(examples_df: DataFrame) -> list[str]:
    """Return the stems that are significantly overrepresented in toxic texts, longest first."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_ids, feature_ids, vocabulary = _extract_features(
                Words.of(batch["text"])
            )
            stem_ids, is_toxic = (
                feature_ids // 2,
                batch["label"].to_numpy(zero_copy_only=False)[text_ids],
            )
            counts = [
                np.bincount(stem_ids[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([vocabulary, *counts], ["stem", "toxic", "clean"])

    # Longer texts contain more stems, so base the expected share on characters rather than texts.
    chars_by_label = dict(
        examples_df.groupBy("label").agg(F.sum(length("text"))).collect()
    )
    toxic_share = (chars_by_label.get(True, 0) + 1) / (sum(chars_by_label.values()) + 2)
    toxic, clean = col("toxic"), col("clean")

    def llr_term(observed: Column, expected_share: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (toxic + clean) / expected_share)
        ).otherwise(0)

    predictive_df = (
        examples_df.mapInArrow(count_stems, "stem string, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .withColumn(
            "evidence", llr_term(toxic, toxic_share) + llr_term(clean, 1 - toxic_share)
        )
        .filter(
            (toxic * (1 - toxic_share) > 2 * clean * toxic_share)
            & (col("evidence") >= _MIN_EVIDENCE)
        )
    )
    stems = predictive_df.select("stem").toArrow()["stem"].to_pylist()
    return sorted(stems, key=lambda stem: (-len(stem.strip()), stem))


def _count_feature_patterns(examples_df: DataFrame, stems: list[str]) -> pa.Table:
    """Count all ``texts`` and the ``toxic`` ones for each combination of features (``cues``)."""

    @arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        text_ids, feature_ids, _ = _extract_features(
            Words.of(texts), pa.array(stems, pa.string())
        )
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), feature_ids.astype(np.int32)
        )

    patterns = examples_df.select("label", featurize("text").alias("cues")).groupBy(
        "cues"
    )
    return patterns.agg(
        count("*").alias("texts"), count_if("label").alias("toxic")
    ).toArrow()


def _fit_noisy_or(patterns: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit the noisy-OR feature weights and base rate by expectation-maximisation.

    Each iteration distributes responsibility for a toxic text among its features. A feature that
    only co-occurs with insults is explained away by them, and its weight falls to 0. Among features
    that always occur together, only the first (the most specific) is fitted.
    """
    feature_lists = patterns["cues"].combine_chunks()
    feature_ids = feature_lists.flatten().to_numpy()
    pattern_ids = feature_lists.value_parent_indices().to_numpy()
    text_counts = patterns["texts"].to_numpy()
    toxic_counts = patterns["toxic"].to_numpy()
    smoothed_counts = (
        np.bincount(feature_ids, text_counts[pattern_ids], n_features)
        + _PRIOR_CLEAN_TEXTS
    )
    fingerprints = np.bincount(
        feature_ids,
        np.random.default_rng(0).random(len(text_counts))[pattern_ids],
        n_features,
    )
    weights, base_rate = np.zeros(n_features), 0.01
    weights[np.unique(fingerprints, return_index=True)[1]] = 0.5
    for step in range(_EM_ITERATIONS):
        p_clean = np.exp(
            np.bincount(pattern_ids, np.log1p(-weights)[feature_ids], len(text_counts))
        )
        posterior_scale = toxic_counts / (1 - (1 - base_rate) * p_clean)
        expected_counts = weights * np.bincount(
            feature_ids, posterior_scale[pattern_ids], n_features
        )
        # Ramp up the discount, or features with small initial responsibility would all drop to 0.
        weights = (
            np.maximum(expected_counts - _DOUBTED_TEXTS * step / _EM_ITERATIONS, 0)
            / smoothed_counts
        )
        base_rate = (base_rate * posterior_scale.sum() + 0.01) / (text_counts.sum() + 1)
    return weights, float(base_rate)
