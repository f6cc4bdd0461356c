"""Language identification using one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy (bits per character). Held-out
texts are used to calibrate the rejection threshold, measured above each language's median
cross-entropy, and the softmax temperature that converts cross-entropies into confidence scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    create_map,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from tallyhouse.llm.batches import Words, make_struct_array
from tallyhouse.llm.character_model import (
    NO_FOLD,
    Model,
    assign_fold,
    train_character_models,
    extract_ngrams,
)
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.session import materialize

UNDETERMINED = "und"
_NUM_FOLDS = 10
# Cross-entropy variance is dominated by sampling noise below this length and by topic above it.
_STABLE_TEXT_LENGTH = 200
# Lower bound in bits, since the tolerance estimated from a small calibration set is unreliable.
_MIN_TOLERANCE = 1.0
_TEMPERATURES = 2.0 ** np.arange(3, -4, -1)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, their baseline cross-entropies (``usual_bits``) and calibration."""

    models: dict[str, Model]
    usual_bits: dict[str, float]
    tolerance: float
    temperature: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        has_letters = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        if not self.models:
            zeros = np.zeros(len(texts))
            return _build_predictions(
                UNDETERMINED, zeros, zeros, ~has_letters, zeros > 0
            )
        entropies, lengths = _compute_cross_entropies(self.models, texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        baselines = np.array([self.usual_bits[lang] for lang in self.models])
        is_outlier = min_entropy - baselines[best_idx] > self.tolerance * _noise_scale(
            lengths
        )
        score = _compute_probabilities(entropies, lengths, self.temperature).max(axis=1)
        labels = np.array(list(self.models))[best_idx]
        return _build_predictions(
            labels, score, min_entropy, is_outlier | ~has_letters, has_letters
        )


def _build_predictions(labels, score, entropy, rejected, is_scored) -> pa.StructArray:
    return make_struct_array(
        lang_pred=pa.array(np.where(is_scored, labels, UNDETERMINED), pa.string()),
        score=pa.array(score * is_scored),
        cross_entropy=pa.array(entropy, mask=~is_scored),
        rejected=pa.array(rejected),
    )


def train_language_models(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    false_rejection_rate: float = 0.001,
    shard_ngrams: int = 200_000,
) -> LanguageModels:
    """Train on all rows with a language label and at least one letter, including duplicates.

    Calibration uses 10-fold cross-validation with folds assigned by text hash. The tolerance is set
    to reject at most ``false_rejection_rate`` of the correctly classified texts. The final models
    are trained on all texts. A language whose texts all fall in one fold uses the pooled baseline
    of the other languages, or its own in-sample baseline if that is higher or the only one
    available. ``shard_ngrams`` controls task size and does not affect the result.
    """
    texts = documents.select(
        documents[language_column].cast("string").alias("language"),
        documents[text_column].cast("string").alias("text"),
    ).filter(isnotnull("language") & col("text").rlike(r"\p{L}"))
    trained = train_character_models(
        texts.withColumnRenamed("language", "corpus"), shard_ngrams, _NUM_FOLDS
    )
    if not trained:
        return LanguageModels({}, {}, _MIN_TOLERANCE, 1.0)
    final_models, *fold_models = (
        {lang: models.get(fold, models[NO_FOLD]) for lang, models in trained.items()}
        for fold in (NO_FOLD, *range(_NUM_FOLDS))
    )
    calibration_df = texts.filter(col("language").isin(list(final_models)))
    in_sample_langs = [
        lang
        for lang, models in trained.items()
        if not models.keys() >= {*range(_NUM_FOLDS)}
    ]
    return LanguageModels(
        final_models,
        *_calibrate(fold_models, calibration_df, in_sample_langs, false_rejection_rate),
    )


def identify_languages(
    documents: DataFrame,
    models: LanguageModels,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

    Texts are not truncated. The score is the probability that ``lang_pred`` is correct among the
    trained languages, with ties broken by language name. A text is rejected if even the best model
    fits it poorly. Null texts and texts without letters are labelled ``und``, score 0 and are
    rejected. With no trained languages, every text is ``und`` and only those without letters are
    rejected.
    """
    prediction = _predict_language(
        documents.sparkSession, documents[text_column], models
    )
    predictions_df = documents.select(
        documents[id_column].alias("id"), prediction.alias("verdict")
    )
    return predictions_df.select(col("id").alias(id_column), "verdict.*")


def drop_unidentified(
    documents: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, without a shuffle."""
    prediction = _predict_language(
        documents.sparkSession, documents[text_column], models
    )
    return documents.filter(~prediction["rejected"])


def _predict_language(
    spark: SparkSession, text: Column, models: LanguageModels
) -> Column:
    prepare_workers(spark)
    broadcast_models = spark.sparkContext.broadcast(models)

    @arrow_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return broadcast_models.value.judge(texts)

    return predict_udf(text.cast("string"))


def _compute_cross_entropies(
    models: dict[str, Model], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character for each text and model, and each text's character count."""
    words = Words.of(texts)
    ngrams, ngram_ids, word_ids = extract_ngrams(words.distinct)

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return words.sum_by_text(np.bincount(word_ids, weights, len(words.distinct)))

    lengths = np.maximum(sum_per_text(None), 1)
    bits = np.column_stack(
        [sum_per_text(model.bits(ngrams)[ngram_ids]) for model in models.values()]
    )
    return bits / lengths[:, None], lengths


def _noise_scale(length):
    return (1 + _STABLE_TEXT_LENGTH / length) ** 0.5


def _compute_probabilities(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Apply a softmax, scaling by sqrt(length) because characters are strongly correlated."""
    deltas = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-deltas * np.sqrt(lengths)[:, None] / temperature)
    return odds / odds.sum(axis=1, keepdims=True)


def _calibrate(
    fold_models: list[dict[str, Model]],
    texts: DataFrame,
    in_sample_langs: list[str],
    false_rejection_rate: float,
) -> tuple[dict[str, float], float, float]:
    """Return per-language median cross-entropies, the tolerance and the best log-loss temperature.

    Models for ``in_sample_langs`` are scored on their own training data, so their cross-entropies
    are only a lower bound for those languages.
    """
    broadcast_models = texts.sparkSession.sparkContext.broadcast(fold_models)

    @arrow_udf("is_right boolean, bits double, length long, losses array<double>")
    def evaluate_udf(texts: pa.Array, languages: pa.Array, folds: pa.Array) -> pa.Array:
        labels = pa.array(list(broadcast_models.value[0]))
        folds = folds.to_numpy()
        entropies = np.empty((len(texts), len(labels)))
        lengths = np.empty(len(texts), np.int64)
        for fold in np.unique(folds):
            rows = np.flatnonzero(folds == fold)
            entropies[rows], lengths[rows] = _compute_cross_entropies(
                broadcast_models.value[fold], texts.take(rows)
            )
        label_idx = np.arange(len(texts)), pc.index_in(languages, labels).to_numpy()
        label_probs = np.column_stack(
            [
                _compute_probabilities(entropies, lengths, t)[label_idx]
                for t in _TEMPERATURES
            ]
        )
        return make_struct_array(
            is_right=pa.array(entropies[label_idx] == entropies.min(axis=1)),
            bits=pa.array(entropies[label_idx]),
            length=pa.array(lengths),
            losses=pa.array(list(-np.log2(label_probs + 1e-6))),
        )

    metrics = evaluate_udf("text", "language", assign_fold("text", _NUM_FOLDS)).alias(
        "trial"
    )
    metrics_df = materialize(
        texts.select("language", metrics).select("language", "trial.*")
    )
    median = percentile_approx("bits", 0.5)
    baselines = dict(metrics_df.groupBy("language").agg(median).collect())
    if len(in_sample_langs) == len(baselines):
        return baselines, _MIN_TOLERANCE, 1.0
    if in_sample_langs:
        metrics_df = metrics_df.filter(~col("language").isin(in_sample_langs))
        pooled_median = metrics_df.agg(median).first()[0]
        baselines |= {
            lang: max(baselines[lang], pooled_median) for lang in in_sample_langs
        }
    baseline_map = create_map(
        *(lit(part) for entry in baselines.items() for part in entry)
    )
    excess = (col("bits") - baseline_map[col("language")]) / _noise_scale(col("length"))
    tolerance, *losses = metrics_df.agg(
        percentile_approx(
            when(col("is_right"), excess), 1 - false_rejection_rate, 100_000
        ),
        *(avg(col("losses")[i]) for i in range(len(_TEMPERATURES))),
    ).first()
    temperature = _TEMPERATURES[np.round(losses, 4).argmin()]
    return baselines, max(tolerance or 0, _MIN_TOLERANCE), float(temperature)
