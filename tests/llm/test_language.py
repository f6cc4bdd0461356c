"""Tests for language identification. The training languages are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.character_model import (
    NO_FOLD,
    NGRAM_ORDER,
    CharacterModel,
    count_ngrams,
    assign_fold,
    train_character_models,
    extract_ngrams,
)
from tallyhouse.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_models,
)
from tallyhouse.session import create_metadata_df
from tests.comparing import collect_sorted
from tests.llm.made_up import SYLLABLES, documents, generate_text

FOREIGN_TEXT = (
    "the weather was worse than anybody would have thought possible that evening " * 3
)


def reference_ngram_counts(words: list[str]) -> Counter:
    padded = [" " * (NGRAM_ORDER - 1) + word + " " for word in words]
    return Counter(
        word[n : n + NGRAM_ORDER]
        for word in padded
        for n in range(len(word) - NGRAM_ORDER + 1)
    )


def train_character_model(words: list[str]) -> CharacterModel:
    counts = reference_ngram_counts(words)
    return CharacterModel.estimate(
        pa.table({"gram": [*counts], "count": [*counts.values()]})
    )


def test_counts_ngrams_within_word_boundaries(spark):
    rows = [
        ("a", "Ça va,\nça-VA 42 fois?"),
        ("a", None),
        ("a", "abracadabra"),
        ("b", "va"),
    ]
    texts_df = create_metadata_df(spark, rows, "corpus string, text string")
    ngram_rows = count_ngrams(texts_df).collect()
    counts = {
        row["gram"]: sum(row["counts"]) for row in ngram_rows if row["corpus"] == "a"
    }
    assert counts == reference_ngram_counts(
        ["ça", "va", "ça", "va", "fois", "abracadabra"]
    )


@pytest.mark.parametrize("shard_ngrams", [1, 200, 10**6])
def test_model_matches_reference_for_any_shard_size(spark, shard_ngrams):
    rows = [("large", f"{generate_text(30, seed)} 𐐨𐐩𐐪𐐫𐐬𐐭") for seed in range(10)] + [
        ("small", "va")
    ]
    texts_df = create_metadata_df(spark, rows, "corpus string, text string")
    models_by_corpus = train_character_models(texts_df, shard_ngrams, folds=3)
    assert {name: len(by_fold) for name, by_fold in models_by_corpus.items()} == {
        "large": 4,
        "small": 3,
    }

    fold_rows = texts_df.withColumn("fold", assign_fold("text", 3)).collect()
    test_ngrams, _, _ = extract_ngrams(
        pa.array(f"{generate_text(300, 99)} {FOREIGN_TEXT} va 𐐨𐐩𐐪𐐫𐐬𐐭".split())
    )
    for name, by_fold in models_by_corpus.items():
        for held_out_fold, model in by_fold.items():
            train_text = " ".join(
                r.text
                for r in fold_rows
                if r.corpus == name and r.fold != held_out_fold
            )
            assert list(model.bits(test_ngrams)) == list(
                train_character_model(train_text.split()).bits(test_ngrams)
            )

    model = models_by_corpus["large"][NO_FOLD]
    ngram_counts = reference_ngram_counts(rows[0][1].split())
    alphabet = [*map(ord, "𐐨𐐩𐐪𐐫𐐬𐐭"), *range(1, 2**12 - 5)]
    for context in {ngram[:-1] for ngram in list(ngram_counts)[:20]}:
        ngrams = np.array([[*map(ord, context), n] for n in alphabet], np.uint32)
        assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("context", ["    ", "  ka", "kaki", "zzka", "zzzz"])
def test_probabilities_sum_to_one_for_any_context(context):
    model = train_character_model(generate_text(500, 0).split())
    ngrams = np.array([[*map(ord, context), n] for n in range(1, 2**12 + 1)], np.uint32)
    assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_unseen_context_favours_continuation_count_over_frequency():
    model = train_character_model(["xq"] * 100 + ["ae", "be", "ce"])
    frequent_bits, many_contexts_bits = model.bits(
        np.array([[*map(ord, "   z" + c)] for c in "qe"], np.uint32)
    )
    assert many_contexts_bits < frequent_bits


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, generate_text(60, n, lang), lang) for n in range(100) for lang in SYLLABLES
    ]
    rows += [
        rows[0],
        (None, None, "north"),
        (1, "123", "digits"),
        (2, FOREIGN_TEXT, None),
    ]
    return train_language_models(documents(spark, rows, ", lang string"))


def test_identifies_language_of_unseen_texts(spark, models):
    cases = [(lang, length) for lang in SYLLABLES for length in (3, 10, 100, 50_000)]
    rows = [
        (n, generate_text(length, 1000 + n, lang))
        for n, (lang, length) in enumerate(cases)
    ]
    predictions = sorted(identify_languages(documents(spark, rows), models).collect())
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)


def test_rejects_unknown_languages_and_texts_without_letters(spark, models):
    valid_row = (None, generate_text(40, 5000).upper())
    docs_df = documents(
        spark,
        [
            valid_row,
            valid_row,
            (1, FOREIGN_TEXT),
            (2, "漢字" * 40),
            (3, None),
            (4, "1 + 2"),
        ],
    )
    predictions_df = identify_languages(docs_df, models)
    predictions = collect_sorted(
        predictions_df.select("doc_id", "rejected", "lang_pred", "score")
    )
    assert [rejected for _, rejected, *_ in predictions] == [False] * 2 + [True] * 4
    assert {lang for _, _, lang, _ in predictions[:4]} <= SYLLABLES.keys()
    assert predictions[4:] == [(3, True, "und", 0), (4, True, "und", 0)]

    filtered_df = drop_unidentified(docs_df, models)
    assert (
        filtered_df.columns,
        collect_sorted(filtered_df.select("doc_id", "text")),
    ) == (docs_df.columns, [valid_row] * 2)


@pytest.mark.parametrize("common_texts", [0, 30])
def test_single_document_language_does_not_disable_rejection(spark, common_texts):
    rare_language_text = "het weer was die avond veel slechter dan iemand had verwacht"
    rows = [
        (n, generate_text(60, n, lang), lang)
        for n in range(common_texts)
        for lang in SYLLABLES
    ]
    models = train_language_models(
        documents(spark, [*rows, (0, rare_language_text, "stray")], ", lang string")
    )
    test_texts = [FOREIGN_TEXT, "漢字" * 40, "qwfp zxcv jkjk " * 20, rare_language_text]
    assert models.judge(pa.array(test_texts)).field("rejected").to_pylist() == [
        True
    ] * 3 + [False]
    assert all(np.isfinite(models.usual_bits[lang]) for lang in models.models)


def test_baseline_is_median_out_of_fold_cross_entropy(spark):
    docs_df = documents(
        spark, [(n, generate_text(20, n), "north") for n in range(15)], ", lang string"
    )
    fold_rows = docs_df.select("text", assign_fold("text", 10)).collect()
    cross_entropies = []
    for text, held_out_fold in fold_rows:
        model = train_character_model(
            " ".join(
                train_text for train_text, fold in fold_rows if fold != held_out_fold
            ).split()
        )
        ngrams, occurrences, _ = extract_ngrams(pa.array(text.split()))
        cross_entropies.append(model.bits(ngrams)[occurrences].mean())
    assert train_language_models(docs_df).usual_bits == {
        "north": pytest.approx(np.median(cross_entropies))
    }


def test_breaks_ties_by_language_name(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")], ", lang string")
    predictions_df = identify_languages(docs_df, train_language_models(docs_df))
    assert (
        collect_sorted(predictions_df.select("lang_pred", "score")) == [("a", 0.5)] * 2
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = documents(spark, [], ", lang string")
    models = train_language_models(empty_df)
    assert identify_languages(empty_df, models).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "words"), (2, "")]), models
    )
    assert collect_sorted(predictions_df) == [
        (1, "und", 0, None, False),
        (2, "und", 0, None, True),
    ]
