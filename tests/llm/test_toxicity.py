"""Toxicity scoring tests. The insults and their obfuscated spellings are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.character_model import extract_ngrams
from tallyhouse.llm.deobfuscation import join_words, restore, viterbi
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.session import create_metadata_df
from tests.comparing import collect_sorted
from tests.llm.made_up import documents, generate_text, with_clashing_columns
from tests.llm.test_language import train_character_model

INSULTS = ["idiot", "loser", "stupid", "fool"]
SPELLING_MODEL = train_character_model(
    [*generate_text(2000, 0).split(), *(INSULTS + "you a good well known".split()) * 20]
)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("you 1d10t!", "you idiot"),
        ("L0$ER, 5tup!d", "loser stupid"),
        ("st*pid f00l", "stupid fool"),
        ("a l o s e r.", "a loser"),
        ("y o u f o o l", "you fool"),
        ("i.d.i.o.t s-t-u-p-1-d", "idiot stupid"),
        ("looooooserrrr fooooool iidiiot", "loser fool idiot"),
        ("Good, well-known 2024!", "good well known"),
        ("", ""),
        (None, ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(written, meant):
    restored = join_words(
        restore(pa.array(["a", written, "a"], pa.string()), SPELLING_MODEL)
    )
    assert restored.to_pylist() == ["a", meant, "a"]


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(0)
    length = 6
    count = 12
    candidates = rng.choice([0, *map(ord, "kaituol ")], (count * length, 3)).astype(
        np.uint32
    )
    candidates[length - 1 :: length] = ord(" ")
    candidate_costs = (candidates % 5).astype(float)
    decoded = viterbi(
        candidates, candidate_costs, np.arange(count) * length, SPELLING_MODEL
    )

    def path_cost(path) -> float:
        ngrams, occurrences, _ = extract_ngrams(
            pa.array(["".join(map(chr, filter(None, path)))])
        )
        return SPELLING_MODEL.bits(ngrams)[occurrences].sum() + sum(
            code_point % 5 for code_point in path
        )

    for lattice, path in zip(
        np.split(candidates, count), np.split(decoded, count), strict=True
    ):
        assert path_cost(path) == pytest.approx(min(map(path_cost, product(*lattice))))


def text(seed: int, insults: str = "") -> str:
    return f"{generate_text(20, seed)} {insults} {generate_text(20, -seed)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(n, text(n, rng.choice(INSULTS) * (n % 4 == 0))) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (4, 1),
    ]
    labels_df = with_clashing_columns(
        create_metadata_df(spark, labels, "doc_id long, toxic int")
    )
    return train_toxicity_model(
        documents(spark, [*rows, rows[0], (3, None), (None, "")]), labels_df
    )


def test_detects_plain_and_obfuscated_insults_in_unseen_text_of_any_length(
    spark, model
):
    toxic = [
        text(n, insult) for n, insult in enumerate(["fool", "1d10t", "l o s e r"], 1000)
    ]
    toxic += [f"{generate_text(50_000, 1)} stuuuupid"] * 2
    clean = [
        text(2000),
        generate_text(50_000, 1),
        "",
        None,
        "$" * 5000,
        "a " * 5000,
        "x1" * 5000,
    ]
    scored_df = score_toxicity(documents(spark, enumerate(toxic + clean)), model)
    assert [row[2] for row in collect_sorted(scored_df)] == [1] * len(toxic) + [
        0
    ] * len(clean)
    assert all(0 < score <= 1 for _, score, _ in scored_df.collect())


def test_learns_every_insult_in_large_vocabulary(spark):
    prefixes = list(product("bdfgj", "aeiou", "pvwxz", "aeiou"))
    insults = ["".join(letters) + "belgard" for letters in prefixes]
    rows = [
        (n, f"{generate_text(3, n)} {insult}") for n, insult in enumerate(insults * 6)
    ]
    toxic_count = len(rows)
    rows += [(n, generate_text(20, n)) for n in range(toxic_count, 2 * toxic_count)]
    labels_df = create_metadata_df(
        spark, [(n, int(n < toxic_count)) for n, _ in rows], "doc_id long, toxic int"
    )
    model = train_toxicity_model(documents(spark, rows), labels_df)
    scores = model.scores(
        restore(pa.array([*insults, generate_text(20, -1)]), model.spelling)
    )
    assert list(scores >= 0.5) == [True] * len(insults) + [False]


def test_output_includes_restored_text_when_requested(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(None, "L0SER!")]), model, with_restored_text=True
    )
    assert collect_sorted(scored_df.drop("score")) == [(None, 1, "loser")]


def test_model_trained_on_empty_table_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(
        empty_df, create_metadata_df(spark, [], "doc_id long, toxic int")
    )
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "1diot")]), model).first().predicted == 0
    )
