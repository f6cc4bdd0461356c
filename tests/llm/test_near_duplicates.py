import random
import re
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import documents, generate_text, words


def shingles(text: str | None) -> set:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


def corpus() -> list[str | None]:
    rng = random.Random(0)

    def replace_random_words(original: list[str], num_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(original)), num_edits))
        return [
            f"x{rng.randrange(4)}" if n in positions else w
            for n, w in enumerate(original)
        ]

    large_cluster = [
        replace_random_words(words(120, 1), rng.randint(0, 7)) for _ in range(160)
    ]
    chain = [words(150, 2)]
    for _ in range(15):
        chain.append(replace_random_words(chain[-1], 3))
    shared_prefix = [words(60, 3) + words(n, n) for n in range(4, 60, 2)]
    near_threshold = [words(104, 4), words(79, 4), words(104, 5), words(78, 5)]
    very_long = [
        words(30_000, 6),
        replace_random_words(words(30_000, 6), 500),
        words(15_000, 6),
    ]
    texts = [
        *map(
            " ".join, large_cluster + chain + shared_prefix + near_threshold + very_long
        )
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one two",
        "É",
        "é",
        "a " * 50,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_shingles", [400_000, 25_000])
def test_connected_components_match_brute_force(spark, block_shingles):
    texts = corpus()
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=block_shingles
    )
    assert collect_sorted(clusters_df) == brute_force_clusters(texts)


def test_minhash_collision_rate_matches_jaccard_similarity():
    minhash, collision_rates = MinHash(), []
    for seed in range(200):
        texts = (generate_text(count, seed).encode() for count in (404, 304))
        collision_rates.append(
            np.equal(*(minhash.signature(minhash.shingles(t)) for t in texts)).mean()
        )
    assert np.mean(collision_rates) == pytest.approx(0.75, abs=0.01)
    assert np.std(collision_rates) == pytest.approx(
        (0.75 * 0.25 / minhash.coordinates) ** 0.5, rel=0.2
    )
    with pytest.raises(ValueError, match="Too few"):
        MinHash(coordinates=4)


A, B, C = (generate_text(50, seed) for seed in range(3))
EDGE_CASE_ROWS = [
    (2, A),
    (2, A),
    (3, f"{A} more"),
    (None, A),
    (3, B),
    (None, C),
    (5, None),
    (5, None),
]


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    clusters_df = find_near_duplicates(documents(spark, EDGE_CASE_ROWS)).drop(
        "n_shingles"
    )
    clustered = [(2, 2, True), (2, 2, True), (3, 2, False), (None, 2, False)]
    singletons = [(3, 3, True), (None, None, True), (5, 5, True), (5, 5, True)]
    assert collect_sorted(clusters_df) == sort_rows(clustered + singletons)


def test_keeps_exactly_one_row_per_cluster(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (6, None)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, C), (2, A), (3, B), (5, None), (6, None)]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == expected


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
