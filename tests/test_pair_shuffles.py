"""Tests that pairs that cannot be frequent are pruned once counted. The baskets are synthetic."""

import random
from collections import Counter
from itertools import combinations

from tallyhouse.operators.cooccurrence import find_frequent_pairs
from tallyhouse.session import create_metadata_df
from tests.comparing import collect_sorted
from tests.test_balance import event_log, read_shuffle_rows_by_stage


def make_basket_items_df(spark, baskets: list):
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_metadata_df(spark, basket_items, "basket long, item long")


def test_infrequent_pairs_are_shuffled_once(spark, as_if_large, tmp_path):
    rng = random.Random(5)
    baskets = [rng.sample(range(1000), 40) for _ in range(200)] + [range(100)]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    with event_log(spark, tmp_path / "log"):
        frequent_pairs = collect_sorted(
            find_frequent_pairs(make_basket_items_df(spark, baskets), 4)
        )
    assert frequent_pairs == sorted((*pair, n) for pair, n in counts.items() if n >= 4)
    stages = read_shuffle_rows_by_stage(tmp_path / "log").values()
    assert (
        sum(sum(task_row_counts) > len(counts) / 2 for task_row_counts in stages) == 1
    )


def test_pair_that_needs_all_deferred_baskets_to_reach_min_support_is_kept(spark):
    baskets = [[1, 2], [1, 2, 3], [1, 2, 3, 4], [1, 2, 3, 4, 5], [3, 4], [4, 5]]
    assert collect_sorted(
        find_frequent_pairs(make_basket_items_df(spark, baskets), 4, chunk_size=2)
    ) == [(1, 2, 4)]
