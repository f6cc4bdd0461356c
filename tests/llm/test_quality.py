"""Tests for quality filtering. All texts, including deliberately corrupted ones, are synthetic."""

import random
import re
from collections import Counter

import numpy as np

from tallyhouse.llm.decision_lists import train_decision_list
from tallyhouse.llm.quality import apply_quality_rules, train_quality_rules
from tallyhouse.llm.text_statistics import RATIOS, compute_text_statistics
from tallyhouse.session import create_metadata_df
from tests.comparing import sort_rows, plan, collect_sorted
from tests.llm.made_up import documents, generate_text, with_clashing_columns


def reference_quality_counts(text: str) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbols = re.findall(r"[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "A\n", "\n", " \r\n", "😀# <|\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, f"{generate_text(30_000, 0)} {generate_text(900, 0)}"]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    stats_df = compute_text_statistics(documents(spark, rows))
    expected = [
        (doc_id, *reference_quality_counts(text or "")) for doc_id, text in rows
    ]
    assert collect_sorted(stats_df.drop(*RATIOS)) == sort_rows(expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan(stats_df))


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000).round(2) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = train_decision_list(features, true_labels ^ (rng.random(4000) < 0.03)).rules
    conditions = [
        {(c.feature, c.above, round(c.threshold, 1)) for c in r.conditions}
        for r in rules[:2]
    ]
    assert conditions == [{("a", True, 0.8)}, {("b", False, 0.3), ("c", True, 0.6)}]
    assert sum(rule.covered for rule in rules[2:]) < 40


def test_inseparable_examples_yield_no_rules_and_ties_use_first_feature():
    is_positive = np.arange(60) % 2 == 0
    assert train_decision_list({"a": np.zeros(60)}, is_positive).rules == []
    assert train_decision_list({"a": np.arange(60.0)}, np.ones(60, bool)).rules == []
    (rule,) = train_decision_list(
        {"a": is_positive * 1.0, "b": is_positive * 1.0}, is_positive
    ).rules
    assert str(rule) == "a > 0.5"


def test_learned_rules_reject_unseen_corrupted_text_and_keep_clean_text(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", "$$ ")]
    rows = [(n, transforms[n % 4](generate_text(20 + n % 37, n))) for n in range(400)]
    labels = [(n, int(n % 4 < 2)) for n in range(200)] + [
        (None, 0),
        (0, 0),
        (1, None),
        (2, 0),
    ]
    labels_df = with_clashing_columns(
        create_metadata_df(spark, labels, "doc_id long, quality int")
    )
    stats_df = compute_text_statistics(documents(spark, rows))
    result_df = apply_quality_rules(stats_df, train_quality_rules(stats_df, labels_df))
    assert collect_sorted(result_df.select("doc_id", "kept")) == [
        (n, n % 4 < 2) for n in range(400)
    ]
    assert result_df.where("kept <> (broken_rule IS NULL)").isEmpty()


def test_base_thresholds_apply_without_labels(spark):
    repeated_ngram_template = "v w x y z {} v w x y z"
    texts = [
        None,
        "",
        generate_text(9, 0),
        generate_text(10, 0),
        *(repeated_ngram_template.format(generate_text(n, 0)) for n in (39, 40)),
    ]
    stats_df = compute_text_statistics(documents(spark, enumerate(texts)))
    rules = train_quality_rules(
        stats_df, create_metadata_df(spark, [], "doc_id long, quality int")
    )
    result_df = apply_quality_rules(stats_df, rules).select(
        "doc_id", "base_failed", "kept"
    )
    assert collect_sorted(result_df) == [
        (n, n not in (3, 5), n in (3, 5)) for n in range(6)
    ]
    assert (
        apply_quality_rules(
            compute_text_statistics(documents(spark, [])), rules
        ).collect()
        == []
    )
