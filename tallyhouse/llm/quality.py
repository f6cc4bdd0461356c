"""Train and apply interpretable quality rules that can be reviewed and run as plain SQL.

Both steps take the output of ``compute_text_statistics``. Persist it to scan the texts only once.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.decision_lists import DecisionList, train_decision_list
from tallyhouse.llm.rows import sample_labels
from tallyhouse.llm.text_statistics import RATIOS
from tallyhouse.operators.relational import lookup_join

FEATURES = (*RATIOS, "n_words")
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20


def train_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    max_examples: int = 50_000,
) -> DecisionList:
    """Train a decision list that flags documents labelled 0, on up to ``max_examples`` examples.

    Null and conflicting labels are ignored, and rows are deduplicated. The list is empty unless
    both classes are present.
    """
    sampled_labels = sample_labels(labels, id_column, label_column, max_examples)
    features_df = statistics.select(col(id_column).alias("id"), *FEATURES)
    examples = lookup_join(features_df, sampled_labels, ["id"], "inner").distinct()
    rows = examples.orderBy("id", *FEATURES).limit(max_examples).collect()
    features = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    return train_decision_list(
        features, np.array([not row["label"] for row in rows], bool)
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add or replace the columns ``base_failed``, ``kept`` and ``broken_rule`` (the first match).

    Regardless of the learned rules, a text fails if it has fewer than ``MIN_WORDS`` words (which
    includes null and empty texts) or more than ``MAX_REPEAT_PERCENT`` percent of its words are in
    repeated passages. Each row is evaluated independently.
    """
    violated_rule = rules.first_match()
    return statistics.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & violated_rule.isNull(),
            "broken_rule": violated_rule,
        }
    )


def _fails_base_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
