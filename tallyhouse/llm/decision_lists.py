"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators.relational import all_of

_Examples = dict[str, np.ndarray]
# Retry so that a single bad random grow/prune split does not stop training early.
_MAX_ATTEMPTS = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a NumPy array or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction, with its coverage and precision on examples not matched by earlier rules."""

    conditions: tuple[Condition, ...]
    covered: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: Sequence[Rule]

    def first_match(self) -> Column:
        """Build a CASE expression returning the first matching rule's text, or null if none."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                all_of(c.holds(col(c.feature)) for c in rule.conditions), str(rule)
            )
        return case_expr


def train_decision_list(
    features: _Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_covered: int = 3,
) -> DecisionList:
    """Learn rules that predict the positive class. Ties between splits go to the widest margin.

    Each rule is grown on two thirds of the uncovered examples and pruned on the rest. It must reach
    ``min_precision`` on the pruning set and cover at least ``min_covered`` positives overall.
    """
    rng = np.random.default_rng(0)
    uncovered = np.ones(len(labels), bool)
    rules = []
    failures = 0
    while failures < _MAX_ATTEMPTS and (labels & uncovered).sum() >= min_covered:
        prune_mask = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            prune_mask[rng.permutation(np.flatnonzero(uncovered & class_mask))[::3]] = (
                True
            )
        unpruned = _grow_rule(features, labels, uncovered & ~prune_mask)
        conditions = _prune_rule(unpruned, features, labels, prune_mask)
        covered = uncovered & _coverage_mask(conditions, features)
        holdout_labels = labels[covered & prune_mask]
        has_support = (
            conditions and len(holdout_labels) and labels[covered].sum() >= min_covered
        )
        if (
            has_support
            and min(holdout_labels.mean(), labels[covered].mean()) >= min_precision
        ):
            rules.append(
                Rule(conditions, int(covered.sum()), float(labels[covered].mean()))
            )
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return DecisionList(rules)


def _coverage_mask(conditions: Sequence[Condition], features: _Examples) -> np.ndarray:
    return np.logical_and.reduce([c.holds(features[c.feature]) for c in conditions])


def _grow_rule(
    features: _Examples, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negatives are covered or gain runs out."""
    conditions = []
    while labels[covered].any() and not labels[covered].all():
        splits = [
            _find_best_split(name, above, values[covered], labels[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features[condition.feature])
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return (gain, normalized margin, condition) for the threshold with the highest FOIL gain."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    n_positive = np.bincount(inverse, labels).cumsum()[:-1]
    n_covered = np.bincount(inverse).cumsum()[:-1]
    if above:
        n_positive = labels.sum() - n_positive
        n_covered = len(values) - n_covered
    gains = n_positive * np.log2(
        np.maximum(n_positive, 1e-9) / n_covered / labels.mean()
    )
    best_index = gains.argmax()
    low, high = unique_values[best_index : best_index + 2].tolist()
    margin = (high - low) / values.std()
    return (
        gains[best_index],
        margin,
        Condition(feature, above, _round_threshold(low, high)),
    )


def _round_threshold(low: float, high: float) -> float:
    """Round the midpoint of ``[low, high)`` to a few digits, staying within the interval."""
    rounded = round((low + high) / 2, math.ceil(-math.log10((high - low) / 2)))
    return rounded if low <= rounded < high else low


def _prune_rule(
    conditions: list[Condition],
    features: _Examples,
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the prefix of ``conditions`` with the lowest error on the pruning set."""

    def score_prefix(length: int) -> int:
        holdout_labels = labels[
            prune_mask & _coverage_mask(conditions[:length], features)
        ]
        return holdout_labels.sum() - (~holdout_labels).sum()

    return tuple(
        conditions[: max(range(1, len(conditions) + 1), key=score_prefix, default=0)]
    )
