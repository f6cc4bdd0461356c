"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

The sequences in a batch are concatenated into one array. Each time step is vectorized across all
sequences, so no padding is needed and a long sequence adds cost only for its own length.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets, concat_ranges

# Context window: a token's tag depends on the attributes of the tokens at these relative offsets.
CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
FORBIDDEN_SCORE = -1e4
_ROUNDING = 0.01


class SequenceBatch:
    """A batch of non-empty sequences of the given ``lengths``, one row of attribute IDs per token.

    Attribute 0 means "no attribute" and is also used for context outside the sequence boundaries.
    """

    def __init__(self, attributes: np.ndarray, lengths: np.ndarray):
        bounds = lengths_to_offsets(lengths)
        self.lengths = lengths
        self.firsts = bounds[:-1]
        self.lasts = bounds[1:] - 1
        position = concat_ranges(0 * lengths, lengths)
        length = np.repeat(lengths, lengths)
        self.features = np.concatenate(
            [
                np.roll(attributes.T, -offset, axis=1)
                * ((position + offset >= 0) & (position + offset < length))
                * len(CONTEXT_OFFSETS)
                + slot
                for slot, offset in enumerate(CONTEXT_OFFSETS)
            ]
        )

    @cached_property
    def later_steps(self) -> list[np.ndarray]:
        return _token_indices_by_step(self.lengths)


def _token_indices_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step, starting from the second token of each sequence."""
    position = concat_ranges(0 * lengths, lengths)
    return np.split(
        np.argsort(position, kind="stable"), np.bincount(position).cumsum()
    )[1:-1]


@dataclass(frozen=True)
class Crf:
    """CRF parameters: tag bias, feature weights, transition scores and start scores."""

    bias: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    openings: np.ndarray

    def emissions(self, batch: SequenceBatch) -> np.ndarray:
        scores = np.tile(self.bias, (batch.features.shape[1], 1))
        for features in batch.features:
            scores += self.weights.take(features, axis=0)
        scores[batch.firsts] += self.openings
        return scores

    def combined(self, attribute_rows: np.ndarray) -> "Crf":
        """Return an equivalent model where attribute n + 1 merges all of ``attribute_rows[n]``."""
        by_attribute = self.weights.reshape(-1, len(CONTEXT_OFFSETS), len(self.bias))
        weights = by_attribute[np.pad(attribute_rows, ((1, 0), (0, 0)))].sum(axis=1)
        return replace(self, weights=weights.reshape(-1, len(self.bias)))

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return each token's tag on the Viterbi path of its sequence. Ties go to the lower tag.

        Tokens that provably have tag 0 split a sequence into segments that are decoded separately.
        """
        scores = self.emissions(batch)
        decoded = np.zeros(len(scores), np.int64)
        indices = self._undecided(scores)
        is_first = np.isin(indices, batch.firsts)
        is_last = np.isin(indices, batch.lasts)
        is_segment_start = is_first | (np.diff(indices, prepend=-2) > 1)
        steps = _token_indices_by_step(
            np.diff(np.flatnonzero(is_segment_start), append=len(indices))
        )
        path_scores = scores[indices]
        path_scores[is_segment_start & ~is_first] += self.transitions[0]
        path_scores[np.roll(is_segment_start, -1) & ~is_last] += self.transitions[:, 0]
        for step in steps:
            path_scores[step] += (
                path_scores[step - 1, :, None] + self.transitions
            ).max(axis=1)
        tags = path_scores.argmax(axis=1)
        for step in reversed(steps):
            tags[step - 1] = (
                path_scores[step - 1] + self.transitions.T[tags[step]]
            ).argmax(axis=1)
        decoded[indices] = tags
        return decoded

    def _undecided(self, scores: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that may have a nonzero tag on an optimal path.

        On an optimal path, a run of nonzero tags scores at least as high as tag 0 over the same
        tokens. A token can therefore be pruned if every run containing it scores lower, even
        assuming the best tag and the best transition at each step.
        """
        transition_gains = np.maximum(self.transitions - self.transitions[0, 0], 0)
        upper_bounds = np.full(len(scores), FORBIDDEN_SCORE, scores.dtype)
        for tag in range(1, len(transition_gains)):
            np.maximum(
                upper_bounds,
                scores[:, tag] + transition_gains[:, tag].max(),
                out=upper_bounds,
            )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(upper_bounds - scores[:, 0], dtype=np.float64)]
        )
        max_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return np.flatnonzero(max_gain + transition_gains[:, 0].max() >= -_ROUNDING)

    def expectations(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts by forward-backward."""
        scores = self.emissions(batch).astype(np.float64)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = _normalize_rows(exp_scores)
        backward = np.ones_like(exp_scores)
        for step in batch.later_steps:
            forward[step] = _normalize_rows(
                forward[step - 1] @ exp_transitions * exp_scores[step]
            )
        pair_sums = np.zeros(exp_transitions.shape)
        for step in reversed(batch.later_steps):
            weighted_backward = _normalize_rows(exp_scores[step] * backward[step])
            backward[step - 1] = weighted_backward @ exp_transitions.T
            normalizer = (forward[step - 1] * backward[step - 1]).sum(
                axis=1, keepdims=True
            )
            pair_sums += (forward[step - 1] / normalizer).T @ weighted_backward
        return _normalize_rows(forward * backward), pair_sums * exp_transitions


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def fit(
    examples: list[tuple[np.ndarray, np.ndarray]],
    n_attributes: int,
    allowed_transitions: np.ndarray,
    epochs: int = 6,
    batch_size: int = 48,
    learning_rate: float = 0.3,
    default_tag_bias: float = 8.0,
) -> Crf:
    """Fit a CRF to (attributes, tags) ``examples`` by maximum likelihood using AdaGrad.

    ``allowed_transitions[a, b]`` indicates whether tag b may follow tag a; a sequence starts as if
    preceded by tag 0. Each batch applies 10% attribute dropout so the model does not rely on any
    single attribute. Tag 0 has a fixed ``default_tag_bias``, which makes it the prediction for
    input unlike the training data.
    """
    transition_mask = np.where(allowed_transitions, 0, FORBIDDEN_SCORE).astype(
        np.float32
    )
    n_tags = len(allowed_transitions)
    bias = np.where(np.arange(n_tags) == 0, default_tag_bias, 0).astype(np.float32)
    weights = np.zeros((n_attributes * len(CONTEXT_OFFSETS), n_tags), np.float32)
    model = Crf(bias, weights, transition_mask.copy(), transition_mask[0])
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(transition_mask)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), batch_size):
            minibatch = [examples[i] for i in order[start : start + batch_size]]
            attributes, tags = map(np.concatenate, zip(*minibatch, strict=True))
            attributes = attributes * (rng.random(attributes.shape) >= 0.1)
            batch = SequenceBatch(
                attributes, np.array([len(tags) for _, tags in minibatch])
            )

            emission_grad, transition_grad = model.expectations(batch)
            emission_grad[np.arange(len(tags)), tags] -= 1
            non_final = np.delete(np.arange(len(tags)), batch.lasts)
            np.subtract.at(transition_grad, (tags[non_final], tags[non_final + 1]), 1)
            features, features_per_token = batch.features.ravel(), len(batch.features)
            weight_grad = np.column_stack(
                [
                    np.bincount(
                        features, np.tile(g, features_per_token), len(model.weights)
                    )
                    for g in emission_grad.T
                ]
            )
            weight_grad[: len(CONTEXT_OFFSETS)] = 0
            _adagrad_step(model.weights, weight_grad, weight_accumulator, learning_rate)
            _adagrad_step(
                model.transitions,
                transition_grad,
                transition_accumulator,
                learning_rate,
            )
    return model


def _adagrad_step(
    params: np.ndarray,
    gradient: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    params -= learning_rate * gradient / np.sqrt(accumulator)
