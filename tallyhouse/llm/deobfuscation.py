"""Deobfuscate leetspeak, spaced-out letters and repeated characters with a noisy channel model.

Each observed character has a few candidate decodings, each with a cost in bits: the character
itself, a letter it resembles, or deletion. Viterbi decoding finds the path through this lattice
that minimizes channel cost plus character model cost, vectorized across all lattices in a batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import Words, to_code_points, concat_ranges
from tallyhouse.llm.character_model import (
    NGRAM_ORDER,
    SPACE,
    Model,
    hash_rows,
    normalize_letters,
)

# Maps each substitute character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# These are treated as punctuation at the end of a word.
_ONLY_BEFORE_LETTERS = "!|*"
_MIN_SPACED_LETTERS = 3
# Longer words are decoded in chunks to bound the number of Viterbi steps per batch.
_LATTICE_LENGTH = 96

_LOOKALIKE_BITS, _LITERAL_BITS = 2.0, 5.0
_STRETCH_BITS, _DOUBLE_BITS = 1.0, 7.0
_SPACING_BITS, _STRAY_MARK_BITS = 0.5, 5.0

_EPSILON_CODE = 0
_HOMOGLYPH_TABLE = np.zeros((128, max(map(len, HOMOGLYPHS.values()))), np.uint32)
for _written, _meant in HOMOGLYPHS.items():
    _HOMOGLYPH_TABLE[ord(_written), : len(_meant)] = list(map(ord, _meant))


def restore(texts: pa.Array, model: Model) -> Words:
    """Return the most likely deobfuscated form of each text, as lowercase letters and spaces.

    An entry in the result's ``distinct`` array may contain several words or none.
    """
    words = _join_spaced_letters(Words.of(texts))
    code_points, bounds = to_code_points(words.distinct)
    normalized = normalize_letters(code_points)
    deletion_costs, replaceable = _compute_channel_costs(
        code_points, normalized, bounds
    )

    ambiguous_words = np.flatnonzero(
        _sum_per_word(np.isfinite(deletion_costs) | replaceable, bounds)
    )
    lengths = np.diff(bounds)[ambiguous_words]
    positions = concat_ranges(bounds[ambiguous_words], lengths)
    replaceable = replaceable[positions]
    substitutions = _HOMOGLYPH_TABLE[np.where(replaceable, code_points[positions], 0)]
    candidates = np.column_stack(
        [normalized[positions], np.zeros_like(normalized[positions]), substitutions]
    )
    channel_costs = np.column_stack(
        [
            np.where(replaceable, _LITERAL_BITS, 0),
            deletion_costs[positions],
            np.where(substitutions > 0, _LOOKALIKE_BITS, np.inf),
        ]
    )
    starts = np.flatnonzero(concat_ranges(0 * lengths, lengths) % _LATTICE_LENGTH == 0)
    normalized[positions] = viterbi(candidates, channel_costs, starts, model)

    keep_mask = normalized != _EPSILON_CODE
    normalized[bounds[1:] - 1] = ord("\n")
    joined = normalized[keep_mask].tobytes().decode("utf-32-le")
    return words._replace(
        distinct=pc.split_pattern(pa.array([joined]), "\n").flatten()[:-1]
    )


def join_words(words: Words) -> pa.Array:
    """Join each text's words with single spaces."""
    word_lists = pa.ListArray.from_arrays(words.bounds, words.distinct.take(words.ids))
    trimmed = pc.ascii_trim(pc.binary_join(word_lists, " "), " ")
    return pc.binary_join(pc.ascii_split_whitespace(trimmed), " ")


def _sum_per_word(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(mask, bounds[:-1], dtype=np.int32)


def _is_homoglyph(code_points: np.ndarray) -> np.ndarray:
    return (_HOMOGLYPH_TABLE[:, 0] > 0)[np.minimum(code_points, 127)]


def _join_spaced_letters(words: Words) -> Words:
    """Merge each run of single-letter words, such as ``b a d``, into one word."""
    code_points, bounds = to_code_points(words.distinct)
    is_letter_like = (normalize_letters(code_points) != SPACE) | (
        _is_homoglyph(code_points) & (code_points != ord("!"))
    )
    is_single_letter = (_sum_per_word(is_letter_like, bounds) == 1) | pc.equal(
        words.distinct, "!"
    ).to_numpy(False)
    positions = np.flatnonzero(is_single_letter[words.ids])
    is_run_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
        positions, words.bounds
    )
    starts = positions[is_run_start]
    lengths = np.diff(np.flatnonzero(is_run_start), append=len(positions))
    starts = starts[lengths >= _MIN_SPACED_LETTERS]
    lengths = lengths[lengths >= _MIN_SPACED_LETTERS]

    run_positions = concat_ranges(starts, lengths)
    runs = pa.ListArray.from_arrays(
        [0, *lengths.cumsum()], words.distinct.take(words.ids[run_positions])
    )
    ids = words.ids.copy()
    ids[run_positions] = len(words.distinct)
    ids[starts] += 1 + np.arange(len(starts), dtype=ids.dtype)
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([""]), pc.binary_join(runs, " ")]
    )
    return Words(distinct, ids, words.bounds)


def _compute_channel_costs(
    code_points: np.ndarray, normalized: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's deletion cost and whether it may be replaced with a letter."""
    is_letter = normalized != SPACE
    # Skip words with no letters, which are numbers or decorative symbols.
    in_word = np.repeat(_sum_per_word(is_letter, bounds) > 0, np.diff(bounds))
    in_word[bounds[1:] - 1] = False
    replaceable = in_word & _is_homoglyph(code_points)
    maybe_punctuation = replaceable & np.isin(
        code_points, list(map(ord, _ONLY_BEFORE_LETTERS))
    )
    is_word_char = is_letter | (replaceable & ~maybe_punctuation)
    replaceable &= (
        ~maybe_punctuation
        | np.roll(is_word_char, -1)
        | (np.roll(in_word, -1) & np.roll(is_word_char, -2))
    )
    is_letter_like = is_letter | replaceable

    deletion_costs = np.full(len(code_points), np.inf, np.float32)
    is_separator = (
        in_word
        & ~is_letter_like
        & np.roll(is_letter_like, 1)
        & np.roll(is_letter_like, -1)
    )
    deletion_costs[is_separator] = _STRAY_MARK_BITS
    deletion_costs[is_separator & ~np.roll(is_letter_like, 2)] = _SPACING_BITS
    case_folded = np.where(is_letter, normalized, code_points)
    is_repeat = is_letter_like & (case_folded == np.roll(case_folded, 1))
    deletion_costs[is_repeat] = _DOUBLE_BITS
    deletion_costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        _STRETCH_BITS
    )
    return deletion_costs, replaceable


def viterbi(
    candidates: np.ndarray, channel_costs: np.ndarray, starts: np.ndarray, model: Model
) -> np.ndarray:
    """Return the candidate chosen at each position on the minimum-cost path through its lattice.

    Lattices are concatenated and begin at ``starts``. An infinite cost excludes a candidate. The
    state is the model's n-gram context, so paths ending in the same context are merged losslessly.
    """
    ends = np.append(starts[1:], len(candidates))
    position, lattice = starts, np.arange(len(starts))
    context = np.full((len(starts), NGRAM_ORDER - 1), SPACE, np.uint32)
    cost = np.zeros(len(starts))
    active, backpointers = lattice, []
    while len(active):
        active_index, choice = np.nonzero(np.isfinite(channel_costs[position[active]]))
        parent = active[active_index]
        position, lattice, character = (
            position[parent],
            lattice[parent],
            candidates[position[parent], choice],
        )
        ngrams = np.column_stack([context[parent], character])
        is_emitted = (character != _EPSILON_CODE) & (
            (character != SPACE) | (ngrams[:, -2] != SPACE)
        )
        cost = cost[parent] + channel_costs[position, choice]
        cost[is_emitted] += model.bits(ngrams[is_emitted])
        context = np.where(is_emitted[:, None], ngrams[:, 1:], ngrams[:, :-1])
        is_final = position + 1 == ends[lattice]
        context[is_final | (character == SPACE)] = SPACE

        state = pa.array(
            hash_rows(context) + lattice.astype(np.uint64)
        ).dictionary_encode()
        best = _argmin_by_group(state.indices.to_numpy(), len(state.dictionary), cost)
        backpointers.append(
            (
                parent[best],
                position[best],
                character[best],
                np.flatnonzero(is_final[best]),
            )
        )
        position = position[best] + 1
        lattice = lattice[best]
        context = context[best]
        cost = cost[best]
        active = np.flatnonzero(~is_final[best])

    decoded = np.zeros(len(candidates), np.uint32)
    on_path = active
    for parent, position, character, finished in reversed(backpointers):
        on_path = np.concatenate([on_path, finished])
        decoded[position[on_path]] = character[on_path]
        on_path = parent[on_path]
    return decoded


def _argmin_by_group(
    group_ids: np.ndarray, n_groups: int, cost: np.ndarray
) -> np.ndarray:
    """Return the index of each group's minimum-cost entry, taking the first on ties."""
    min_cost = np.full(n_groups, np.inf)
    first_index = np.full(n_groups, len(cost))
    np.minimum.at(min_cost, group_ids, cost)
    min_indices = np.flatnonzero(cost == min_cost[group_ids])
    np.minimum.at(first_index, group_ids[min_indices], min_indices)
    return first_index
