"""Array helpers for the Arrow batches of text that Spark passes to Python workers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Texts split on ASCII whitespace and dictionary-encoded to process each word once per batch.

    Text ``i`` consists of ``distinct[ids[bounds[i]:bounds[i + 1]]]``. A word may be empty, and
    every text has at least one.
    """

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        del word_lists
        release_memory()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each entry in ``ids``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.ids], self.bounds[:-1])


def release_memory() -> None:
    """Release unused memory from Arrow's pool so that NumPy and the executor JVM can use it."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of all strings, with a space appended to each string."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), " ")[
        0
    ].as_py()
    offsets = lengths_to_offsets(pc.utf8_length(strings).to_numpy() + 1)
    return (
        np.frombuffer(f"{joined} ".encode("utf-32-le"), np.uint32)[: offsets[-1]],
        offsets,
    )


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
