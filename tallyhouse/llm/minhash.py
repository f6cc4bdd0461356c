"""Word shingles and their MinHash signatures (Broder, 1997)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash for matching texts whose shingle sets have at least ``percent``% Jaccard similarity.

    ``miss_rate`` bounds the false negative rate: the probability that two texts exactly at the
    threshold agree on fewer than ``min_collisions`` of their signature ``coordinates``. This
    probability drops sharply as similarity increases.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not self.min_collisions:
            raise ValueError("Too few coordinates for this similarity and miss rate.")

    @cached_property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        )
        return int((binomial_cdf <= self.miss_rate).sum())

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a UTF-8 text's distinct shingles.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        count = len(word_hashes) - width + 1
        hashes = word_hashes[:count]
        for offset in range(1, width):
            hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + count]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the lowest-ranked shingle under each coordinate's permutation.

        The signature stores the shingle hash rather than its permuted rank. Minimum ranks cluster
        near zero, which would cause collisions between unrelated documents in a large corpus.
        """
        min_shingles = shingles[:0]
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            candidates = np.concatenate(
                [min_shingles, shingles[start : start + _SHINGLE_BATCH_SIZE]]
            )
            ranks = self._multipliers * (
                (candidates >> np.uint64(32)).astype(np.uint32) | 1
            )
            min_shingles = candidates[ranks.argmin(axis=1)]
        return min_shingles

    def alike(self, overlap, size, other_size):
        """Check the Jaccard threshold from set sizes given as scalars, arrays or Spark columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        odd_multipliers = [
            xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.coordinates)
        ]
        return np.array(odd_multipliers, np.uint32)[:, None]
