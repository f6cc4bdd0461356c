"""Tokenize texts with a word-level cache, so the tokenizer only runs on uncached words."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import Words, lengths_to_offsets, release_memory

ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 128
_TRAILING_PUNCTUATION = pa.array(list(".,;:!?"))
# Detects tokenizers that are whitespace-sensitive or merge punctuation into words: their
# word-by-word encoding of this text differs from their whole-text encoding.
_PROBE_TEXT = " It's  two\nlines,\n\n\tthe 2nd: naïve; (or) is it?! Yes... no. "


class TokenEncoder:
    """Encodes texts using a ``tokenizers`` file, without adding special tokens or truncating."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT])
        self._wordwise = self._by_word(probe) == self._by_text(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed ``ID_TYPE`` values, or empty bytes for a null."""
        encoded = self._by_word(texts) if self._wordwise else self._by_text(texts)
        release_memory()
        return encoded

    def _by_text(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts)
        # Look up trailing punctuation separately to avoid caching several variants of each word.
        stem = pc.utf8_slice_codeunits(words.distinct, 0, -1)
        stem_end, suffix = (
            pc.utf8_slice_codeunits(part, -1) for part in (stem, words.distinct)
        )
        is_lowercase = pc.and_(pc.utf8_is_alpha(stem_end), pc.utf8_is_lower(stem_end))
        should_split = pc.and_(is_lowercase, pc.is_in(suffix, _TRAILING_PUNCTUATION))
        parts = [
            pc.if_else(should_split, stem, words.distinct),
            pc.if_else(should_split, suffix, ""),
        ]
        part_ids = self._look_up(pa.concat_arrays(parts))
        ids = pc.binary_join_element_wise(
            part_ids[: len(stem)], part_ids[len(stem) :], b""
        )
        ids_per_text = pa.ListArray.from_arrays(words.bounds, ids.take(words.ids))
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Build the hash table on the batch, which has fewer words than the cache.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        starts = range(0, len(misses), _WORDS_PER_CALL)
        new_ids = (
            self._ask(misses.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in starts
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        if len(ids) <= _WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices).take(encoded.indices)

    def _ask(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        offsets = lengths_to_offsets(lengths * ID_TYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return one encoder per Python worker, so the worker's tasks all share its word cache."""
    return TokenEncoder(definition)
