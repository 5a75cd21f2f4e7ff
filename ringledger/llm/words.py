"""Split a batch of texts into flat word arrays and hash their n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The multipliers and increment of the SplitMix64 generator.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine arrays of hashes element-wise. The result depends on the order of the arrays."""
    combined = hash_arrays[0].astype(np.uint64)
    for hashes in hash_arrays[1:]:
        combined *= _GOLDEN_RATIO_64
        combined += hashes
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """A batch's words in order, dictionary-encoded so properties are computed per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_index: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: space, and tab through carriage return."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        text_index = pc.list_parent_indices(word_lists).to_numpy()
        return cls._without_empty(
            encoded.dictionary, encoded.indices.to_numpy(), text_index, len(texts)
        )

    @classmethod
    def _without_empty(
        cls,
        vocabulary: pa.Array,
        codes: np.ndarray,
        text_index: np.ndarray,
        n_texts: int,
    ) -> "Words":
        non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        text_index = text_index[non_empty]
        return cls(
            vocabulary,
            codes[non_empty],
            text_index,
            np.bincount(text_index, minlength=n_texts),
        )

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Replace each distinct word with its entry in ``vocabulary``, dropping empty words."""
        return self._without_empty(
            vocabulary, self.codes, self.text_index, len(self.counts)
        )

    def each(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for the regex ``pattern``."""
        return self.each(pc.match_substring_regex(self.vocabulary, pattern))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.bincount(self.text_index, word_values, len(self.counts)).astype(
            np.int64
        )

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position in its text."""
        return (
            np.arange(len(self.codes))
            - (np.cumsum(self.counts) - self.counts)[self.text_index]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def grams(
        self, hashes: np.ndarray, offsets: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram that lies within a single text.

        ``offsets`` ascend from 0: ``(0, 1, 2)`` gives trigrams, and ``(0, 2)`` gives skip-grams.
        """
        count = max(len(hashes) - offsets[-1], 0)
        starts = np.flatnonzero(
            self.text_index[:count] == self.text_index[offsets[-1] :]
        )
        return starts, combine_hashes([hashes[i : i + count] for i in offsets])[starts]

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a mask of the words in any ``size``-word window that repeats within its text."""
        per_text_hashes = mix64(self.text_index << 32 | self.codes)
        starts, window_hashes = self.grams(per_text_hashes, range(size))
        duplicate_starts = starts[
            pd.Series(window_hashes).duplicated(keep=False).to_numpy()
        ]
        covered = np.zeros(len(self.codes), bool)
        for offset in range(size):
            covered[duplicate_starts + offset] = True
        return covered
