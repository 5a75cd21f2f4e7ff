"""Shingling, min-max hashing (Ji et al., 2013), and exact Jaccard comparison of small batches."""

from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ringledger.llm.batches import counts_to_offsets, make_struct_array
from ringledger.llm.words import Words, combine_hashes, mix64

# Use the longest LSH band in which a pair at the threshold collides with at least this probability.
_BAND_AGREEMENT = 0.25
_MAX_BAND_VALUES = 16
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.
    For a pair exactly at the threshold, the probability of no band collision is below
    ``0.75 ** (2 * band_pairs)``: 1 in 100,000 by default, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_pairs: int = 20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.band_pairs < 1
            or not 25 <= self.percent <= 100
        ):
            raise ValueError(
                f"{self} needs positive sizes and a percent from 25 to 100"
            )

    @property
    def band_values(self) -> int:
        max_length = log(_BAND_AGREEMENT) / log(min(self.percent, 99) / 100)
        return min(int(max_length), _MAX_BAND_VALUES)


def shingle_sets(texts: pa.Array, size: int) -> pa.ListArray:
    """Return 64-bit hashes of each text's distinct ``size``-word shingles, after ASCII lowercasing.

    A text with fewer than ``size`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    text_offsets = counts_to_offsets(words.counts)[:-1]
    shingle_parts = [words.grams(hashes, range(size))]
    for length in range(1, size):
        starts = text_offsets[words.counts == length]
        shingle_parts.append(
            (starts, combine_hashes([hashes[starts + i] for i in range(length)]))
        )
    starts, shingles = map(np.concatenate, zip(*shingle_parts))
    order = np.argsort(starts, kind="stable")
    text_index = words.text_index[starts[order]]
    shingles = shingles[order].view(np.int64)
    is_first = ~pd.Series(shingles + text_index).duplicated().to_numpy()
    sizes = np.bincount(text_index[is_first], minlength=len(texts))
    return pa.ListArray.from_arrays(counts_to_offsets(sizes), shingles[is_first])


def compute_signatures(
    shingles: np.ndarray, starts: np.ndarray, num_perm: int
) -> np.ndarray:
    """Return the min and max hashes of non-empty sets, with shape (2, num_perm, number of sets).

    Each value collides between two sets with probability equal to their Jaccard similarity. The min
    and max of one permutation are sampled without replacement, which gives lower variance than two
    independent minima.
    """
    factors, shifts = mix64(np.arange(2 * num_perm)).astype(np.uint32).reshape(2, -1)
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    signatures = np.empty((2, num_perm, len(starts)), np.uint32)
    for index in range(num_perm):
        np.multiply(values, factors[index] | 1, out=permuted)
        permuted += shifts[index]
        np.minimum.reduceat(permuted, starts, out=signatures[0, index])
        np.maximum.reduceat(permuted, starts, out=signatures[1, index])
    return signatures


def sketch(texts: pa.Array, likeness: SimilarityConfig) -> pa.StructArray:
    """Compute each text's ``n_shingles``, 128-bit set ``digest`` and one LSH bucket per band.

    The minima and maxima of a group of permutations form separate bands, so the values within a
    band are independent. An empty shingle set has a null digest and no buckets.
    """
    sets = shingle_sets(texts, likeness.shingle_words)
    shingles = sets.values.to_numpy().view(np.uint64)
    offsets = sets.offsets.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    starts = offsets[:-1][sizes > 0]
    num_bands = 2 * likeness.band_pairs

    signatures = compute_signatures(
        shingles, starts, likeness.band_pairs * likeness.band_values
    )
    banded = mix64(signatures).reshape(num_bands, likeness.band_values, len(starts))
    buckets = combine_hashes(banded.transpose(1, 2, 0)) + np.arange(
        num_bands, dtype=np.uint64
    )

    digests = np.zeros((len(texts), 2), np.uint64)
    digests[sizes > 0] = np.add.reduceat([shingles, mix64(shingles)], starts, axis=1).T
    return make_struct_array(
        n_shingles=sizes,
        digest=pa.array(list(map(bytes, digests)), pa.binary(), mask=sizes == 0),
        buckets=pa.ListArray.from_arrays(
            counts_to_offsets(num_bands * (sizes > 0)), buckets.ravel().view(np.int64)
        ),
    )


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices.

    Only the off-diagonal entries are valid.
    """
    _, codes, frequencies = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = sets.value_parent_indices().to_numpy()[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    width = is_shared.sum()
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, width, _MATRIX_COLUMNS):
        incidence = np.zeros(
            (len(sets), min(width - start, _MATRIX_COLUMNS)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def find_component_roots(sets: pa.ListArray, threshold_percent: int) -> np.ndarray:
    """Return the smallest index in each set's connected component of the similarity graph.

    All sets must be non-empty.
    """
    intersections = _intersection_sizes(sets)
    sizes = np.diff(sets.offsets.to_numpy())
    adjacency = 100 * intersections >= threshold_percent * (
        sizes - intersections + sizes[:, None]
    )
    roots = np.arange(len(sets))
    while not np.array_equal(
        updated := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        updated = np.minimum(updated, roots)
        roots = updated[updated]
    return roots
