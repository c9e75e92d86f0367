"""Word shingle sets and their MinHash signatures."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from stallbook.llm import arrays
from stallbook.llm.texts import TextBlock


def compute_shingle_sets(
    texts: TextBlock, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the offsets of each set.

    A shingle is ``shingle_size`` consecutive ASCII-lowercased words, or all words of a shorter text.
    """
    words = texts.lower().words()
    hashes = words.hashes()
    shingle_counts = np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    shingle_starts = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    word_counts = np.repeat(words.counts, shingle_counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for position in range(shingle_size):
        shingles *= arrays.GOLDEN_RATIO_64
        shingles += hashes.take(shingle_starts + position, mode="clip") * (
            word_counts > position
        )
    shingles = arrays.mix64(shingles)
    offsets = arrays.lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = arrays.is_run_start(shingles, arrays.segment_ids(shingle_counts))
    return shingles[is_first], arrays.lengths_to_offsets(
        arrays.segment_sums(is_first, offsets)
    )


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature, with 16 bits per permutation. Empty sets get zeros."""
    multipliers = (
        arrays.mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    hashes = shingles.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(hashes)
    min_hashes = np.empty((n_permutations, len(non_empty)), np.uint32)
    for multiplier, row in zip(multipliers, min_hashes, strict=True):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(offsets) - 1, n_permutations), "<u2")
    signatures[non_empty] = arrays.mix64(min_hashes.T.astype(np.uint64)) >> 48
    return signatures


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the elements common to two sorted, non-empty sets."""
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
