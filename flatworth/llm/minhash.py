"""Word shingling and MinHash signatures."""

from __future__ import annotations

import math
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatworth.llm.tasks import lengths_to_bounds, expand_lengths
from flatworth.llm.words import GOLDEN_RATIO, Words, mix64


class ShingleSets(NamedTuple):
    """Sorted 64-bit shingle hashes per text. The set for text i is `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def build_shingle_sets(texts: pa.Array, size: int) -> ShingleSets:
    """Hash the distinct `size`-word shingles of each text after ASCII lowercasing.

    A text with fewer than `size` words yields one shingle, or none if it has no words.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    hashes = words.hashes()
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    text_indices, positions = expand_lengths(counts)
    starts = words.bounds[text_indices] + positions
    word_counts = words.counts[text_indices]
    shingles = np.zeros(len(text_indices), np.uint64)
    for offset in range(size):
        shingles = shingles * GOLDEN_RATIO + hashes.take(
            starts + offset, mode="clip"
        ) * (offset < word_counts)
    shingles = mix64(shingles)
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = (positions == 0) | (shingles != np.roll(shingles, 1))
    return ShingleSets(
        shingles[is_first_occurrence], lengths_to_bounds(is_first_occurrence)[bounds]
    )


def compute_signatures(sets: ShingleSets, n_hashes: int) -> np.ndarray:
    """Return one MinHash signature row per set, using `n_hashes` permutations. Empty sets get all zeros."""
    nonempty = np.flatnonzero(np.diff(sets.bounds))
    signatures = np.zeros((len(sets.bounds) - 1, n_hashes), np.uint64)
    for hash_index, multiplier in enumerate(
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        signatures[nonempty, hash_index] = np.minimum.reduceat(
            sets.hashes * multiplier, sets.bounds[nonempty]
        )
    return signatures


def match_threshold(
    n_hashes: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the number of matching signature positions to require of a candidate pair.

    This is the highest threshold that stays within `false_negative_rate` at the given Jaccard `similarity`, with a
    minimum of 1.
    """
    pmf = (
        math.comb(n_hashes, k) * similarity**k * (1 - similarity) ** (n_hashes - k)
        for k in range(n_hashes)
    )
    return max(sum(cdf <= false_negative_rate for cdf in accumulate(pmf)), 1)
