"""K-way merge of sorted string runs using LCP-aware loser trees (Ng and Kakehi, 2008).

Each tree entry stores the length of its longest common prefix (LCP) with the last output string. The entry with the
longer LCP sorts first, so bytes are compared only when LCPs are equal, starting at that offset. The key range is
partitioned into lanes, each with its own tree, and comparisons are vectorized across all lanes.

Strings are stored as rows of a byte matrix: `length` significant bytes followed by at least eight bytes of zero padding.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from flatworth.llm.tasks import lengths_to_bounds
from flatworth.llm.words import sliding_uint64_view

MAX_LANES = 4096
SAMPLES_PER_LANE = 16
# An entry packs LCP + 1 into the high 32 bits and the row index into the low 32 bits. 0 marks an exhausted run.
ROW_BITS = 32
ROW_MASK = 2**ROW_BITS - 1


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Return a view of the rows as fixed-width byte strings that sort lexicographically."""
    return matrix.view(f"S{matrix.shape[1]}").ravel()


def common_prefix_lengths(
    matrix: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    length: int,
    known_lcp: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the pairwise LCPs of rows `a` and `b`, capped at `length`. The first `known_lcp` bytes must match."""
    data, width = matrix.ravel(), matrix.shape[1]
    view = sliding_uint64_view(data)
    a = a * width + known_lcp
    b = b * width + known_lcp
    diff_bits = view[a] ^ view[b]
    lcp = known_lcp + (
        np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
    ).astype(np.int64)
    # Most pairs differ within eight bytes. The rest may read past the row's end, which the cap at `length` discards.
    tied = np.flatnonzero(diff_bits == 0)
    offsets = np.arange(8, width)
    differs = data.take(a[tied, None] + offsets, mode="clip") != data.take(
        b[tied, None] + offsets, mode="clip"
    )
    differs[:, -1] = True
    lcp[tied] += differs.argmax(axis=1)
    return np.minimum(lcp, length)


def build_lcp_array(matrix: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Return each row's LCP with its predecessor in `order`, or 0 for the first row."""
    ordered = matrix.take(order, axis=0)
    differs = ordered[:-1] != ordered[1:]
    differs[:, length] = True
    return np.append(0, differs.argmax(axis=1))


def merge_runs(
    matrix: np.ndarray, run_lcps: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by `bounds` using their LCPs. Return the global sort order and its LCP array."""
    splits = _partition_into_lanes(matrix, bounds)
    (n_runs, n_lanes), is_nonempty = splits[:, 1:].shape, splits[:, :-1] < splits[:, 1:]
    depth = (n_runs - 1).bit_length()
    successors = np.append(
        (run_lcps[1:].astype(np.int64) + 1) << ROW_BITS | np.arange(1, len(matrix)), 0
    )
    successors[splits[:, 1:][is_nonempty] - 1] = 0
    leaves = np.repeat(2**depth + np.arange(n_runs), np.diff(bounds))

    def compare_entries(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise winners and losers, with each loser's LCP relative to its winner."""
        winners = np.maximum(a, b)
        losers = np.minimum(a, b)
        tied = np.flatnonzero(((a ^ b) <= ROW_MASK) & (losers > 0))
        rows_a = a[tied] & ROW_MASK
        rows_b = b[tied] & ROW_MASK
        lcp_field = a[tied] >> ROW_BITS
        lcp = common_prefix_lengths(matrix, rows_a, rows_b, length, lcp_field - 1)
        smaller = np.where(matrix[rows_a, lcp] <= matrix[rows_b, lcp], rows_a, rows_b)
        winners[tied], losers[tied] = lcp_field << ROW_BITS | smaller, (
            lcp + 1
        ) << ROW_BITS | (rows_a + rows_b - smaller)
        return winners, losers

    tree, winners = np.zeros((2, 2**depth, n_lanes), np.int64)
    winners[:n_runs] = np.where(is_nonempty, 1 << ROW_BITS | splits[:, :-1], 0)
    for level in reversed(range(depth)):
        results = compare_entries(winners[0::2].ravel(), winners[1::2].ravel())
        winners, tree[2**level : 2 ** (level + 1)] = (
            entries.reshape(-1, n_lanes) for entries in results
        )

    merged = np.empty(len(matrix), np.int64)
    lane_starts = lengths_to_bounds(np.diff(splits).sum(axis=0))[:-1]
    lanes, positions, winners, tree = (
        np.arange(n_lanes),
        lane_starts,
        winners[0],
        tree.ravel(),
    )
    while (is_active := winners > 0).any():
        lanes, positions, winners = (
            lanes[is_active],
            positions[is_active],
            winners[is_active],
        )
        merged[positions], rows = winners, winners & ROW_MASK
        positions, winners, nodes = positions + 1, successors[rows], leaves[rows]
        for level in range(1, depth + 1):
            slots = (nodes >> level) * n_lanes + lanes
            winners, tree[slots] = compare_entries(winners, tree[slots])

    order = merged & ROW_MASK
    lcp = (merged >> ROW_BITS) - 1
    boundaries = lane_starts[lane_starts > 0]
    lcp[boundaries] = common_prefix_lengths(
        matrix, order[boundaries - 1], order[boundaries], length
    )
    return order, lcp


def _partition_into_lanes(matrix: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Range-partition each run, returning the start row of every lane followed by the run's end.

    Duplicate strings are split in the same proportions as in the sample, so a skewed key spans several lanes.
    """
    strings = as_byte_strings(matrix)
    n_lanes = min(max(2 * len(matrix) // len(bounds), 1), MAX_LANES)
    sample = np.sort(
        strings[
            np.random.default_rng(0).integers(
                0, len(matrix), n_lanes * SAMPLES_PER_LANE
            )
        ]
    )
    pivot_ranks = np.arange(1, n_lanes) * SAMPLES_PER_LANE

    def find_equal_ranges(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = sorted_keys.searchsorted(sample[pivot_ranks])
        return starts, sorted_keys.searchsorted(sample[pivot_ranks], "right") - starts

    sample_starts, sample_counts = find_equal_ranges(sample)
    ranges = (find_equal_ranges(strings[start:end]) for start, end in pairwise(bounds))
    offsets = np.array(
        [
            starts + counts * (pivot_ranks - sample_starts) // sample_counts
            for starts, counts in ranges
        ]
    )
    return np.column_stack([bounds[:-1], bounds[:-1, None] + offsets, bounds[1:]])
