"""Level-wise training and traversal of subtrees within a task, vectorized across all subtrees.

A node's `step` is the offset to its left child, and the right child comes next. A row goes right if its bin for
`feature` is in [`low`, `high`]. A leaf has a step of 0 and an empty range. As in boosting, weights and totals are
complex numbers: row count + label sum * i.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from flatworth.ml.boosting.bins import HistogramLayout

NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("low", "<i4"),
        ("high", "<i4"),
        ("step", "<i4"),
        ("value", "<f8"),
    ]
)
# Above this many histogram cells per row, sorting the rows is faster than scanning every cell.
CELLS_PER_ROW = 4
# A level uses dense histograms as long as their bin count is within these per-row and total limits.
KEPT_BINS_PER_ROW = 8
MAX_CACHED_BINS = 1_000_000
# Evaluate splits for this many nodes at a time so that the working set fits in the CPU cache.
NODE_BATCH_SIZE = 48


def make_leaf_nodes(values: np.ndarray) -> np.ndarray:
    """Create one leaf node per value."""
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["low"], nodes["value"] = 1, values
    return nodes


def grow_subtrees(
    bins: np.ndarray,
    sizes: Sequence[int],
    weights: np.ndarray,
    node_ids: np.ndarray,
    depths: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Grow one subtree per depth limit in `depths` and return all nodes, roots first.

    `node_ids` maps each row to the root of its subtree.
    """
    totals = _sum_by_index(node_ids, weights, len(depths))
    levels = []
    layout, histograms = HistogramLayout(sizes), None
    cells, use_dense = layout.cells(bins), True
    while len(totals):
        level = make_leaf_nodes(totals.imag / totals.real)
        levels.append(level)
        is_splittable = (depths > 0) & (totals.real >= 2 * min_rows)
        if not is_splittable.any():
            break
        use_dense &= len(level) * sum(sizes) <= min(
            KEPT_BINS_PER_ROW * len(node_ids), MAX_CACHED_BINS
        )
        min_child_rows = np.where(is_splittable, min_rows, np.inf)
        if use_dense:
            histograms = _build_histograms(
                layout, cells, weights, node_ids, totals, histograms
            )
            right_totals = _find_splits_from_histograms(
                level, layout, histograms, totals, min_child_rows
            )
            histograms = histograms[right_totals.real > 0]
        else:
            right_totals, cells = (
                _choose_cuts(
                    level, bins, sizes, weights, node_ids, totals, min_child_rows
                ),
                [],
            )
        split_ids = np.flatnonzero(right_totals.real)
        level["step"][split_ids] = (
            len(level) + 2 * np.arange(len(split_ids)) - split_ids
        )
        totals = np.column_stack(
            [totals[split_ids] - right_totals[split_ids], right_totals[split_ids]]
        ).ravel()
        depths = depths[split_ids].repeat(2) - 1
        if not depths.any():
            continue
        node_ids = _advance_to_children(
            _unpack_node_fields(level), bins, node_ids
        ) - len(level)
        if len(split_ids) < len(level):
            active_rows = np.flatnonzero(node_ids >= 0)
            bins = bins.take(active_rows, axis=1)
            weights = weights[active_rows]
            node_ids = node_ids[active_rows]
            cells = [bundle.take(active_rows) for bundle in cells]
    return np.concatenate(levels)


def predict_leaf_values(
    nodes: np.ndarray, bins: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    """Route each row from its starting node in `node_ids` to a leaf and return that leaf's value."""
    fields = _unpack_node_fields(nodes)
    while not np.array_equal(
        next_ids := _advance_to_children(fields, bins, node_ids), node_ids
    ):
        node_ids = next_ids
    return nodes["value"][node_ids]


def _unpack_node_fields(nodes: np.ndarray) -> list[np.ndarray]:
    return [
        nodes["feature"].astype(int),
        *(nodes[name].copy() for name in ("low", "high", "step")),
    ]


def _advance_to_children(
    fields: Sequence[np.ndarray], bins: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    features, lows, highs, steps = (
        field.take(node_ids, mode="clip") for field in fields
    )
    row_bins = bins.take(features * len(node_ids) + np.arange(len(node_ids)))
    return node_ids + steps + ((lows <= row_bins) & (row_bins <= highs))


def _build_histograms(
    layout: HistogramLayout,
    cells: Sequence[np.ndarray],
    weights: np.ndarray,
    node_ids: np.ndarray,
    totals: np.ndarray,
    parent_histograms: np.ndarray | None,
) -> np.ndarray:
    """Build each node's histogram. Only the smaller sibling is aggregated; the other uses histogram subtraction."""
    n_aggregated = len(totals)
    if parent_histograms is not None:
        n_aggregated = len(parent_histograms)
        is_smaller = np.zeros(len(totals), bool)
        smaller_ids = 2 * np.arange(n_aggregated) + totals.real.reshape(-1, 2).argmin(
            axis=1
        )
        is_smaller[smaller_ids] = True
        row_indices = np.flatnonzero(is_smaller.take(node_ids, mode="clip"))
        node_ids, weights, *cells = (
            column.take(row_indices, mode="clip")
            for column in (node_ids, weights, *cells)
        )
        node_ids >>= 1
    sums = np.zeros(n_aggregated * layout.n_cells, complex)
    offsets = node_ids * layout.n_cells
    for start, bundle in zip(layout.first_cells, cells):
        np.add.at(sums[start:], offsets + bundle, weights)
    aggregated = layout.histograms(sums.reshape(n_aggregated, -1))
    if parent_histograms is None:
        return aggregated
    histograms = np.empty((len(totals), aggregated.shape[1]), complex)
    histograms[smaller_ids], histograms[smaller_ids ^ 1] = (
        aggregated,
        parent_histograms - aggregated,
    )
    return histograms


def _find_splits_from_histograms(
    level: np.ndarray,
    layout: HistogramLayout,
    histograms: np.ndarray,
    totals: np.ndarray,
    min_rows: np.ndarray,
) -> np.ndarray:
    """Set each node's best split and return the right-child totals, like `_choose_cuts` but from dense histograms."""
    features = np.repeat(np.arange(len(layout.sizes)), layout.sizes)
    category_start = layout.starts[-1]
    best_bins = np.zeros(len(level), int)
    best_right = np.zeros(len(level), complex)
    for start in range(0, len(level), NODE_BATCH_SIZE):
        batch = slice(start, start + NODE_BATCH_SIZE)
        parent = totals[batch, None]
        left = histograms[batch].copy()
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum between features.
        left[:, layout.starts[1:]] -= parent
        np.cumsum(left, axis=1, out=left)
        left[:, category_start:] = parent - histograms[batch, category_start:]
        right = parent - left
        gains = _compute_split_gains(left, right) * (
            np.minimum(left.real, right.real) >= min_rows[batch, None]
        )
        best = np.arange(len(gains)), gains.argmax(axis=1)
        best_bins[batch], best_right[batch] = best[1], np.where(
            gains[best] > 0, right[best], 0
        )
    split_ids = np.flatnonzero(best_right.real)
    split_features = features[best_bins[split_ids]]
    is_categorical = best_bins[split_ids] >= category_start
    split_bins = best_bins[split_ids] - np.take(layout.starts, split_features)
    level["feature"][split_ids], level["low"][split_ids] = split_features, np.where(
        is_categorical, split_bins, split_bins + 1
    )
    level["high"][split_ids] = np.where(
        is_categorical, split_bins, np.take(layout.sizes, split_features)
    )
    return best_right


def _choose_cuts(
    level: np.ndarray,
    bins: np.ndarray,
    sizes: Sequence[int],
    weights: np.ndarray,
    node_ids: np.ndarray,
    totals: np.ndarray,
    min_rows: np.ndarray,
) -> np.ndarray:
    """Assign each node the split that most reduces its squared error, if any, and return the right-child totals."""
    best_gains = np.zeros(len(level))
    best_right = np.zeros(len(level), complex)
    offsets = np.cumsum(totals) - totals
    for feature, (feature_bins, n_bins) in enumerate(zip(bins, sizes)):
        cells, sums = _aggregate_nonempty_cells(
            node_ids * n_bins + feature_bins, weights, len(level) * n_bins
        )
        cell_nodes = cells // n_bins
        is_categorical = feature == len(sizes) - 1
        parent = totals[cell_nodes]
        left = (
            parent - sums if is_categorical else np.cumsum(sums) - offsets[cell_nodes]
        )
        right = parent - left
        gains = _compute_split_gains(left, right)
        improved = np.flatnonzero(
            (gains > best_gains[cell_nodes])
            & (np.minimum(left.real, right.real) >= min_rows[cell_nodes])
        )
        np.maximum.at(best_gains, cell_nodes[improved], gains[improved])
        tied = improved[gains[improved] == best_gains[cell_nodes[improved]]]
        best = tied[np.diff(cell_nodes[tied], prepend=-1) > 0]
        split_ids = cell_nodes[best]
        split_bins = cells[best] % n_bins
        level["feature"][split_ids], best_right[split_ids] = feature, right[best]
        level["low"][split_ids], level["high"][split_ids] = (
            (split_bins, split_bins) if is_categorical else (split_bins + 1, n_bins)
        )
    return best_right


def _compute_split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each split's reduction in squared error, multiplied by its node's row count."""
    return (left.imag * right.real - right.imag * left.real) ** 2 / np.maximum(
        left.real * right.real, 1
    )


def _aggregate_nonempty_cells(
    cells: np.ndarray, weights: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of the non-empty cells and their summed weights."""
    if n_cells > CELLS_PER_ROW * len(cells):
        nonempty, inverse = np.unique(cells, return_inverse=True)
        return nonempty, _sum_by_index(inverse, weights, len(nonempty))
    sums = _sum_by_index(cells, weights, n_cells)
    nonempty = np.flatnonzero(sums.real > 0)
    return nonempty, sums[nonempty]


def _sum_by_index(indices: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, complex)
    np.add.at(sums, indices, weights)
    return sums
