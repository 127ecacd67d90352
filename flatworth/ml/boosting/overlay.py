"""Merge consecutive trees into overlays, so each row updates the histograms once per overlay instead of once per tree.

A part is a group of rows that share a leaf in every tree of an overlay. Within a part, the residuals seen by those
trees differ only by constants: the leaf values of the earlier trees. The counts and sums for every leaf can therefore
be derived from the per-part counts and sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from flatworth.ml.boosting.trees import TreeSpec, RowRouter

# A part's histogram costs about as much as aggregating this many rows, and all histograms should fit in the CPU cache.
ROWS_PER_PART = 500
MAX_PARTS = 256


class Overlay(NamedTuple):
    """Consecutive `trees`, with each part's leaf index per tree (`leaves`) and each row's part per block (`parts`)."""

    trees: list[TreeSpec]
    leaves: np.ndarray
    parts: list[np.ndarray]

    @property
    def n_parts(self) -> int:
        return self.leaves.shape[1]

    def over(self, next_overlay: Overlay, max_parts: int) -> Overlay | None:
        """Merge with `next_overlay`, or return None if the number of parts would exceed `max_parts`."""
        if max(self.n_parts, next_overlay.n_parts) > max_parts:
            return None
        is_occupied = np.zeros(self.n_parts * next_overlay.n_parts, bool)
        pair_ids = []
        stride = np.min_scalar_type(len(is_occupied)).type(next_overlay.n_parts)
        for parts, next_parts in zip(self.parts, next_overlay.parts):
            pair_ids.append(parts * stride + next_parts)
            is_occupied[pair_ids[-1].astype(int)] = True
            if np.count_nonzero(is_occupied) > max_parts:
                return None
        parts, next_parts = np.divmod(np.flatnonzero(is_occupied), next_overlay.n_parts)
        dense_ids = (np.cumsum(is_occupied) - 1).astype(np.min_scalar_type(len(parts)))
        leaves = np.vstack([self.leaves[:, parts], next_overlay.leaves[:, next_parts]])
        return Overlay(
            self.trees + next_overlay.trees,
            leaves,
            [dense_ids.take(ids, mode="clip") for ids in pair_ids],
        )

    def as_tree(self) -> TreeSpec:
        """Return a tree with one leaf per part, whose value is the sum of the trees' leaf values.

        A part is open if it belongs to a `counted` leaf of any tree.
        """
        values = np.zeros(self.n_parts)
        is_open = np.zeros(self.n_parts, bool)
        for tree, leaves in zip(self.trees, self.leaves):
            values += tree.values[leaves]
            is_open |= np.equal.outer(tree.counted, leaves).any(axis=0)
        return TreeSpec([], values, np.flatnonzero(is_open).tolist())

    def by_tree(
        self, sums: np.ndarray, open_parts: list[int], n_cells: int
    ) -> Iterator[np.ndarray]:
        """Roll up per-part sums into per-leaf sums, yielding one array per tree.

        `sums` holds the total of each part followed by the cells of the open parts. The outputs use the same layout.
        """
        totals = sums[: self.n_parts]
        cells = sums[self.n_parts :].reshape(-1, n_cells)
        if len(self.trees) == 1:
            yield np.concatenate(
                [
                    totals,
                    cells[np.searchsorted(open_parts, self.trees[0].counted)].ravel(),
                ]
            )
            return
        counts = cells.real.copy()
        prior_predictions = np.zeros(self.n_parts)
        for tree, leaves in zip(self.trees, self.leaves):
            leaf_totals = np.zeros(len(tree.values), complex)
            np.add.at(
                leaf_totals, leaves, totals - 1j * (prior_predictions * totals.real)
            )
            membership = np.equal.outer(tree.counted, leaves[open_parts]).astype(float)
            leaf_cells = (membership @ cells.view(float)).view(complex)
            if prior_predictions.any():
                leaf_cells.imag -= (membership * prior_predictions[open_parts]) @ counts
            yield np.concatenate([leaf_totals, leaf_cells.ravel()])
            prior_predictions += tree.values[leaves]


def build_overlays(
    trees: Sequence[TreeSpec], routers: Sequence[RowRouter]
) -> list[Overlay]:
    """Group the trees, in order, into as few overlays as is worthwhile for the number of rows in `routers`."""
    max_parts = min(
        sum(router.n_rows for router in routers) // ROWS_PER_PART, MAX_PARTS
    )
    overlays = []
    for tree in reversed(trees):
        overlay = Overlay(
            [tree],
            np.arange(len(tree.values))[None],
            [router.leaves(tree) for router in routers],
        )
        if overlays and (merged := overlay.over(overlays[0], max_parts)):
            overlays[0] = merged
        else:
            overlays.insert(0, overlay)
    return overlays
