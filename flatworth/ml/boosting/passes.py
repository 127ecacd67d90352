"""Distributed training passes for gradient boosting. Tasks are stateless and can be retried on any executor.

Transferring a row to Python costs more than processing it, so rows are packed into blocks on the order of ten thousand.
The blocks are an RDD: training takes hundreds of passes, and as a DataFrame query each would be replanned and convert
every array element by element. Tasks store a count and a sum as one complex number, count + sum * i, so that a single
addition updates both.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from flatworth.ml.boosting.bins import HistogramLayout
from flatworth.ml.boosting.overlay import Overlay, build_overlays
from flatworth.ml.boosting.trees import Boosting, TreeStatistics, TreeSpec, RowRouter
from flatworth.runtime import map_partitions

# Sentinel tree index for the count and sum of squared residuals: training rows first, then validation rows.
ERRORS_KEY = -1
# Merging fewer histograms than this is faster than launching another task.
HISTOGRAMS_PER_TASK = 500
# Up to this many cells across all partitions are reduced on the driver, which avoids a shuffle and a second stage.
MAX_FETCHED_CELLS = 300_000
# Number of blocks a task holds in memory at once; they share their overlay histograms.
BLOCKS_PER_CHUNK = 32
# Above this selectivity, estimated from one in `PROBE_STEP` rows, aggregating all rows is faster than filtering first.
MAX_SELECTED_FRACTION = 0.7
PROBE_STEP = 50

TreesByCandidate = Mapping[int, Sequence[TreeSpec]]
# (candidate index, index into that candidate's growing trees)
Key = tuple[int, int]


class Block(NamedTuple):
    """A block of either training or validation (`held_back`) rows, with bins by feature and residuals by candidate."""

    held_back: bool
    bins: list[np.ndarray]
    residuals: Mapping[int, np.ndarray]

    def minus(self, finished: TreesByCandidate) -> Block:
        """Return a block for only the candidates in `finished`, with their trees' predictions subtracted."""
        router = RowRouter(self.bins)
        residuals = {
            candidate: self.remaining(candidate, trees, router)
            for candidate, trees in finished.items()
        }
        return self._replace(residuals=residuals)

    def remaining(
        self, candidate: int, trees: Sequence[TreeSpec], router: RowRouter
    ) -> np.ndarray:
        """Return a copy of a candidate's residuals with the predictions of `trees` subtracted."""
        residuals = self.residuals[candidate].copy()
        for tree in trees:
            residuals -= router.predict(tree)
        return residuals


@dataclass(frozen=True)
class TrainingPass:
    """One pass that computes statistics for the `growing` trees from the residuals of the `finished` trees."""

    layout: HistogramLayout
    settings: Sequence[Boosting]
    finished: TreesByCandidate
    growing: TreesByCandidate

    def run(self, blocks: RDD) -> dict[Key, TreeStatistics]:
        """Aggregate all partitions and return statistics keyed by candidate and tree."""
        n_counted = sum(
            len(tree.counted) for trees in self.growing.values() for tree in trees
        )
        n_histograms = blocks.getNumPartitions() * max(n_counted, 1)
        if n_histograms * self.layout.n_cells <= MAX_FETCHED_CELLS:
            return dict(
                self._choose_cuts(
                    map_partitions(blocks, self._sum).reduceByKeyLocally(np.add).items()
                )
            )
        n_tasks = min(
            1 + n_histograms // HISTOGRAMS_PER_TASK, blocks.context.defaultParallelism
        )
        sums = map_partitions(blocks, self._sum).reduceByKey(np.add, n_tasks)
        return map_partitions(sums, self._choose_cuts).collectAsMap()

    def _sum(self, blocks: Iterable[Block]) -> Iterable[tuple[Key, np.ndarray]]:
        """Aggregate a partition into one array per tree: leaf totals, then the histogram of each `counted` leaf."""
        sums = {
            (candidate, ERRORS_KEY): np.zeros(2, complex) for candidate in self.growing
        }
        for candidate, trees in self.growing.items():
            for tree_idx, tree in enumerate(trees):
                sums[candidate, tree_idx] = self._zeros(tree)
        for chunk in batched(blocks, BLOCKS_PER_CHUNK):
            self._add_blocks(sums, chunk)
        return sums.items()

    def _add_blocks(
        self, sums: Mapping[Key, np.ndarray], blocks: Sequence[Block]
    ) -> None:
        routers = [RowRouter(block.bins) for block in blocks]
        train_routers = [
            router for block, router in zip(blocks, routers) if not block.held_back
        ]
        cells = [self.layout.cells(router.bins) for router in train_routers]
        for candidate, trees in self.growing.items():
            residuals = []
            for block, router in zip(blocks, routers):
                residual = block.remaining(candidate, self.finished[candidate], router)
                sums[candidate, ERRORS_KEY][int(block.held_back)] += complex(
                    len(residual), np.square(residual).sum()
                )
                if not block.held_back:
                    residuals.append(residual)
            by_overlay = (
                self._sum_overlay(overlay, cells, residuals)
                for overlay in build_overlays(trees, train_routers)
            )
            for tree_idx, tree_sums in enumerate(chain.from_iterable(by_overlay)):
                sums[candidate, tree_idx] += tree_sums

    def _sum_overlay(
        self,
        overlay: Overlay,
        cells: Sequence[list[np.ndarray]],
        residuals: Sequence[np.ndarray],
    ) -> Iterable[np.ndarray]:
        """Return the sums for each tree in the overlay, and subtract their predictions from `residuals` in place."""
        tree = overlay.as_tree()
        if (
            residuals
            and np.isin(overlay.parts[0][::PROBE_STEP], tree.open).mean()
            > MAX_SELECTED_FRACTION
        ):
            tree = tree._replace(open=[*range(overlay.n_parts)])
        sums = self._zeros(tree)
        for parts, block_cells, residual in zip(overlay.parts, cells, residuals):
            parts, weights = parts.astype(int), np.empty(len(parts), complex)
            weights.real, weights.imag = 1, residual
            self._add_rows(sums, tree, parts, block_cells, weights)
            residual -= tree.values.take(parts, mode="clip")
        return overlay.by_tree(sums, tree.open, self.layout.n_cells)

    def _zeros(self, tree: TreeSpec) -> np.ndarray:
        return np.zeros(
            len(tree.values) + len(tree.counted) * self.layout.n_cells, complex
        )

    def _add_rows(
        self,
        sums: np.ndarray,
        tree: TreeSpec,
        leaves: np.ndarray,
        cells: list[np.ndarray],
        weights: np.ndarray,
    ) -> None:
        """Accumulate a block's rows into the leaf totals and into the cells of the `counted` leaves."""
        n_leaves, counted = len(tree.values), tree.counted
        if len(counted) < n_leaves:
            np.add.at(sums, leaves, weights)
            leaf_offsets = np.full(n_leaves, -1)
            leaf_offsets[counted] = self.layout.n_cells * np.arange(len(counted))
            offsets = leaf_offsets.take(leaves, mode="clip")
            selected_rows = np.flatnonzero(offsets >= 0)
            offsets, weights, *cells = (
                array.take(selected_rows, mode="clip")
                for array in (offsets, weights, *cells)
            )
        else:
            offsets = leaves * self.layout.n_cells
        offsets = offsets.astype(np.min_scalar_type(len(sums)))
        for start, bundle_cells in zip(self.layout.first_cells, cells):
            np.add.at(sums[n_leaves + start :], offsets + bundle_cells, weights)
        if len(counted) == n_leaves:
            first_bundle_size = math.prod(self.layout.bundles[0].values())
            sums[:n_leaves] = (
                sums[n_leaves:].reshape(n_leaves, -1)[:, :first_bundle_size].sum(axis=1)
            )

    def _choose_cuts(
        self, sums: Iterable[tuple[Key, np.ndarray]]
    ) -> Iterable[tuple[Key, TreeStatistics]]:
        for (candidate, tree_idx), tree_sums in sums:
            if tree_idx == ERRORS_KEY:
                yield (candidate, tree_idx), TreeStatistics(tree_sums.tolist(), [], [])
                continue
            tree = self.growing[candidate][tree_idx]
            settings = self.settings[candidate]
            totals, cells = np.split(tree_sums, [len(tree.values)])
            histograms = self._open_histograms(tree, cells)
            splits, right = self._best_cuts(histograms, settings)
            to_cache = histograms if settings.overlap == 1 else ()
            yield (candidate, tree_idx), TreeStatistics(
                totals.tolist(), splits.tolist(), right.tolist(), to_cache
            )

    def _open_histograms(self, tree: TreeSpec, cells: np.ndarray) -> np.ndarray:
        histograms = self.layout.histograms(cells.reshape(-1, self.layout.n_cells))
        if not tree.rests:
            return histograms
        by_leaf = dict(zip(tree.counted, histograms))
        by_leaf |= {
            leaf: parent_histogram - by_leaf[sibling]
            for leaf, sibling, parent_histogram in tree.rests
        }
        return np.array([by_leaf[leaf] for leaf in tree.open])

    def _best_cuts(
        self, histograms: np.ndarray, settings: Boosting
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's best split position and right-child total; the total is zero if no split is valid."""
        right = self.layout.split_off(histograms)
        left = histograms[:, : self.layout.sizes[0]].sum(axis=1, keepdims=True) - right
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = right.imag**2 / (right.real + settings.l2) + left.imag**2 / (
                left.real + settings.l2
            )
        is_valid = np.minimum(right.real, left.real) >= settings.min_leaf_rows
        best = np.arange(len(histograms)), np.where(is_valid, scores, -np.inf).argmax(
            axis=1
        )
        return best[1], right[best] * is_valid[best]
