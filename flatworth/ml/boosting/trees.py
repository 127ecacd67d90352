"""Leaf-wise (best-first) tree growth.

Consecutive trees are pipelined: while one chooses its third level, the next chooses its second and the
one after that its first, each using the residuals of the earlier trees in their current state.
A tree's leaf values are finalized only after all earlier trees are, so they exactly match those of
standard boosting for the same splits, and the training error never increases.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flatworth.ml.boosting.bins import HistogramLayout

# Maximum number of splits for which a `RowRouter` caches a bitmask (one bit per row).
MAX_CACHED_SPLITS = 512


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared error loss and leaf-wise growth.

    If `patience` is set, training stops early once that many consecutive trees fail to improve the validation error.
    Up to `overlap` trees grow at a time; with 1, trees are grown sequentially.
    """

    learning_rate: float = 0.1
    rounds: int = 100
    max_leaves: int = 31
    min_leaf_rows: int = 20
    l2: float = 0.0
    max_depth: int = 30
    patience: int | None = None
    overlap: int = 20

    def __post_init__(self) -> None:
        counts = (
            self.rounds,
            self.max_leaves,
            self.min_leaf_rows,
            self.max_depth,
            self.overlap,
        )
        if min(counts) < 1 or self.l2 < 0 or not 0 < self.learning_rate <= 1:
            raise ValueError(f"settings out of range: {self}")


class TreeSpec(NamedTuple):
    """The tree representation sent to tasks: splits, leaf values and the `open` leaves that need a histogram.

    A split is (leaf, feature, bin); split i moves the right-child rows of that leaf into leaf i + 1.
    `rests` holds (leaf, sibling, parent histogram) for histogram subtraction: leaf = parent - sibling.
    """

    splits: Sequence[Sequence[int]]
    values: np.ndarray
    open: list[int]
    rests: Sequence[tuple[int, int, np.ndarray]] = ()

    @property
    def counted(self) -> list[int]:
        """The open leaves whose histograms must be aggregated from rows rather than derived by subtraction."""
        return sorted({*self.open} - {leaf for leaf, _, _ in self.rests})

    def leaf_numbers(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's leaf index, given one array of bin indices per feature."""
        return RowRouter(bins).leaves(self).astype(int)

    def predict(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's leaf value."""
        return RowRouter(bins).predict(self)


class RowRouter:
    """Routes rows to tree leaves using bitmasks. `bins` has one array per feature, with the categorical feature last.

    Trees share many splits, so split masks are cached to avoid evaluating them again.
    """

    def __init__(self, bins: Sequence[np.ndarray]) -> None:
        self.bins, self.n_rows = bins, len(bins[0])
        self._known: dict[tuple[int, int], np.ndarray] = {}

    def leaves(self, tree: TreeSpec) -> np.ndarray:
        """Return each row's leaf index, using the smallest dtype that fits."""
        masks = np.empty((len(tree.splits) + 1, math.ceil(self.n_rows / 8)), np.uint8)
        masks[0], leaf_masks = 255, [*masks]
        for right_mask, (leaf, feature, bin_idx) in zip(leaf_masks[1:], tree.splits):
            leaf_masks[leaf] ^= np.bitwise_and(
                leaf_masks[leaf], self._moves(feature, bin_idx), right_mask
            )
        leaves = np.zeros(self.n_rows, np.min_scalar_type(len(tree.splits)))
        # Leaves in the upper half have the top index bit set. OR their masks into the lower half to get the next bit.
        for bit in reversed(range(len(tree.splits).bit_length())):
            masks, upper_masks = masks[: 2**bit], masks[2**bit :]
            leaves += leaves
            leaves |= np.unpackbits(
                np.bitwise_or.reduce(upper_masks), count=self.n_rows
            )
            masks[: len(upper_masks)] |= upper_masks
        return leaves

    def predict(self, tree: TreeSpec) -> np.ndarray:
        """Return each row's leaf value."""
        return tree.values.take(self.leaves(tree), mode="clip")

    def _moves(self, feature: int, bin_idx: int) -> np.ndarray:
        if (mask := self._known.get((feature, bin_idx))) is None:
            feature_bins = self.bins[feature]
            mask = np.packbits(
                feature_bins == bin_idx
                if feature == len(self.bins) - 1
                else feature_bins > bin_idx
            )
            if len(self._known) < MAX_CACHED_SPLITS:
                self._known[feature, bin_idx] = mask
        return mask


class TreeStatistics(NamedTuple):
    """A tree's statistics from one pass: leaf `totals`, and each open leaf's best split and right-child total.

    `cuts` holds the split positions and `moved` the right-child totals. Totals are encoded as
    count + sum of residuals * i. The open leaves' `histograms` are included only when trees grow sequentially,
    because otherwise the residuals change before the next pass.
    """

    totals: list[complex]
    cuts: list[int]
    moved: list[complex]
    histograms: Sequence[np.ndarray] = ()


class EnsembleErrors(NamedTuple):
    """An ensemble's training RMSE and, if there are validation rows, its validation RMSE."""

    n_fit: int
    n_valid: int
    fit_rmse: float
    valid_rmse: float | None


@dataclass(eq=False)
class Node:
    """A tree node with its row count (`rows`), residual sum (`total`) and, once evaluated, its best split."""

    depth: int
    rows: float
    total: float
    examined: bool = False
    gain: float = 0.0
    cut: tuple[int, int] | None = None
    children: tuple[Node, ...] = ()
    histogram: np.ndarray | None = None


class Tree:
    """A tree that grows by one level per call to `absorb`."""

    def __init__(self, settings: Boosting, n_rows: int, unit: float) -> None:
        self.settings, self.unit = settings, unit
        self.root = Node(0, n_rows, 0.0)
        self._apply_best_cuts()

    def absorb(self, stats: TreeStatistics, layout: HistogramLayout) -> None:
        """Update the tree with the statistics from a training pass."""
        for leaf, total in zip(self.leaves, stats.totals, strict=True):
            leaf.total = total.imag
        for branch in reversed(self.branches):
            branch.total = branch.children[0].total + branch.children[1].total
        for leaf_idx, position, right_total in zip(
            self.outline.open, stats.cuts, stats.moved, strict=True
        ):
            self._examine(self.leaves[leaf_idx], layout.cut_at(position), right_total)
        for leaf_idx, histogram in zip(self.outline.open, stats.histograms):
            self.leaves[leaf_idx].histogram = histogram
        self._apply_best_cuts()

    def _examine(
        self, node: Node, split: tuple[int, int], right_total: complex
    ) -> None:
        node.examined = True
        if right_total.real:
            right = Node(node.depth + 1, right_total.real, right_total.imag)
            left = Node(
                node.depth + 1, node.rows - right.rows, node.total - right.total
            )
            parent_score, *child_scores = (
                n.total**2 / (n.rows + self.settings.l2) for n in (node, right, left)
            )
            node.gain, node.cut, node.children = (
                sum(child_scores) - parent_score,
                split,
                (left, right),
            )

    def _apply_best_cuts(self) -> None:
        """Rebuild the tree from the root, so that a deeper split with higher gain can replace a weaker one."""
        settings = self.settings
        self.leaves, self.branches, splits, gains = (
            [self.root],
            [],
            [],
            [self.root.gain],
        )
        while len(gains) < settings.max_leaves and (gain := max(gains)) > 0:
            leaf_idx = gains.index(gain)
            branch = self.leaves[leaf_idx]
            left, right = branch.children
            self.branches.append(branch)
            splits.append((leaf_idx, *branch.cut))
            self.leaves[leaf_idx], gains[leaf_idx] = left, left.gain
            self.leaves.append(right)
            gains.append(right.gain)

        open_leaves = [
            leaf_idx
            for leaf_idx, leaf in enumerate(self.leaves)
            if not leaf.examined
            and leaf.depth < settings.max_depth
            and leaf.rows >= 2 * settings.min_leaf_rows
        ]
        means = np.array(
            [leaf.total / (leaf.rows + settings.l2) for leaf in self.leaves]
        )
        values = np.trunc(settings.learning_rate * means / self.unit) * self.unit
        self.outline = TreeSpec(splits, values, open_leaves, self._rests(open_leaves))

    def _rests(self, open_leaves: Sequence[int]) -> list[tuple[int, int, np.ndarray]]:
        leaf_indices = {self.leaves[leaf_idx]: leaf_idx for leaf_idx in open_leaves}
        subtractions = []
        for branch in self.branches:
            if branch.histogram is not None and all(
                child in leaf_indices for child in branch.children
            ):
                smaller, larger = sorted(branch.children, key=lambda child: child.rows)
                subtractions.append(
                    (leaf_indices[larger], leaf_indices[smaller], branch.histogram)
                )
        return subtractions


class Ensemble:
    """Training state of one candidate: its `finished` and `growing` trees, and its `errors` after 0, 1, ... trees."""

    def __init__(self, settings: Boosting, n_rows: int, unit: float) -> None:
        self.settings = settings
        self.n_rows = n_rows
        self.unit = unit
        self.finished: list[TreeSpec] = []
        self.growing = [Tree(settings, n_rows, unit)]
        self.errors: list[EnsembleErrors] = []
        self.seconds = 0.0

    @property
    def is_complete(self) -> bool:
        """Whether no further training pass is needed."""
        return not self.growing and len(self.errors) > len(self.finished)

    def absorb(
        self,
        error_sums: Sequence[complex],
        stats: Sequence[TreeStatistics],
        layout: HistogramLayout,
    ) -> None:
        """Apply the results of a pass: the finished trees' squared error sums and each growing tree's statistics."""
        if len(self.errors) == len(self.finished):
            (n_fit, n_valid), (fit_sse, valid_sse) = np.real(error_sums), np.imag(
                error_sums
            )
            valid_rmse = math.sqrt(valid_sse / n_valid) if n_valid else None
            self.errors.append(
                EnsembleErrors(
                    int(n_fit), int(n_valid), math.sqrt(fit_sse / n_fit), valid_rmse
                )
            )
        if should_stop_early(
            [metrics.valid_rmse for metrics in self.errors], self.settings.patience
        ):
            self.growing = []
            return

        for tree, tree_stats in zip(self.growing, stats, strict=True):
            tree.absorb(tree_stats, layout)
        if self.growing and not self.growing[0].outline.open:
            self.finished.append(self.growing.pop(0).outline)
        if len(self.growing) < min(
            self.settings.overlap, self.settings.rounds - len(self.finished)
        ):
            self.growing.append(Tree(self.settings, self.n_rows, self.unit))


def should_stop_early(errors: Sequence[float | None], patience: int | None) -> bool:
    """Return True if none of the last `patience` errors improves on the error just before them."""
    if patience is None or len(errors) <= patience or None in errors:
        return False
    return min(errors[-patience:]) >= errors[-patience - 1]
