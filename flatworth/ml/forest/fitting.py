"""Distributed random forest training: fit top trees from histograms, then shuffle rows to per-task subtree fits."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flatworth.functions.arrays import to_binary_array
from flatworth.ml.boosting.bins import (
    BATCHES_PER_BLOCK,
    PACKED_SCHEMA,
    Bins,
    HistogramLayout,
    fit_bins,
    pack_bins,
    unpack_bins,
)
from flatworth.ml.boosting.fitting import (
    MIN_PARTITION_ROWS,
    MIN_PARTITIONS,
    quantization_step,
)
from flatworth.ml.boosting.passes import Key, TrainingPass
from flatworth.ml.boosting.trees import (
    Boosting,
    TreeStatistics,
    TreeSpec,
    RowRouter,
    Tree,
)
from flatworth.ml.forest.model import ForestModel
from flatworth.ml.forest.subtrees import (
    make_leaf_nodes,
    predict_leaf_values,
    grow_subtrees,
)
from flatworth.ml.preprocessing import LABEL, PREDICTION, Preprocessing
from flatworth.runtime import (
    Batches,
    checkpoint,
    map_batches,
    map_partitions,
    choose_partition_count,
)

BLOCKS_SCHEMA = f"held_back binary, labels binary, draws binary, {PACKED_SCHEMA}"
MAX_SUBTREE_ROWS = 400_000
# Split trees into subtrees even on small datasets, so that training still runs in parallel.
MIN_SUBTREES = 8
PREDICTIONS_PER_ROW = 10_000
NO_REGION = -1


class ForestLimits(Protocol):
    """Forest hyperparameters: the number of trees, their size limits, and the bins per numeric feature."""

    trees: int
    max_depth: int
    min_leaf_rows: int
    bins: int


class BinnedBlock(NamedTuple):
    """A columnar block of rows. `draws` is a unique 64-bit hash per row, and `bins` has shape (features, rows)."""

    held_back: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, row: Row) -> BinnedBlock:
        """Deserialize a block from a Spark row."""
        buffers = (row.held_back, bool), (row.labels, float), (row.draws, np.uint64)
        return cls(
            *(np.frombuffer(buffer, dtype) for buffer, dtype in buffers),
            np.array(unpack_bins(row)),
        )

    def take(self, indices: np.ndarray) -> BinnedBlock:
        """Return the rows at the given indices."""
        return BinnedBlock(*(column.take(indices, axis=-1) for column in self))


@dataclass(frozen=True)
class BootstrapSampler:
    """Bootstrap sampler that is deterministic across tasks.

    Labels are centered on `baseline` and quantized to multiples of `unit` so that their sums are exact.
    """

    baseline: float
    unit: float

    def counts(self, block: BinnedBlock, tree: int) -> np.ndarray:
        """Return each row's count in the tree's bootstrap sample. The caller must exclude holdout rows."""
        return _poisson_counts().take(
            (block.draws * _hash_multiplier(tree) >> 48).view(int), mode="clip"
        )

    def weights(self, block: BinnedBlock, tree: int) -> np.ndarray:
        """Return each row's complex weight for the tree: bootstrap count * (1 + label * i), or 0 for holdout rows."""
        counts = self.counts(block, tree) * ~block.held_back
        weights = counts.astype(complex)
        weights.imag = counts * self.whole(block.labels - self.baseline)
        return weights

    def whole(self, values: np.ndarray) -> np.ndarray:
        """Quantize centered values, rounding toward the baseline so that predictions stay within the label range."""
        return np.trunc(values / self.unit) * self.unit


@dataclass(frozen=True)
class LeafPartitioner:
    """Partitions rows by top-tree leaf and grows the subtrees in each of `count` partitions.

    For each leaf of the trees in `tops`, `by_leaf` holds its partition ID and `depths` its remaining depth.
    """

    tops: Sequence[TreeSpec]
    by_leaf: Sequence[np.ndarray]
    depths: Sequence[np.ndarray]
    count: int
    sizes: Sequence[int]
    min_leaf_rows: int
    bootstrap: BootstrapSampler

    def deal(self, block: BinnedBlock) -> Iterator[tuple[int, BinnedBlock]]:
        """Yield (partition ID, rows) pairs with the rows of the block that each partition needs for any tree."""
        is_needed = np.zeros((self.count + 1, len(block.labels)), bool)
        row_indices = np.arange(len(block.labels))
        router = RowRouter(block.bins)
        for top, partition_ids in zip(self.tops, self.by_leaf):
            is_needed.ravel()[
                (partition_ids * len(row_indices)).take(router.leaves(top), mode="clip")
                + row_indices
            ] = True
        for partition_id in np.flatnonzero(is_needed[:NO_REGION].any(axis=1)).tolist():
            yield partition_id, block.take(np.flatnonzero(is_needed[partition_id]))

    def grow(
        self, partition_id: int, block: BinnedBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Grow a partition's subtrees, yielding (tree index, leaf IDs, subtree nodes) per tree with leaves in it."""
        for tree, partition_ids in enumerate(self.by_leaf):
            if len(leaves := np.flatnonzero(partition_ids == partition_id)):
                roots = self._roots(tree, leaves, block)
                in_bag = np.flatnonzero(
                    (roots >= 0)
                    & (self.bootstrap.counts(block, tree) > 0)
                    & ~block.held_back
                )
                sample = block.take(in_bag)
                depths = self.depths[tree][leaves]
                weights = self.bootstrap.weights(sample, tree)
                nodes = grow_subtrees(
                    sample.bins,
                    self.sizes,
                    weights,
                    roots[in_bag],
                    depths,
                    self.min_leaf_rows,
                )
                nodes["value"] = self.bootstrap.whole(nodes["value"])
                yield tree, leaves, nodes

    def predict_by_subtrees(
        self, partition_id: int, block: BinnedBlock
    ) -> Iterator[tuple]:
        """Sum the subtree predictions for a partition's holdout rows, releasing each subtree after scoring."""
        holdout = block.take(np.flatnonzero(block.held_back))
        sums = np.zeros(len(holdout.labels))
        for tree, leaves, nodes in self.grow(partition_id, block):
            roots = self._roots(tree, leaves, holdout)
            matched = np.flatnonzero(roots >= 0)
            sums[matched] += predict_leaf_values(
                nodes, holdout.bins.take(matched, axis=1), roots[matched]
            )
        return _iter_prediction_chunks(holdout, sums)

    def predict_by_tops(self, block: BinnedBlock) -> Iterator[tuple]:
        """Sum the predictions for a block's holdout rows from the top-tree leaves that have no subtree."""
        holdout = block.take(np.flatnonzero(block.held_back))
        masked_tops = (
            top._replace(values=top.values * (ids == NO_REGION))
            for top, ids in zip(self.tops, self.by_leaf)
        )
        return _iter_prediction_chunks(
            holdout, sum(top.predict(holdout.bins) for top in masked_tops)
        )

    def _roots(self, tree: int, leaves: np.ndarray, block: BinnedBlock) -> np.ndarray:
        roots = np.full(len(self.by_leaf[tree]), -1)
        roots[leaves] = np.arange(len(leaves))
        return self.tops[tree]._replace(values=roots).predict(block.bins)


@dataclass(frozen=True)
class PartialForest:
    """A forest with only its top trees fitted, plus the binned `blocks` needed to grow the subtrees."""

    bins: Bins
    regions: LeafPartitioner
    blocks: DataFrame

    def model(self) -> PipelineModel:
        """Grow and collect the subtrees, returning a model that accepts the raw feature columns."""
        tops = self.regions.tops
        chunks = [[make_leaf_nodes(top.values)] for top in tops]
        for tree, leaves, nodes in self.map_regions(self.regions.grow).collect():
            chunks[tree][0]["step"][leaves] = (
                sum(map(len, chunks[tree])) + np.arange(len(leaves)) - leaves
            )
            chunks[tree].append(nodes)
        trees = [*zip(tops, map(np.concatenate, chunks))]
        return PipelineModel(
            [ForestModel.of(self.bins, self.regions.bootstrap.baseline, trees)]
        )

    def held_back_predictions(self) -> DataFrame:
        """Return `label` and `prediction` for every holdout row, without collecting subtrees to the driver."""
        partitioner = self.regions
        sums_rdd = self.map_regions(partitioner.predict_by_subtrees) + _read_blocks(
            self.blocks
        ).flatMap(partitioner.predict_by_tops)
        schema = f"draw array<bigint>, {LABEL} array<double>, part array<double>"
        sums_df = self.blocks.sparkSession.createDataFrame(
            sums_rdd, schema, verifySchema=False
        )
        mean = (
            partitioner.bootstrap.baseline + F.sum("part") / len(partitioner.tops)
        ).alias(PREDICTION)
        return (
            sums_df.select(F.inline(F.arrays_zip(*sums_df.columns)))
            .groupBy("draw", LABEL)
            .agg(mean)
            .drop("draw")
        )

    def map_regions(self, func: Callable[[int, BinnedBlock], Iterable]) -> RDD:
        """Shuffle rows to their leaf partitions and apply `func(partition_id, block)` in one task per partition."""

        def process_partition(records: Iterable[tuple[int, BinnedBlock]]) -> Iterable:
            if not (pairs := list(records)):
                return ()
            columns = zip(*(block for _, block in pairs))
            return func(
                pairs[0][0],
                BinnedBlock(*(np.concatenate(column, axis=-1) for column in columns)),
            )

        shuffled_rdd = (
            _read_blocks(self.blocks)
            .flatMap(self.regions.deal)
            .partitionBy(max(self.regions.count, 1), int)
        )
        return map_partitions(shuffled_rdd, process_partition)


def fit_top_trees(
    df: DataFrame,
    preprocessing: Preprocessing,
    limits: ForestLimits,
    seed: int,
    is_holdout: Column | bool = False,
    side_by_side: int = 1,
) -> PartialForest:
    """Fit the top levels of each tree on the non-holdout rows, which `preprocessing` must have been fitted on.

    Rows are partitioned by key and sorted before their hashes are assigned, which makes the fit reproducible.
    """
    preprocessing.require_rows()
    spark = df.sparkSession
    spec = preprocessing.spec
    is_holdout = F.lit(is_holdout)
    bins = fit_bins(df.filter(~is_holdout), preprocessing, limits.bins)
    n_rows = preprocessing.n_rows

    def to_blocks(batches: Batches) -> Batches:
        for batch in map(pa.concat_batches, batched(batches, BATCHES_PER_BLOCK)):
            columns = {
                name: to_binary_array(np.array(batch[name]))
                for name in ("held_back", "labels", "draws")
            }
            yield pa.record_batch(
                columns
                | pack_bins(bins.of_features(batch["numbers"], batch["category"]))
            )

    n_partitions = max(
        choose_partition_count(spark, n_rows, MIN_PARTITION_ROWS, side_by_side),
        MIN_PARTITIONS,
    )
    sorted_df = df.repartition(n_partitions, spec.key).sortWithinPartitions(
        spec.key, spec.label, *spec.features
    )
    # For a fixed seed, xxhash64 is collision-free on 64-bit integers.
    row_hash = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    input_df = sorted_df.select(
        is_holdout, F.col(spec.label).cast("double"), row_hash, *bins.inputs()
    )
    renamed_df = input_df.toDF("held_back", "labels", "draws", "numbers", "category")
    blocks_df = checkpoint(map_batches(renamed_df, to_blocks, BLOCKS_SCHEMA))

    bootstrap = BootstrapSampler(
        preprocessing.label.mean, quantization_step(preprocessing.label)
    )
    layout = bins.layout()
    max_subtree_rows = min(math.ceil(n_rows / MIN_SUBTREES), MAX_SUBTREE_ROWS)
    settings = Boosting(
        1.0,
        max_leaves=n_rows,
        min_leaf_rows=limits.min_leaf_rows,
        max_depth=limits.max_depth,
    )
    builders = [
        _TopTreeBuilder(settings, n_rows, bootstrap.unit, max_subtree_rows)
        for _ in range(limits.trees)
    ]
    while growing := {
        tree: [builder.outline]
        for tree, builder in enumerate(builders)
        if builder.outline.open
    }:
        stats = _BootstrapPass(
            layout, [settings] * len(builders), {}, growing, bootstrap
        ).run(_read_blocks(blocks_df))
        for tree in growing:
            builders[tree].absorb(stats[tree, 0], layout)

    leaf_partitions, n_leaf_partitions = _assign_leaf_partitions(
        _read_blocks(blocks_df), builders, max_subtree_rows
    )
    depths = [
        np.array([limits.max_depth - leaf.depth for leaf in builder.leaves])
        for builder in builders
    ]
    tops = [builder.outline for builder in builders]
    partitioner = LeafPartitioner(
        tops,
        leaf_partitions,
        depths,
        n_leaf_partitions,
        layout.sizes,
        limits.min_leaf_rows,
        bootstrap,
    )
    return PartialForest(bins, partitioner, blocks_df)


class _TopTreeBuilder(Tree):
    """Builds a top tree, deferring splittable leaves with at most `most_rows` rows to the `waiting` list."""

    def __init__(
        self, settings: Boosting, n_rows: int, unit: float, max_subtree_rows: int
    ) -> None:
        super().__init__(settings, n_rows, unit)
        self.most_rows = max_subtree_rows
        self.waiting = []

    def absorb(self, stats: TreeStatistics, layout: HistogramLayout) -> None:
        self.root.rows = sum(stats.totals).real
        super().absorb(stats, layout)
        self.waiting = [
            leaf
            for leaf in self.outline.open
            if self.leaves[leaf].rows <= self.most_rows
        ]
        self.outline = self.outline._replace(
            open=sorted({*self.outline.open} - {*self.waiting})
        )


@dataclass(frozen=True)
class _BootstrapPass(TrainingPass):
    """A training pass in which each candidate is a single tree with its own bootstrap sample."""

    bootstrap: BootstrapSampler

    def _add_blocks(
        self, sums: Mapping[Key, np.ndarray], blocks: Sequence[BinnedBlock]
    ) -> None:
        for block in blocks:
            train_block = block.take(np.flatnonzero(~block.held_back))
            router = RowRouter(train_block.bins)
            cells = self.layout.cells(train_block.bins)
            base_weights = 1 + 1j * self.bootstrap.whole(
                train_block.labels - self.bootstrap.baseline
            )
            for tree, [top] in self.growing.items():
                weights = base_weights * self.bootstrap.counts(train_block, tree)
                self._add_rows(
                    sums[tree, 0], top, router.leaves(top).astype(int), cells, weights
                )


def _assign_leaf_partitions(
    blocks_rdd: RDD, builders: Sequence[_TopTreeBuilder], max_subtree_rows: int
) -> tuple[list[np.ndarray], int]:
    """Return the partition ID of every top-tree leaf, and the number of partitions.

    Each deferred leaf is co-located with the first tree's leaf that it shares the most rows with, so a row is
    shuffled to a few partitions rather than once per tree. A partition stops accepting a tree's leaves once it
    holds `2 * max_subtree_rows` rows for that tree.
    """
    tops = [builder.outline for builder in builders]

    def count_overlaps(block: BinnedBlock) -> Iterator[tuple[int, np.ndarray]]:
        anchor_ids = tops[0].leaf_numbers(block.bins)
        n_anchors = len(tops[0].values)
        for tree, top in enumerate(tops):
            pair_ids = top.leaf_numbers(block.bins) * n_anchors + anchor_ids
            yield tree, np.bincount(
                pair_ids, minlength=len(top.values) * n_anchors
            ).reshape(-1, n_anchors)

    anchors = (
        blocks_rdd.flatMap(count_overlaps)
        .reduceByKey(np.add)
        .mapValues(lambda counts: counts.argmax(1))
        .collectAsMap()
    )
    partitions = {}
    leaf_partitions = [np.full(len(builder.leaves), NO_REGION) for builder in builders]
    for tree, builder in enumerate(builders):
        loads = Counter()
        for leaf in builder.waiting:
            anchor = anchors[tree][leaf]
            leaf_partitions[tree][leaf] = partitions.setdefault(
                (anchor, loads[anchor] // (2 * max_subtree_rows)), len(partitions)
            )
            loads[anchor] += builder.leaves[leaf].rows
    return leaf_partitions, len(partitions)


def _read_blocks(blocks_df: DataFrame) -> RDD:
    return map_partitions(blocks_df.rdd, lambda rows: map(BinnedBlock.of, rows))


def _iter_prediction_chunks(block: BinnedBlock, sums: np.ndarray) -> Iterator[tuple]:
    for start in range(0, len(sums), PREDICTIONS_PER_ROW):
        columns = block.draws.view(np.int64), block.labels, sums
        yield tuple(
            column[start : start + PREDICTIONS_PER_ROW].tolist() for column in columns
        )


@cache
def _hash_multiplier(tree: int) -> np.ndarray:
    return np.random.SeedSequence(tree).generate_state(1, np.uint64) | 1


@cache
def _poisson_counts() -> np.ndarray:
    """Build an inverse-CDF lookup table from 2**16 equally likely values to Poisson(1) bootstrap counts."""
    pmf = [1 / (math.e * math.factorial(count)) for count in range(10)]
    return np.searchsorted(np.cumsum(pmf), (np.arange(2**16) + 0.5) / 2**16).astype(
        np.uint8
    )
