"""Train several gradient boosting candidates on the same data using shared passes."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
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
from flatworth.ml.boosting.model import BoostedTrees
from flatworth.ml.boosting.passes import (
    ERRORS_KEY,
    Block,
    TrainingPass,
    TreesByCandidate,
)
from flatworth.ml.boosting.trees import Boosting, Ensemble
from flatworth.ml.preprocessing import Preprocessing, Scaling
from flatworth.runtime import (
    Batches,
    checkpoint,
    create_local_table,
    map_batches,
    map_concurrently,
    map_partitions,
    choose_partition_count,
)

BLOCKS_SCHEMA = f"held_back boolean, labels binary, {PACKED_SCHEMA}, centred binary"
MIN_PARTITION_ROWS = 100_000
# Partition small tables too, so that aggregation works the same way at every table size.
MIN_PARTITIONS = 2
# Each pass applies the trees finished since the cached residuals were last refreshed.
MAX_PENDING_TREES = 5
# After this many passes that finish a tree, recompute the residuals from the checkpoint to keep their lineage short.
PASSES_PER_UPDATE = 30
# Residuals are quantized to this fraction of the label's standard deviation. Sums of up to half a billion
# standard deviations are then exact, and independent of the order in which rows and partitions are aggregated.
RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class BoostingResult:
    """Result of `boost`: the ensembles in candidate order, and the binned `blocks` with their initial residuals."""

    bins: Bins
    baseline: float
    ensembles: list[Ensemble]
    blocks: DataFrame

    def model(self, candidate: int = 0) -> PipelineModel:
        """Build a candidate's pipeline model, which takes the raw feature columns."""
        ensemble = self.ensembles[candidate]
        return PipelineModel(
            [
                BoostedTrees.of(
                    ensemble.settings, self.bins, self.baseline, ensemble.finished
                )
            ]
        )

    def held_back_predictions(self) -> DataFrame:
        """Return `candidate`, `label` and `prediction` for every candidate and validation row."""
        finished = dict(enumerate(ensemble.finished for ensemble in self.ensembles))

        def predict(batches: Batches) -> Batches:
            for row in (
                Row(**record) for batch in batches for record in batch.to_pylist()
            ):
                labels = np.frombuffer(row.labels)
                for candidate, residuals in _row_to_block(
                    row, finished
                ).residuals.items():
                    ids = np.full(len(labels), candidate, np.int32)
                    yield pa.record_batch(
                        {
                            "candidate": ids,
                            "label": labels,
                            "prediction": labels - residuals,
                        }
                    )

        return map_batches(
            self.blocks.filter("held_back"),
            predict,
            "candidate int, label double, prediction double",
        )

    def learning_curve(self, candidate: int = 0) -> DataFrame:
        """Return the training and validation RMSE after each `round`; round 0 predicts the mean."""
        errors = self.ensembles[candidate].errors
        return create_local_table(
            self.blocks.sparkSession,
            [
                (round_idx, *metrics, round_idx == len(errors) - 1)
                for round_idx, metrics in enumerate(errors)
            ],
            "round int, n_fit bigint, n_valid bigint, fit_rmse double, valid_rmse double, is_last boolean",
        )


def boost(
    df: DataFrame,
    preprocessing: Preprocessing,
    candidates: Sequence[Boosting],
    is_holdout: Column | bool = False,
    side_by_side: int = 1,
) -> BoostingResult:
    """Fit every candidate to the rows where `is_holdout` is false, the same rows `preprocessing` was fitted on.

    Holdout rows are only scored for validation, which needs no extra pass. If the partitions of `side_by_side`
    concurrent calls leave cores idle, the candidates are split into groups that train concurrently.
    """
    preprocessing.require_rows()
    spark = df.sparkSession
    spec = preprocessing.spec
    label = preprocessing.label
    is_holdout = F.lit(is_holdout)
    unit = quantization_step(label)
    baseline = round(label.mean / unit) * unit
    bins = fit_bins(df.filter(~is_holdout), preprocessing)

    def to_blocks(batches: Batches) -> Batches:
        for batch in map(pa.concat_batches, batched(batches, BATCHES_PER_BLOCK)):
            holdout_flags = batch["held_back"].to_numpy(zero_copy_only=False)
            for flag in np.unique(holdout_flags):
                _, labels, numbers, categories = batch.filter(
                    holdout_flags == flag
                ).columns
                binned = bins.of_features(numbers, categories)
                y = np.array(labels)
                columns = {
                    "held_back": [flag],
                    "labels": to_binary_array(y),
                    **pack_bins(binned),
                }
                yield pa.record_batch(
                    columns
                    | {
                        "centred": to_binary_array(
                            np.rint((y - baseline) / unit) * unit
                        )
                    }
                )

    n_partitions = _choose_num_partitions(spark, preprocessing.n_rows, side_by_side)
    inputs = df.repartition(n_partitions, spec.key).select(
        is_holdout, F.col(spec.label).cast("double"), *bins.inputs()
    )
    blocks = checkpoint(
        map_batches(
            inputs.toDF("held_back", "label", "numbers", "category"),
            to_blocks,
            BLOCKS_SCHEMA,
        )
    )

    ensembles = [
        Ensemble(settings, preprocessing.n_rows, unit) for settings in candidates
    ]
    n_groups = (
        min(
            spark.sparkContext.defaultParallelism // (n_partitions * side_by_side),
            len(ensembles),
        )
        or 1
    )
    by_cost = sorted(
        ensembles,
        key=lambda ensemble: -ensemble.settings.rounds * ensemble.settings.max_depth,
    )
    groups = [by_cost[offset::n_groups] for offset in range(n_groups)]
    map_concurrently(
        spark, lambda group: _grow_ensembles(group, blocks, bins.layout()), groups
    )
    return BoostingResult(bins, baseline, ensembles, blocks)


def quantization_step(label_scaling: Scaling) -> float:
    """Return the power-of-two step size used to quantize residuals."""
    return 2.0 ** math.floor(math.log2(label_scaling.scale)) * RESOLUTION


def _choose_num_partitions(spark: SparkSession, n_rows: int, side_by_side: int) -> int:
    """Choose the partition count for training.

    A pass waits for its last task, so a count above the number of cores is rounded up to full task waves.
    """
    n_partitions = max(
        choose_partition_count(spark, n_rows, MIN_PARTITION_ROWS, side_by_side),
        MIN_PARTITIONS,
    )
    wave_size = min(n_partitions, spark.sparkContext.defaultParallelism)
    return math.ceil(n_partitions / wave_size) * wave_size


def _row_to_block(row: Row, finished: TreesByCandidate) -> Block:
    return Block(
        row.held_back,
        unpack_bins(row),
        dict.fromkeys(finished, np.frombuffer(row.centred)),
    ).minus(finished)


def _cache_blocks(
    source: RDD, to_block: Callable[..., Block], finished: TreesByCandidate
) -> RDD:
    blocks = map_partitions(
        source, lambda items: (to_block(item, finished) for item in items)
    )
    # The blocks are pickled either way. With a serialized storage level, every pass would also have to decompress them.
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _grow_ensembles(
    ensembles: Sequence[Ensemble], blocks_df: DataFrame, layout: HistogramLayout
) -> None:
    """Run training passes until all ensembles are complete.

    The binned features are never rewritten. Updated residuals are only cached: if an executor is lost, its
    partitions are recomputed from the checkpointed bins and the trees.
    """
    source_rdd = blocks_df.drop("labels").rdd
    start_time = time.monotonic()
    settings = [ensemble.settings for ensemble in ensembles]

    def get_active_ensembles() -> dict[int, Ensemble]:
        return {
            idx: ensemble
            for idx, ensemble in enumerate(ensembles)
            if not ensemble.is_complete
        }

    previous_rdd = rdd = source_rdd
    n_applied, passes_until_rebuild = {}, 0
    try:
        for active in iter(get_active_ensembles, {}):
            if rebuild := passes_until_rebuild == 0:
                passes_until_rebuild = PASSES_PER_UPDATE
            pending = {
                idx: ensemble.finished[0 if rebuild else n_applied[idx] :]
                for idx, ensemble in active.items()
            }
            if rebuild or max(map(len, pending.values())) > MAX_PENDING_TREES:
                rdd = (
                    _cache_blocks(source_rdd, _row_to_block, pending)
                    if rebuild
                    else _cache_blocks(rdd, Block.minus, pending)
                )
                n_applied = {
                    idx: len(ensemble.finished) for idx, ensemble in active.items()
                }
                pending = dict.fromkeys(active, ())
            growing = {
                idx: [tree.outline for tree in ensemble.growing]
                for idx, ensemble in active.items()
            }
            stats = TrainingPass(layout, settings, pending, growing).run(rdd)
            if previous_rdd is not rdd:
                previous_rdd.unpersist()
                previous_rdd = rdd
            n_finished = sum(len(ensemble.finished) for ensemble in ensembles)
            for idx, ensemble in active.items():
                tree_stats = [
                    stats[idx, tree_idx] for tree_idx in range(len(ensemble.growing))
                ]
                ensemble.absorb(stats[idx, ERRORS_KEY].totals, tree_stats, layout)
                ensemble.seconds = time.monotonic() - start_time
            if sum(len(ensemble.finished) for ensemble in ensembles) > n_finished:
                passes_until_rebuild -= 1
    finally:
        previous_rdd.unpersist()
        rdd.unpersist()
