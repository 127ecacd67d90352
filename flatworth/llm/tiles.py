"""Find connected components within groups, without materializing pairs or loading a whole group into one task.

A large group is hash-partitioned into small pieces, each of which is compared with the group's pivot, its most typical
member. Members connected to the pivot need no comparison with each other, so a large group of near-duplicates is
resolved in linear time. The remaining ("loose") members are then compared with every member, one tile (a pair of
blocks) at a time. Each tile emits at most one edge per member.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.llm.components import union_components
from flatworth.llm.scratch import materialize, materialize_for_join
from flatworth.llm.tasks import Batches, map_batches, run_bounds, rebatch_by_group

# Takes a batch of tiles and the tile boundaries; returns the smallest `root` that each row is connected to.
Connector = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
# Blocks are large because loose members are replicated once per block. Pieces only replicate the pivot, so can be small.
PIECES_PER_BLOCK = 8


def find_spanning_edges(members: DataFrame, connector: Connector) -> DataFrame:
    """Return edges from `id` to `root` that give the same components as running `connector` on each whole group.

    `members` is scanned several times. It must have `group`, `id`, `typicality`, `weight` (the fraction of a block
    that the row fills), and any columns that `connector` needs.
    """
    n_blocks = F.least(F.ceil(F.sum("weight")), F.count("*")).alias("n_blocks")
    n_pieces = F.least(F.ceil(F.sum("weight") * PIECES_PER_BLOCK), F.count("*")).alias(
        "n_pieces"
    )
    large_groups = members.groupBy("group").agg(
        n_blocks, n_pieces, F.max_by("id", "typicality").alias("pivot")
    )
    large_groups = materialize_for_join(large_groups.filter("n_pieces > 2"))
    hashed_piece = F.array(_block_id(F.coalesce("n_pieces", F.lit(1))))
    pieces = F.when(
        F.col("id") == F.col("pivot"), _index_sequence(F.col("n_pieces"))
    ).otherwise(hashed_piece)
    assigned = members.join(large_groups, "group", "left").withColumns(
        {"root": F.col("id"), "piece": F.explode(pieces)}
    )
    first_pass = materialize(
        _connect_tiles(
            assigned.withColumn("tile", F.xxhash64("group", "piece")), connector
        )
    )

    loose_members = first_pass.filter("is_loose").select("group", "id", "is_loose")
    if loose_members.isEmpty():
        return first_pass.select("id", "root")
    flagged = members.join(large_groups, "group").join(
        materialize_for_join(loose_members.distinct()), ["group", "id"], "left"
    )
    loose_blocks = (
        flagged.filter("is_loose")
        .groupBy("group")
        .agg(n_blocks)
        .toDF("group", "n_loose")
    )
    second_pass = materialize(
        _connect_tiles(
            _assign_block_pairs(
                flagged.join(materialize_for_join(loose_blocks), "group")
            ),
            connector,
        )
    )
    return first_pass.union(second_pass).select("id", "root")


def connect_pairs(
    labels: np.ndarray, bounds: np.ndarray, is_linked: Callable[..., np.ndarray]
) -> np.ndarray:
    """Return the smallest label reachable from each row via edges within tiles, skipping already connected pairs."""
    unique_labels, nodes = np.unique(labels, return_inverse=True)
    roots = np.arange(len(unique_labels))
    rows = np.arange(len(labels))
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            return unique_labels[roots[nodes]]
        candidates = rows[roots[nodes[rows]] != roots[nodes[rows + offset]]]
        linked = candidates[is_linked(candidates, candidates + offset)]
        roots = union_components(roots, nodes[linked], nodes[linked + offset])


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _index_sequence(end: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), end - 1)


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate members to tiles, pairing each of the first `n_loose` blocks (the loose members) with every block."""
    is_loose = F.col("is_loose")
    n_loose = F.col("n_loose")
    n_connected = F.col("n_blocks") - n_loose + 1
    assigned = members.withColumns(
        {
            "root": F.when(is_loose, F.col("id")).otherwise(F.col("pivot")),
            "block": F.when(is_loose, _block_id(n_loose)).otherwise(
                n_loose + _block_id(n_connected)
            ),
            "other": F.explode(
                _index_sequence(
                    F.when(is_loose, n_loose + n_connected).otherwise(n_loose)
                )
            ),
        }
    )
    return assigned.withColumn(
        "tile",
        F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")),
    )


def _connect_tiles(df: DataFrame, connector: Connector) -> DataFrame:
    def connect_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "tile"):
            bounds = run_bounds(batch["tile"].to_numpy())
            labels = batch["root"].to_numpy()
            roots = connector(batch, bounds)
            pivots = batch["pivot"]
            has_pivot = pivots.is_valid().to_numpy(False)
            is_pivot = has_pivot & (labels == pivots.fill_null(0).to_numpy())
            tile_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            pivot_roots = np.zeros(len(bounds), np.int64)
            pivot_roots[tile_indices[is_pivot]] = roots[is_pivot]
            is_loose = has_pivot & (roots != pivot_roots[tile_indices])
            edges = pa.record_batch(
                {
                    "group": batch["group"],
                    "id": labels,
                    "root": roots,
                    "is_loose": is_loose,
                }
            )
            yield edges.filter(is_loose | (roots != labels))

    partitioned = df.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        partitioned,
        connect_partition,
        "group bigint, id bigint, root bigint, is_loose boolean",
    )
