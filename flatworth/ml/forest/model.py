"""Random forest `pyspark.ml` model that accepts raw feature columns and is persisted with its pipeline."""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame

from flatworth.ml.boosting.bins import Bins
from flatworth.ml.boosting.model import BinnedModel
from flatworth.ml.boosting.trees import TreeSpec
from flatworth.ml.forest.subtrees import NODE_DTYPE, predict_leaf_values


class ForestModel(BinnedModel):
    """Predicts a baseline plus the mean of the tree predictions."""

    @classmethod
    def of(
        cls, bins: Bins, baseline: float, trees: Sequence[tuple[TreeSpec, np.ndarray]]
    ) -> ForestModel:
        """Build a model from (top tree, nodes) pairs. Each node array starts with one node per top-tree leaf."""
        model = cls()
        encoded_trees = [
            {"splits": top.splits, "nodes": b64encode(nodes.tobytes()).decode()}
            for top, nodes in trees
        ]
        model.set(
            model.fitted,
            {"bins": asdict(bins), "baseline": baseline, "trees": encoded_trees},
        )
        return model

    def trees(self) -> list[tuple[TreeSpec, np.ndarray]]:
        """Deserialize each tree into a (top tree, nodes) pair."""
        return [
            (
                TreeSpec(tree["splits"], np.empty(0), []),
                np.frombuffer(b64decode(tree["nodes"]), NODE_DTYPE),
            )
            for tree in self.getOrDefault(self.fitted)["trees"]
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees_bc = dataset.sparkSession.sparkContext.broadcast(self.trees())

        def predict_mean(binned: list[np.ndarray]) -> np.ndarray:
            matrix = np.array(binned)
            total = sum(
                predict_leaf_values(nodes, matrix, top.leaf_numbers(binned))
                for top, nodes in trees_bc.value
            )
            return total / len(trees_bc.value)

        return self._with_predictions(dataset, predict_mean)
