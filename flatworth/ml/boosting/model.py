"""Gradient-boosted trees as a `pyspark.ml` model that takes the raw feature columns and is saved with its pipeline."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.ml.boosting.bins import BATCHES_PER_BLOCK, Bins
from flatworth.ml.boosting.trees import Boosting, TreeSpec, RowRouter
from flatworth.runtime import settle_worker, ship_package


class BinnedModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base model that predicts a baseline plus its trees' output on binned features, one block of rows at a time."""

    fitted = Param(
        Params._dummy(),
        "fitted",
        "the settings, bins, baseline and trees, as plain values",
    )

    def bins(self) -> Bins:
        """Return the fitted bins used to preprocess features."""
        return Bins(**self.getOrDefault(self.fitted)["bins"])

    def _with_predictions(
        self, dataset: DataFrame, predict_fn: Callable[[list[np.ndarray]], np.ndarray]
    ) -> DataFrame:
        bins = self.bins()
        baseline = self.getOrDefault(self.fitted)["baseline"]

        def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            settle_worker()
            for block in batched(
                (bins.of_features(*batch) for batch in batches), BATCHES_PER_BLOCK
            ):
                yield pa.array(
                    baseline + predict_fn([*map(np.concatenate, zip(*block))])
                )

        ship_package(dataset.sparkSession)
        return dataset.withColumn(
            self.getPredictionCol(), F.arrow_udf(predict, "double")(*bins.inputs())
        )


class BoostedTrees(BinnedModel):
    """Predicts a baseline plus the sum of its trees' leaf values."""

    @classmethod
    def of(
        cls, settings: Boosting, bins: Bins, baseline: float, trees: Sequence[TreeSpec]
    ) -> BoostedTrees:
        """Build a model from finished trees."""
        model = cls()
        tree_dicts = [
            {"splits": tree.splits, "values": tree.values.tolist()} for tree in trees
        ]
        fitted = {
            "settings": asdict(settings),
            "bins": asdict(bins),
            "baseline": baseline,
            "trees": tree_dicts,
        }
        model.set(model.fitted, fitted)
        return model

    def settings(self) -> Boosting:
        """Return the hyperparameters the model was trained with."""
        return Boosting(**self.getOrDefault(self.fitted)["settings"])

    def trees(self) -> list[TreeSpec]:
        """Return the trees in training order."""
        tree_dicts = self.getOrDefault(self.fitted)["trees"]
        return [
            TreeSpec(tree["splits"], np.array(tree["values"]), [])
            for tree in tree_dicts
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees()
        return self._with_predictions(
            dataset, lambda binned: sum(map(RowRouter(binned).predict, trees))
        )
