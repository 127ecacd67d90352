"""Learner configurations and a common entry point for fitting them to a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.ml.boosting.bins import MAX_BINS
from flatworth.ml.boosting.fitting import boost
from flatworth.ml.boosting.model import BinnedModel
from flatworth.ml.boosting.trees import Boosting
from flatworth.ml.forest.fitting import fit_top_trees
from flatworth.ml.forest.subtrees import NODE_DTYPE
from flatworth.ml.preprocessing import (
    FEATURE_VECTOR,
    LABEL,
    PREDICTION,
    FeatureSpec,
    Preprocessing,
    learn_preprocessing,
)
from flatworth.operators.splitting import SEED
from flatworth.runtime import checkpoint, choose_partition_count, require_heap

MIN_PARTITION_ROWS = 5_000
# Spark's maximum tree depth, and the approximate memory used by a leaf and its parent during training.
MAX_DEPTH = 30
BYTES_PER_LEAF = 500
# Spark's random forest shuffles a histogram per node per partition, which is too slow above this many leaves.
MAX_HISTOGRAM_LEAVES = 500_000

# (weight, submodel) pairs. The learner's prediction is the weighted sum of the submodel predictions.
WeightedModels = Iterator[tuple[float, Transformer]]


class VectorLearner(Protocol):
    """A learner configuration that fits a `pyspark.ml` model to predict `label` from `features`."""

    def fit(self, train_df: DataFrame, n_rows: int, seed: int) -> WeightedModels:
        """Fit and yield the weighted submodels one at a time."""


Learner = VectorLearner | Boosting


@dataclass(frozen=True)
class Tree:
    """A single regression tree."""

    max_depth: int = 12
    min_leaf_rows: int = 10
    bins: int = 255

    def fit(self, train_df: DataFrame, n_rows: int, seed: int) -> WeightedModels:
        params = {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.bins,
        }
        yield 1.0, DecisionTreeRegressor(seed=seed, **params).fit(train_df)


@dataclass(frozen=True)
class Forest:
    """A random forest that averages trees fitted on full-size bootstrap samples, with no feature subsampling.

    Spark's estimator trains in batches of `trees_at_once` trees, and cross-validation keeps one batch in memory.
    If `is_large` is true, the forest is trained by `ml.forest` instead.
    """

    trees: int = 80
    max_depth: int = 14
    min_leaf_rows: int = 5
    # A forest has many small nodes whose cost scales with the bin count, and more bins do not improve its accuracy.
    bins: int = 64
    trees_at_once: int = 80

    def most_leaves(self, n_rows: int) -> int:
        """Return the maximum number of leaves per tree."""
        return min(2**self.max_depth, n_rows // self.min_leaf_rows)

    def is_large(self, n_rows: int) -> bool:
        """Return whether the forest may have too many leaves for Spark's estimator and its bin IDs fit in a byte."""
        return (
            self.trees * self.most_leaves(n_rows) > MAX_HISTOGRAM_LEAVES
            and self.bins <= MAX_BINS
        )

    def estimator(self, n_trees: int, seed: int) -> RandomForestRegressor:
        """Build the Spark estimator for a batch of `n_trees` trees."""
        return RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            maxBins=self.bins,
            bootstrap=True,
            cacheNodeIds=True,
            seed=seed,
        )

    def fit(self, train_df: DataFrame, n_rows: int, seed: int) -> WeightedModels:
        """Fit trees in batches. A tree with an empty bootstrap sample contributes 0, so a replacement is fitted."""
        n_remaining = self.trees
        max_leaves = self.most_leaves(n_rows)
        # Spark adds the partition index to the sampling seed, so space the batch seeds far apart.
        seeds = count(seed, 2**24)
        while n_remaining:
            n_trees = min(n_remaining, self.trees_at_once)
            require_heap(
                train_df.sparkSession,
                n_trees * max_leaves * BYTES_PER_LEAF,
                f"{n_trees} trees at once",
            )
            submodel = self.estimator(n_trees, next(seeds)).fit(train_df)
            n_remaining -= n_trees - _count_empty_trees(submodel, train_df)
            yield n_trees / self.trees, submodel


@dataclass(frozen=True)
class PreparedData:
    """Training data as `features` and `label` columns, plus the stages that preprocess new data the same way."""

    stages: list[Transformer]
    vectors: DataFrame
    n_rows: int

    def fit(self, learner: VectorLearner, seed: int) -> PipelineModel:
        """Fit the learner and return a model that accepts the raw feature columns."""
        weights, submodels = zip(*learner.fit(self.vectors, self.n_rows, seed))
        if len(submodels) == 1:
            return PipelineModel([*self.stages, *submodels])
        weighted_sum = " + ".join(
            f"{weight!r}D * _part_{i}" for i, weight in enumerate(weights)
        )
        sum_stage = SQLTransformer(
            statement=f"SELECT *, {weighted_sum} AS {PREDICTION} FROM __THIS__"
        )
        model_stages = (
            submodel.setPredictionCol(f"_part_{i}")
            for i, submodel in enumerate(submodels)
        )
        return PipelineModel([*self.stages, *model_stages, sum_stage])

    def fit_and_predict(
        self, learner: VectorLearner, seed: int, df: DataFrame, label: str
    ) -> DataFrame:
        """Fit the learner and return the label and `prediction` for `df`, releasing each submodel after scoring."""
        totals_df = (
            PipelineModel(self.stages)
            .transform(df)
            .select(label, FEATURE_VECTOR, F.lit(0.0).alias("_total"))
        )
        for weight, submodel in learner.fit(self.vectors, self.n_rows, seed):
            scored_df = submodel.transform(totals_df).withColumn(
                "_total", F.col("_total") + weight * F.col(PREDICTION)
            )
            totals_df = (
                scored_df.drop(PREDICTION)
                if weight == 1
                else checkpoint(scored_df.drop(PREDICTION))
            )
        return totals_df.select(label, F.col("_total").alias(PREDICTION))


def fit_model(
    df: DataFrame,
    spec: FeatureSpec,
    learner: Learner,
    seed: int = SEED,
    side_by_side: int = 1,
) -> PipelineModel:
    """Fit the preprocessing and the model on `df` as a single pipeline that accepts the raw feature columns.

    `side_by_side` is the number of concurrent fits. Boosting uses it to limit itself to its share of the cores.
    """
    preprocessing = learn_preprocessing(df, spec)
    if isinstance(learner, Boosting):
        return boost(df, preprocessing, [learner], side_by_side=side_by_side).model()
    if isinstance(learner, Forest) and learner.is_large(preprocessing.n_rows):
        n_nodes = 2 * learner.trees * learner.most_leaves(preprocessing.n_rows)
        require_heap(
            df.sparkSession, n_nodes * NODE_DTYPE.itemsize, f"{learner.trees} trees"
        )
        return fit_top_trees(df, preprocessing, learner, seed).model()
    return prepare_training_data(df, preprocessing).fit(learner, seed)


def prepare_training_data(
    df: DataFrame, preprocessing: Preprocessing, side_by_side: int = 1
) -> PreparedData:
    """Vectorize the rows that `preprocessing` was fitted on, for one of `side_by_side` concurrent fits.

    Rows are partitioned by key, sorted and checkpointed. Bootstrap samples and split thresholds depend
    on row order, so this makes the fit reproducible, even after an executor is lost. Sorting by the
    features sends consecutive rows to the same tree nodes, which improves CPU cache locality.
    """
    preprocessing.require_rows()
    spark, spec = df.sparkSession, preprocessing.spec
    stages = preprocessing.stages(spark)
    n_partitions = choose_partition_count(
        spark, preprocessing.n_rows, MIN_PARTITION_ROWS, side_by_side
    )
    sorted_df = df.repartition(n_partitions, spec.key).sortWithinPartitions(
        spec.category, *spec.numeric, spec.key
    )
    # Mark one-hot features as continuous, which is cheaper to split on than binary categorical.
    metadata = {
        "ml_attr": {"num_attrs": len(spec.numeric) + len(preprocessing.categories)}
    }
    columns = [
        F.col(FEATURE_VECTOR).alias(FEATURE_VECTOR, metadata=metadata),
        F.col(spec.label).alias(LABEL),
    ]
    train_df = checkpoint(PipelineModel(stages).transform(sorted_df).select(*columns))
    return PreparedData(stages, train_df, preprocessing.n_rows)


def get_known_categories(model: PipelineModel) -> list[str]:
    """Return the categories seen in training by a model from `fit_model`, whether newly fitted or loaded."""
    first_stage = model.stages[0]
    if isinstance(first_stage, BinnedModel):
        return list(first_stage.bins().categories)
    return (
        list(first_stage.labelsArray[0])
        if isinstance(first_stage, StringIndexerModel)
        else []
    )


def _count_empty_trees(forest: RandomForestRegressionModel, train_df: DataFrame) -> int:
    zero_vector = Vectors.sparse(forest.numFeatures, {})
    n_zero_trees = sum(
        tree.numNodes == 1 and tree.predict(zero_vector) == 0 for tree in forest.trees
    )
    return (
        n_zero_trees
        if n_zero_trees and not train_df.filter(F.col(LABEL) != 0).isEmpty()
        else 0
    )
