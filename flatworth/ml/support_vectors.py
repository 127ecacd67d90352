"""Support vector regression that scales linearly with the number of rows.

The exact method requires the full pairwise kernel matrix. Here random Fourier features approximate
the Gaussian kernel (Rahimi and Recht, 2007), and the regression is posed as a classification problem
for `LinearSVC` (Bi and Bennett, 2003): the hyperplane that best separates copies of the rows with
labels shifted up and down is the fit under an epsilon-insensitive loss.

`LinearSVC` caches the Fourier features of every row twice, about 7 KB per row. For large tables the same
loss is minimized in passes that cache only the input features and compute the Fourier features in chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.arrays import to_binary_array, lists_to_matrix
from flatworth.ml.descent import minimize
from flatworth.ml.learners import WeightedModels
from flatworth.ml.preprocessing import FEATURE_VECTOR, LABEL, PREDICTION
from flatworth.runtime import Batches, map_batches, map_partitions

# Cache budget for a single `LinearSVC` fit; cross-validation runs several fits concurrently.
MAX_CACHED_BYTES = 2**29
# Small enough for a chunk's Fourier features to fit in the CPU cache.
CHUNK_ROWS = 256


@dataclass(frozen=True)
class SupportVectors:
    """SVR with a linear plus Gaussian kernel. `shift` is in standard deviations of the label and bounds epsilon."""

    waves: int = 400
    gamma: float = 0.03
    shift: float = 0.3
    penalty: float = 1e-4
    passes: int = 150

    def fit(self, df: DataFrame, n_rows: int, seed: int) -> WeightedModels:
        rng = np.random.RandomState(seed)
        vector_size = F.max(F.size(vector_to_array(F.col(FEATURE_VECTOR))))
        n_features, mean, stddev = df.agg(
            vector_size, F.avg(LABEL), F.stddev_pop(LABEL)
        ).first()
        waves = _FourierFeatures(
            rng.normal(0, np.sqrt(2 * self.gamma), (n_features, self.waves)),
            rng.uniform(0, 2 * np.pi, self.waves),
        )

        exceeds_cache_limit = (
            2 * n_rows * (n_features + self.waves + 1) * 8 > MAX_CACHED_BYTES
        )
        fit_hyperplane = (
            self._plane_from_blocks
            if exceeds_cache_limit
            else self._plane_from_lifted_rows
        )
        *weights, label_weight, intercept = fit_hyperplane(
            df, (F.col(LABEL) - mean) / (stddev or 1.0), waves
        )
        label_scale = -stddev / label_weight
        yield 1.0, _SupportVectorModel(
            waves, [w * label_scale for w in weights], mean + intercept * label_scale
        )

    def _plane_from_lifted_rows(
        self, df: DataFrame, scaled_label: Column, waves: _FourierFeatures
    ) -> list[float]:
        """Fit with `LinearSVC`; return the input feature, Fourier feature and label weights, then the intercept."""
        scaled_label = scaled_label + self.shift * (2 * F.col("is_up") - 1)
        shifted_df = (
            df.withColumn("lifted", waves.lift())
            .withColumn("is_up", F.explode(F.lit([0, 1])))
            .select(
                array_to_vector(F.concat("lifted", F.array(scaled_label))).alias(
                    FEATURE_VECTOR
                ),
                "is_up",
            )
        )
        model = LinearSVC(
            labelCol="is_up", regParam=self.penalty, maxIter=self.passes
        ).fit(shifted_df)
        return [*model.coefficients.toArray().tolist(), model.intercept]

    def _plane_from_blocks(
        self, df: DataFrame, scaled_label: Column, waves: _FourierFeatures
    ) -> list[float]:
        """Fit the same hyperplane from cached float32 blocks of features and scaled labels."""

        def to_blocks(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    {
                        "block": to_binary_array(
                            lists_to_matrix(batch["line"]).astype(np.float32)
                        )
                    }
                )

        arrays_df = df.select(
            F.concat(
                vector_to_array(F.col(FEATURE_VECTOR)), F.array(scaled_label)
            ).alias("line")
        )
        serialized_rdd = map_batches(arrays_df, to_blocks, "block binary").rdd
        width = len(waves.frequencies) + 1
        blocks = serialized_rdd.map(
            lambda row: np.frombuffer(row.block, np.float32).reshape(-1, width)
        )
        try:
            return self._separate(
                blocks.persist(StorageLevel.MEMORY_AND_DISK), waves
            ).tolist()
        finally:
            blocks.unpersist()

    def _separate(self, blocks: RDD, waves: _FourierFeatures) -> np.ndarray:
        """Minimize the hinge loss. Like `LinearSVC`, penalize the weights of standardized columns but not the intercept."""

        def compute_moments(partition: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
            float64_chunks = (
                chunk.astype(float) for chunk in waves.lifted_chunks(partition)
            )
            yield sum(
                np.array([chunk.sum(axis=0), np.square(chunk).sum(axis=0)])
                for chunk in float64_chunks
            )

        sums, sum_squares = 2 * map_partitions(blocks, compute_moments).reduce(np.add)
        n_shifted, means = sums[-1], sums[:-1] / sums[-1]
        variances = sum_squares[:-1] / n_shifted - means**2
        variances[-1] += self.shift**2
        scales = (
            np.where(variances > 1e-12, variances * n_shifted / (n_shifted - 1), np.inf)
            ** -0.5
        )

        def to_hyperplane(params: np.ndarray) -> np.ndarray:
            weights = params[:-1] * scales
            return np.append(weights, params[-1] - weights @ means)

        def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            hyperplane = to_hyperplane(params)
            weights = params[:-1]
            partial_sums = map_partitions(
                blocks,
                lambda partition: [
                    self._hinge(waves.lifted_chunks(partition), hyperplane)
                ],
            )
            weight_grads, (intercept_grad, loss) = np.split(
                partial_sums.reduce(np.add) / n_shifted, [-2]
            )
            gradient = (
                weight_grads - intercept_grad * means
            ) * scales + self.penalty * weights
            return loss + self.penalty / 2 * (weights @ weights), np.append(
                gradient, intercept_grad
            )

        return to_hyperplane(
            minimize(evaluate_objective, np.zeros(len(sums)), self.passes)
        )

    def _hinge(
        self, chunks: Iterable[np.ndarray], hyperplane: np.ndarray
    ) -> np.ndarray:
        """Return the hinge loss gradient over the up- and down-shifted rows, with the loss appended."""
        sums = np.zeros(len(hyperplane) + 1)
        threshold = 1 - self.shift * hyperplane[-2]
        weights = hyperplane.astype(np.float32)
        for chunk in chunks:
            margins = chunk @ weights
            up_loss = np.maximum(threshold - margins, 0)
            down_loss = np.maximum(threshold + margins, 0)
            sums[:-1] += (np.sign(down_loss) - np.sign(up_loss)).astype(
                np.float32
            ) @ chunk
            sums[-3] -= self.shift * (
                np.count_nonzero(up_loss) + np.count_nonzero(down_loss)
            )
            sums[-1] += (up_loss + down_loss).sum()
        return sums


@dataclass(frozen=True)
class _FourierFeatures:
    frequencies: np.ndarray
    phases: np.ndarray

    def lift(self) -> Column:
        """Return an array column of the input features followed by their random Fourier features."""
        # Capture plain arrays in the closure so that executors do not need to import this package.
        frequencies = self.frequencies
        phases = self.phases

        @F.pandas_udf("array<double>")
        def append_fourier_features(vectors: pd.Series) -> pd.Series:
            matrix = np.stack(vectors)
            return pd.Series(
                list(np.hstack([matrix, np.cos(matrix @ frequencies + phases)]))
            )

        return append_fourier_features(vector_to_array(F.col(FEATURE_VECTOR)))

    def lifted_chunks(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Expand blocks of [features, label] rows into chunks of [features, Fourier features, label, 1]."""
        frequencies = self.frequencies.astype(np.float32)
        phases = self.phases.astype(np.float32)
        for block in blocks:
            for start in range(0, len(block), CHUNK_ROWS):
                features = block[start : start + CHUNK_ROWS, :-1]
                labels = block[start : start + CHUNK_ROWS, -1:]
                angles = features @ frequencies
                angles += phases
                yield np.hstack(
                    [features, np.cos(angles, out=angles), labels, np.ones_like(labels)]
                )


class _SupportVectorModel(Model):
    def __init__(
        self, waves: _FourierFeatures, weights: list[float], intercept: float
    ) -> None:
        super().__init__()
        self.waves = waves
        self.weights = weights
        self.intercept = intercept

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = F.zip_with(
            "_lifted",
            F.lit(np.array(self.weights)),
            lambda value, weight: value * weight,
        )
        prediction = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        return (
            dataset.withColumn("_lifted", self.waves.lift())
            .withColumn(PREDICTION, prediction)
            .drop("_lifted")
        )
