"""Linear baseline: ridge regression fitted from aggregated sufficient statistics.

Minimizes the sum of squared errors plus `penalty` times the sum of squared weights, with an unpenalized
intercept. Each row is encoded as a vector: 1, its centred features and label, and non-null indicators
for the features. Imputation and standardization are linear in that vector, so a single pass that computes
its Gram matrix per fold, and its sum per fold and category, covers all cross-validation folds. The feature
means and standard deviations are derived from the same sums.

Given the other weights, a category's optimal offset is the sum of its residuals divided by n + penalty.
Substituting that back leaves one equation per numeric feature, regardless of the number of rows and
categories. Per-category sums and offsets are DataFrames, collected to the driver only if they are small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.arrays import lists_to_matrix, matrix_to_lists, sum_arrays
from flatworth.ml.preprocessing import PREDICTION, FeatureSpec, number_sql
from flatworth.operators.lookup import materialize, build_lookup_table
from flatworth.runtime import Batches, create_local_table, map_batches

OFFSETS_SCHEMA = "_fold bigint, _category string, _offset double"
CELLS_PER_TASK = 100_000
# Fold ID assigned to all rows when fitting without cross-validation; the single model holds out fold 0.
NO_FOLD = -1
# Sample size for the centring medians. Any centre gives the same fit; a representative one limits rounding error.
CENTRE_ROWS = 25
# A feature is constant, up to rounding error, if its squared deviations are at most this fraction of its sum of squares.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Ridge:
    """Ridge regression hyperparameters."""

    penalty: float = 1.0


@dataclass(frozen=True)
class LinearCoefficients:
    """An intercept and one weight per numeric feature, standardized by the `means` and `scales` of `n_rows` rows."""

    n_rows: int
    intercept: float
    weights: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]


@dataclass(frozen=True)
class RidgeModel:
    """Coefficients for each held-out fold, and a table with the `_offset` of each `_fold` and known `_category`."""

    spec: FeatureSpec
    lines: dict[int, LinearCoefficients]
    offsets: DataFrame

    def terms(self, fold: int = 0) -> DataFrame:
        """Return all coefficients of a fold as `term` and `weight` columns."""
        numeric_terms = {
            "intercept": self.lines[fold].intercept,
            **self.lines[fold].weights,
        }
        term_name = F.concat(F.lit(f"{self.spec.category}="), "_category")
        category_terms = self.offsets.where(F.col("_fold") == fold).select(
            term_name, "_offset"
        )
        return create_local_table(
            self.offsets.sparkSession,
            numeric_terms.items(),
            "term string, weight double",
        ).union(category_terms)

    def transform(self, df: DataFrame, fold: str = "0") -> DataFrame:
        """Add `prediction` using the model selected by the SQL expression `fold`; null if that fold has no model."""

        def coefficient_sql(getter: Callable[[LinearCoefficients], float]) -> str:
            values = (
                f"{getter(self.lines[n])!r}D" if n in self.lines else "NULL"
                for n in range(max(self.lines) + 1)
            )
            return f"get(array({', '.join(values)}), {fold})"

        def term_sql(name: str) -> str:
            mean = coefficient_sql(lambda coefs: coefs.means[name])
            slope = coefficient_sql(
                lambda coefs: coefs.weights[name] / coefs.scales[name]
            )
            return f"{slope} * coalesce({number_sql(name)} - {mean}, 0D)"

        terms = [
            coefficient_sql(lambda coefs: coefs.intercept),
            "coalesce(_offset, 0D)",
            *map(term_sql, self.spec.numeric),
        ]
        join_conditions = [
            F.expr(fold) == F.col("_fold"),
            F.col(self.spec.category) == F.col("_category"),
        ]
        prediction = F.expr(" + ".join(terms))
        return (
            df.join(self.offsets, join_conditions, "left")
            .withColumn(PREDICTION, prediction)
            .drop(*self.offsets.columns)
        )


def fit_ridge(df: DataFrame, spec: FeatureSpec, ridge: Ridge) -> RidgeModel:
    """Fit preprocessing and weights on all labelled rows in a single pass."""
    model = fit_ridge_folds(df, spec, F.lit(NO_FOLD), 1, ridge)
    if not model.lines:
        raise ValueError("there are no rows to learn from")
    return model


def fit_ridge_folds(
    df: DataFrame, spec: FeatureSpec, fold: Column, n_folds: int, ridge: Ridge
) -> RidgeModel:
    """Fit preprocessing and weights on each fold's training rows, skipping folds with no labelled training rows."""
    folds = list(range(n_folds))
    penalty = ridge.penalty
    width = 2 * len(spec.numeric) + 2
    numeric_values = F.expr(
        f"array({', '.join(map(number_sql, (*spec.numeric, spec.label)))}) AS numbers"
    )
    labelled_df = df.where(f"{number_sql(spec.label)} IS NOT NULL")
    projected_df = labelled_df.select(
        fold.cast("bigint").alias("fold"),
        F.col(spec.category).alias("category"),
        numeric_values,
    )
    sample = pd.DataFrame(
        [row.numbers for row in projected_df.take(CENTRE_ROWS)],
        columns=[*spec.numeric, spec.label],
    )
    centres = sample.astype(float).median().fillna(0).to_numpy()
    sums_df = materialize(_sum_vectors(projected_df, centres))
    local_sums = sums_df.toArrow() if sums_df.isLocal() else None

    def compute_training_moments(sums: pa.Table) -> pa.Table:
        """Return each fold's training Gram matrix, followed by the correction for these categories' offsets."""
        gram_rows = sums.filter(sums["category"].is_null()).to_pylist()
        moments = [
            np.append(
                sum(
                    (
                        np.array(row["sums"])
                        for row in gram_rows
                        if row["fold"] != held_out
                    ),
                    np.zeros(width**2),
                ),
                vectors.T / (vectors[:, 0] + penalty) @ vectors,
            )
            for held_out, _, vectors in _iter_training_fold_sums(sums, folds, width)
        ]
        return pa.table({"fold": folds, "sums": matrix_to_lists(np.array(moments))})

    if local_sums is None:
        partial_moments = _map_by_category(
            sums_df, compute_training_moments, "fold bigint, sums array<double>"
        )
        moments = dict(
            partial_moments.groupBy("fold").agg(sum_arrays("sums")).collect()
        )
    else:
        moments = dict(
            zip(folds, compute_training_moments(local_sums)["sums"].to_numpy())
        )
    solutions = {
        fold_id: _solve_ridge(
            *np.reshape(training_moments, (2, width, width)), spec, centres, penalty
        )
        for fold_id, training_moments in moments.items()
        if training_moments[0] > 0
    }
    residual_weights = dict.fromkeys(folds, np.zeros(width)) | {
        fold_id: vector for fold_id, (_, vector) in solutions.items()
    }

    def compute_offsets(sums: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(
                [
                    np.full(len(categories), held_out),
                    categories,
                    vectors @ residual_weights[held_out] / (vectors[:, 0] + penalty),
                ],
                ["_fold", "_category", "_offset"],
            )
            for held_out, categories, vectors in _iter_training_fold_sums(
                sums, folds, width
            )
        )

    if local_sums is None:
        offsets_df = _map_by_category(sums_df, compute_offsets, OFFSETS_SCHEMA)
    else:
        offsets_df = df.sparkSession.createDataFrame(
            compute_offsets(local_sums), OFFSETS_SCHEMA
        )
    return RidgeModel(
        spec,
        {fold_id: coefs for fold_id, (coefs, _) in solutions.items()},
        build_lookup_table(offsets_df),
    )


def _sum_vectors(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Sum row vectors into `sums` per `fold` and `category`; the null category holds the fold's Gram matrix."""

    def sum_batches(batches: Batches) -> Batches:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            matrix = lists_to_matrix(batch["numbers"])
            is_present = ~np.isnan(matrix)
            vectors = np.column_stack(
                [
                    np.ones(len(batch)),
                    np.where(is_present, matrix - centres, 0),
                    is_present[:, :-1],
                ]
            )
            for fold_id in np.unique(folds):
                fold_vectors, categories = (
                    vectors[folds == fold_id],
                    batch["category"].filter(folds == fold_id).dictionary_encode(),
                )
                codes, n_categories = categories.indices.fill_null(
                    len(categories.dictionary)
                ).to_numpy(), len(categories.dictionary)
                totals = np.array(
                    [
                        np.bincount(codes, column)[:n_categories]
                        for column in fold_vectors.T
                    ]
                ).T
                gram = np.einsum("ri,rj->ij", fold_vectors, fold_vectors).reshape(1, -1)
                for keys, values in (
                    (categories.dictionary, totals),
                    (pa.nulls(1, pa.string()), gram),
                ):
                    columns = {
                        "fold": np.full(len(keys), fold_id),
                        "category": keys,
                        "sums": matrix_to_lists(values),
                    }
                    yield pa.record_batch(columns)

    partial_sums = map_batches(
        df, sum_batches, "fold bigint, category string, sums array<double>"
    )
    return partial_sums.groupBy("fold", "category").agg(sum_arrays("sums"))


def _map_by_category(
    sums_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to sums too large to collect, hash-bucketed so that each category stays in one task."""
    bucket = F.pmod(
        F.xxhash64("category"), F.lit(math.ceil(sums_df.count() / CELLS_PER_TASK))
    )
    return sums_df.groupBy(bucket).applyInArrow(func, schema)


def _iter_training_fold_sums(
    sums: pa.Table, folds: Iterable[int], width: int
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Yield each held-out fold, the categories in its training rows, and their summed vectors."""
    sums = sums.drop_null()
    categories = sums["category"].combine_chunks().dictionary_encode()
    vectors = sums["sums"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    for held_out in folds:
        totals = np.zeros((len(categories.dictionary), width))
        is_training = sums["fold"].to_numpy() != held_out
        np.add.at(
            totals, categories.indices.to_numpy()[is_training], vectors[is_training]
        )
        yield held_out, categories.dictionary.filter(totals[:, 0] > 0), totals[
            totals[:, 0] > 0
        ]


def _solve_ridge(
    gram: np.ndarray,
    offset_correction: np.ndarray,
    spec: FeatureSpec,
    centres: np.ndarray,
    penalty: float,
) -> tuple[LinearCoefficients, np.ndarray]:
    """Solve the normal equations; return the coefficients and the weights that map a row vector to its residual."""
    n, n_rows = len(spec.numeric), gram[0, 0]
    totals = gram[0, 1 : n + 1]
    sum_squares = gram.diagonal()[1 : n + 1]
    n_present = gram[0, n + 2 :]
    centred_means = totals / np.maximum(n_present, 1)
    squared_deviations = sum_squares - totals * centred_means
    has_variance = squared_deviations > ROUNDING_TOLERANCE * sum_squares
    scales = np.sqrt(np.where(has_variance, squared_deviations / n_rows, 1))
    # Linear map from a row vector to [1, standardized features, centred label].
    transform = np.eye(n + 2, len(gram))
    transform[1:-1, n + 2 :] = np.diag(-centred_means)
    transform[1:-1] *= (has_variance / scales)[:, None]

    scaled_gram = transform @ (gram - offset_correction) @ transform.T
    solution = np.linalg.solve(
        scaled_gram[:-1, :-1] + np.diag([0.0] + [penalty] * n), scaled_gram[:-1, -1]
    )
    by_feature = (
        dict(zip(spec.numeric, values.tolist()))
        for values in (solution[1:], centres[:-1] + centred_means, scales)
    )
    return (
        LinearCoefficients(int(n_rows), float(solution[0] + centres[-1]), *by_feature),
        np.append(-solution, 1) @ transform,
    )
