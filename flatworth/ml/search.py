"""Randomized search over boosting hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatworth.ml.boosting.trees import Boosting
from flatworth.ml.validation import Folds
from flatworth.runtime import create_local_table

RESULTS_SCHEMA = """
    candidate int, learning_rate double, rounds int, max_leaves int, min_leaf_rows int, l2 double, max_depth int,
    n_train bigint, cv_rmse double, rmse_std double,
    folds array<struct<fold: int, n_fit: bigint, n_held: bigint, rmse: double, seconds: double>>
"""


@dataclass(frozen=True)
class SearchSpace:
    """The number of candidates to sample and the inclusive range of each hyperparameter."""

    candidates: int = 8
    l2: tuple[float, float] = (0.0, 1.0)
    learning_rate: tuple[float, float] = (0.03, 0.25)
    max_depth: tuple[int, int] = (3, 11)
    rounds: tuple[int, int] = (80, 199)
    max_leaves: tuple[int, int] = (15, 79)
    min_leaf_rows: tuple[int, int] = (10, 99)

    def draw(self, seed: int) -> list[Boosting]:
        """Sample candidates uniformly. Results for a given seed are reproducible across NumPy versions."""
        rng = np.random.RandomState(seed)

        def sample_int(low: int, high: int) -> int:
            return int(rng.randint(low, high + 1))

        return [
            Boosting(
                l2=rng.uniform(*self.l2),
                learning_rate=rng.uniform(*self.learning_rate),
                max_depth=sample_int(*self.max_depth),
                rounds=sample_int(*self.rounds),
                max_leaves=sample_int(*self.max_leaves),
                min_leaf_rows=sample_int(*self.min_leaf_rows),
            )
            for _ in range(self.candidates)
        ]


def rank_candidates(folds: Folds, candidates: Sequence[Boosting]) -> DataFrame:
    """Return each candidate's index, hyperparameters, RMSE mean and standard deviation, per-fold results and rank."""
    if not folds.usable:
        raise ValueError("there are too few rows to cross-validate")
    rows = []
    for candidate_id, (c, fold_scores) in enumerate(
        zip(candidates, folds.score_boosting(candidates))
    ):
        settings = (
            c.learning_rate,
            c.rounds,
            c.max_leaves,
            c.min_leaf_rows,
            c.l2,
            c.max_depth,
        )
        fold_rmses = [score.rmse for score, _ in fold_scores]
        fold_details = [
            (score.fold, score.n_fit, score.n_held, score.rmse, seconds)
            for score, seconds in fold_scores
        ]
        rows.append(
            (
                candidate_id,
                *settings,
                folds.n_rows,
                fmean(fold_rmses),
                pstdev(fold_rmses),
                fold_details,
            )
        )
    results_df = create_local_table(folds.rows.sparkSession, rows, RESULTS_SCHEMA)
    return results_df.withColumn(
        "rank", F.rank().over(Window.orderBy("cv_rmse"))
    ).orderBy("rank", "candidate")
