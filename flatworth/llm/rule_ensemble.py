"""A sparse rule ensemble for two classes, after Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Shallow boosted trees propose rules: every path from a root to a node is a conjunction of thresholds. A logistic
regression with a lasso penalty then keeps a few of them, and those are compiled into one column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from flatworth.llm.gru import sigmoid


class Condition(NamedTuple):
    """A statistic is above a threshold, or at most that."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleSettings:
    """How rules are proposed and weighed. A higher `penalty`, per unit of weight and row, keeps fewer."""

    trees: int = 30
    max_depth: int = 3
    min_leaf_rows: int = 3
    row_share: float = 0.5
    statistic_share: float = 0.7
    learning_rate: float = 0.15
    penalty: float = 0.001
    iterations: int = 1500
    seed: int = 42


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of class 1 are the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistic: Callable[[str], Column] = F.col) -> Column:
        """The model as an expression over the columns that `statistic` gives by name."""
        terms = (
            F.when(evaluate_rule(rule, statistic), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def evaluate_rule[Values: (np.ndarray, Column)](
    rule: Rule, statistic: Callable[[str], Values]
) -> Values:
    """Whether all conditions are met, for arrays and columns alike."""
    return reduce(
        and_,
        (
            statistic(name) > at if above else statistic(name) <= at
            for name, above, at in rule
        ),
    )


def fit_rules(
    statistics: pd.DataFrame,
    labels: np.ndarray,
    settings: RuleSettings = RuleSettings(),
) -> RuleEnsemble:
    """Fit an ensemble to labels of 0 and 1. Without both classes it is only an intercept, their smoothed log-odds."""
    n_ones = int(labels.sum())
    if n_ones in (0, len(labels)):
        return RuleEnsemble(
            float(np.log((n_ones + 1) / (len(labels) - n_ones + 1))), {}
        )
    columns = {name: statistics[name].to_numpy() for name in statistics}
    # Of rules that hold for the same rows, the shortest stays.
    longest_first = sorted(
        _generate_candidate_rules(columns, labels, settings), key=len, reverse=True
    )
    rules = list(
        {
            np.packbits(evaluate_rule(rule, columns.get)).tobytes(): rule
            for rule in longest_first
        }.values()
    )
    design = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(evaluate_rule(rule, columns.get) for rule in rules),
        ]
    )
    intercept, *weights = fit_lasso_logistic(
        design, labels, settings.penalty, settings.iterations
    ).tolist()
    kept = sorted(zip(rules, weights), key=lambda pair: -abs(pair[1]))
    return RuleEnsemble(intercept, {rule: weight for rule, weight in kept if weight})


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float, iterations: int
) -> np.ndarray:
    """Minimize the mean log-loss plus `penalty` times the absolute weights but the first, the intercept's, by FISTA."""
    # Rows that meet the same rules are one weighted row. Centring the rules only moves the intercept, and speeds it up.
    pattern, _ = pd.factorize(
        np.array([row.tobytes() for row in np.packbits(design, axis=1)], object)
    )
    shares = np.bincount(pattern) / len(labels)
    positives = np.bincount(pattern, labels) / len(labels)
    means = np.append(0, design[:, 1:].mean(axis=0))
    rows = design[np.unique(pattern, return_index=True)[1]] - means

    step = 4 / np.linalg.eigvalsh((rows.T * shares) @ rows)[-1]
    shrinkage = np.append(0, np.full(len(means) - 1, step * penalty))
    weights = ahead = np.zeros(len(means))
    for number in range(iterations):
        moved = ahead - step * (rows.T @ (shares * sigmoid(rows @ ahead) - positives))
        previous = weights
        weights = np.sign(moved) * np.maximum(np.abs(moved) - shrinkage, 0)
        ahead = weights + number / (number + 3) * (weights - previous)
    return np.append(weights[0] - means @ weights, weights[1:])


def _generate_candidate_rules(
    columns: dict[str, np.ndarray], labels: np.ndarray, settings: RuleSettings
) -> Iterator[Rule]:
    """The paths of regression trees, each fitted to what the earlier ones leave of a random part of the labels."""
    random = np.random.default_rng(settings.seed)
    residuals = labels - labels.mean()

    def grow(path: Rule, rows: np.ndarray, is_drawn: np.ndarray) -> Iterator[Rule]:
        drawn = rows[is_drawn[rows]]
        names = [name for name in columns if random.random() < settings.statistic_share]
        cut = len(path) < settings.max_depth and _find_best_split(
            columns, names, drawn, residuals, settings.min_leaf_rows
        )
        if not cut:
            residuals[rows] -= (
                settings.learning_rate * residuals[drawn].sum() / max(len(drawn), 1)
            )
            return
        for condition in (cut, cut._replace(is_above=False)):
            yield (*path, condition)
            yield from grow(
                (*path, condition),
                rows[evaluate_rule((condition,), lambda name: columns[name][rows])],
                is_drawn,
            )

    for _ in range(settings.trees):
        yield from grow(
            (), np.arange(len(labels)), random.random(len(labels)) < settings.row_share
        )


def _find_best_split(
    columns: dict[str, np.ndarray],
    names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    min_rows: int,
) -> Condition | None:
    """The threshold, midway between two values, that lowers the squared error of the rows most."""
    best, best_gain = None, 1e-9
    if len(rows) < 2 * min_rows:
        return best
    centred = residuals[rows] - residuals[rows].mean()
    n_below = np.arange(min_rows, len(rows) - min_rows + 1)
    for name in names:
        order = np.argsort(columns[name][rows])
        values = columns[name][rows[order]]
        below = values[n_below - 1]
        above = values[n_below]
        sums_below = np.cumsum(centred[order])[n_below - 1]
        gains = (
            (below < above) * sums_below**2 * (1 / n_below + 1 / (len(rows) - n_below))
        )
        if gains[place := gains.argmax()] > best_gain:
            best = Condition(name, True, float(below[place] + above[place]) / 2)
            best_gain = gains[place]
    return best
