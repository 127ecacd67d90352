"""Central configuration for all training jobs."""

from __future__ import annotations

from dataclasses import dataclass

from flatworth.ml.boosting.trees import Boosting
from flatworth.ml.learners import MAX_DEPTH, Forest, Tree
from flatworth.ml.ridge import Ridge
from flatworth.ml.search import SearchSpace
from flatworth.ml.support_vectors import SupportVectors

# Best hyperparameters from the search originally used to select the price model.
TUNED_BOOSTING = Boosting(
    learning_rate=0.2192,
    rounds=100,
    max_leaves=53,
    min_leaf_rows=27,
    l2=0.4668,
    max_depth=9,
)


@dataclass(frozen=True)
class Recipe:
    """The models to compare, the hyperparameter search space, and the fallback settings if no search has been run."""

    ridge: Ridge = Ridge()
    tree: Tree = Tree()
    forest: Forest = Forest()
    boosting: Boosting = Boosting()
    comparison_folds: int = 5
    search: SearchSpace = SearchSpace()
    search_folds: int = 3
    tuned: Boosting = TUNED_BOOSTING
    patience: int = 10
    full_forest: Forest = Forest(max_depth=MAX_DEPTH, min_leaf_rows=1, trees_at_once=20)
    support_vectors: SupportVectors = SupportVectors()


DEFAULT_TRAINING_CONFIG = Recipe()
