"""Check forests whose subtrees are grown in Spark tasks against a brute-force split search."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flatworth.ml.boosting.bins import HistogramLayout
from flatworth.ml.boosting.trees import TreeSpec
from flatworth.ml.forest.fitting import (
    BootstrapSampler,
    BinnedBlock,
    _BootstrapPass,
    fit_top_trees,
)
from flatworth.ml.forest.subtrees import predict_leaf_values, grow_subtrees
from flatworth.ml.learners import Forest, fit_model, get_known_categories
from flatworth.ml.preprocessing import FeatureSpec, learn_preprocessing, predict
from tests.support import r2

SPEC = FeatureSpec(key="id", label="y", numeric=("a", "b"), category="kind")


@pytest.fixture(scope="module")
def rows(spark):
    rng, n = np.random.default_rng(3), 900
    a, b = rng.integers(0, 20, (2, n)).astype(float)
    kind = rng.choice(np.array(["p", "q", "", None]), n)
    a[:300], b[:300], kind[:300] = 5, np.nan, "p"
    y = (
        1000
        + 8 * a
        + np.nan_to_num(b - 10) ** 2
        + 60 * (kind == "q")
        + rng.normal(0, 5, n)
    )
    return spark.createDataFrame(
        pd.DataFrame({"id": np.arange(n) // 2, "y": y, "a": a, "b": b, "kind": kind})
    )


def brute_force_tree_predictions(bins, weights, depth, min_rows):
    """Fit a tree by exhaustive split search and return its predictions for the training sample."""

    def score_split(mask):
        return sum(
            child.sum().imag ** 2 / child.sum().real
            for child in (weights[mask], weights[~mask])
        )

    splits = [
        feature_bins > value
        for feature_bins in bins[:-1]
        for value in np.unique(feature_bins)
    ]
    splits += [bins[-1] == value for value in np.unique(bins[-1])]
    valid_splits = [
        mask
        for mask in splits
        if min(weights.real[mask].sum(), weights.real[~mask].sum()) >= min_rows
    ]
    predictions = np.full(len(weights), weights.sum().imag / weights.sum().real)
    if depth and valid_splits:
        mask = max(valid_splits, key=score_split)
        for child in (mask, ~mask):
            predictions[child] = brute_force_tree_predictions(
                bins[:, child], weights[child], depth - 1, min_rows
            )
    return predictions


@pytest.mark.parametrize(("depth", "min_rows"), [(6, 5), (30, 1)])
def test_top_trees_and_subtrees_match_brute_force(rows, depth, min_rows):
    is_holdout = F.col("id") % 4 == 0
    top_trees = fit_top_trees(
        rows,
        learn_preprocessing(rows.where(~is_holdout), SPEC),
        Forest(3, depth, min_rows),
        1,
        is_holdout,
    )
    binned = BinnedBlock(
        *(
            np.concatenate(column, axis=-1)
            for column in zip(*map(BinnedBlock.of, top_trees.blocks.collect()))
        )
    )
    model = top_trees.model()
    assert top_trees.regions.count > 1 and len(model.stages[0].trees()) == 3
    for tree_index, (top_tree, nodes) in enumerate(model.stages[0].trees()):
        weights = top_trees.regions.bootstrap.weights(binned, tree_index)
        assert not weights[binned.held_back].any()
        bins = np.ascontiguousarray(binned.bins[:, weights.real > 0])
        weights = weights[weights.real > 0]
        expected = brute_force_tree_predictions(bins, weights, depth, min_rows)
        np.testing.assert_allclose(
            predict_leaf_values(nodes, bins, top_tree.leaf_numbers(bins)),
            expected,
            atol=1e-5,
        )
    predictions_df = predict(model, rows.where(is_holdout)).select("y", "prediction")
    assert sorted(map(tuple, top_trees.held_back_predictions().collect())) == sorted(
        map(tuple, predictions_df.collect())
    )


def test_bootstrap_samples_are_full_size_and_independent():
    n = 100_000
    random_bits = np.random.default_rng(1).integers(2**64, size=n, dtype=np.uint64)
    block = BinnedBlock(np.zeros(n, bool), np.ones(n), random_bits, np.zeros((1, n)))
    counts = np.array(
        [
            BootstrapSampler(0.0, 1.0).weights(block, tree_index).real
            for tree_index in range(80)
        ]
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(counts), np.eye(80), atol=0.03)


def test_large_forest_is_saved_with_preprocessing(rows, store, monkeypatch):
    monkeypatch.setattr("flatworth.ml.learners.MAX_HISTOGRAM_LEAVES", 100)
    monkeypatch.setattr("flatworth.ml.learners.BYTES_PER_LEAF", 2**40)
    model = fit_model(rows, SPEC, Forest(trees=4))
    store.save_model("forest", model)
    scored = predict(
        store.load_model("forest"), predict(model, rows, "before"), "after"
    ).toPandas()
    assert (
        scored.before.equals(scored.after)
        and scored.after.between(scored.y.min(), scored.y.max()).all()
    )
    assert r2(scored.y, scored.after) > 0.9 and get_known_categories(model) == [
        "",
        "p",
        "q",
    ]


@pytest.mark.parametrize(("depth", "min_rows"), [(5, 5), (30, 1)])
def test_histogram_subtraction_produces_identical_subtrees(
    monkeypatch, depth, min_rows
):
    rng = np.random.default_rng(2)
    bin_counts = [20, 2, 2, 1, 7, 300]
    n = 4000
    bins = np.array(
        [rng.integers(n_bins, size=n, dtype=np.uint16) for n_bins in bin_counts]
    )
    weights = rng.integers(1, 4, n) * (
        1 + 1j * (rng.integers(-9, 9, n) + bins[0] * bins[1])
    )

    def fit_subtrees(bins_per_row):
        monkeypatch.setattr(
            "flatworth.ml.forest.subtrees.KEPT_BINS_PER_ROW", bins_per_row
        )
        return grow_subtrees(
            bins,
            bin_counts,
            weights,
            np.arange(n) % 3,
            np.array([depth, 2, 0]),
            min_rows,
        ).tolist()

    without_subtraction = fit_subtrees(0)
    assert len(without_subtraction) > 30 and fit_subtrees(1) == without_subtraction
    monkeypatch.delattr("flatworth.ml.forest.subtrees._choose_cuts")
    assert fit_subtrees(10_000) == without_subtraction


def test_top_trees_skip_holdout_rows(monkeypatch):
    rng = np.random.default_rng(4)
    sampler = BootstrapSampler(3.0, 0.25)
    row_counts = []
    original_add_rows = _BootstrapPass._add_rows
    random_bits = rng.integers(2**64, size=100, dtype=np.uint64)
    bins = rng.integers(5, size=(2, 100), dtype=np.uint8)
    block = BinnedBlock(np.arange(100) < 40, 9 * rng.random(100), random_bits, bins)

    def spy_add_rows(self, sums, top_tree, leaves, cells, weights):
        row_counts.append(len(leaves))
        original_add_rows(self, sums, top_tree, leaves, cells, weights)

    monkeypatch.setattr(_BootstrapPass, "_add_rows", spy_add_rows)
    root_pass = _BootstrapPass(
        HistogramLayout([5, 5]), [], {}, {0: [TreeSpec([], np.zeros(1), [0])]}, sampler
    )
    sums = dict(root_pass._sum([block, block.take(np.arange(40))]))
    assert row_counts == [60, 0] and sums[0, 0][0] == sampler.weights(block, 0).sum()
