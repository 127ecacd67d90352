"""Tests for storage, reuse of computation and cache cleanup in boosting passes."""

import numpy as np
import pytest

from flatworth.functions.arrays import matrix_to_lists
from flatworth.ml.boosting.bins import Bins, HistogramLayout
from flatworth.ml.boosting.fitting import boost
from flatworth.ml.boosting.passes import Block, TrainingPass
from flatworth.ml.boosting.trees import Boosting, TreeSpec, RowRouter
from flatworth.ml.preprocessing import FeatureSpec, learn_preprocessing, predict

SPEC = FeatureSpec(key="id", label="y", numeric=("a", "b"), category="kind")


@pytest.fixture(scope="module")
def rows(spark):
    columns = "id % 7 AS a", "id % 11 AS b", "string(1000 + id % 300) AS kind"
    return (
        spark.range(6000)
        .selectExpr("id", *columns)
        .selectExpr("*", "a * b + IF(kind = '1299', 500, 0) AS y")
    )


@pytest.mark.parametrize("n_splits", [0, 1, 40, 255, 300])
def test_splits_route_rows_to_expected_leaves(n_splits):
    rng = np.random.default_rng(n_splits)
    bins = [*rng.integers(20, size=(4, 3000), dtype=np.uint8)]
    splits = [rng.integers([i + 1, 4, 20]).tolist() for i in range(n_splits)]
    expected = np.zeros(3000, int)
    for new_leaf, (leaf, feature, split_bin) in enumerate(splits, start=1):
        expected[
            (expected == leaf)
            & (
                bins[feature] == split_bin
                if feature == 3
                else bins[feature] > split_bin
            )
        ] = new_leaf
    tree = TreeSpec(splits, rng.random(n_splits + 1), [])
    assert (tree.leaf_numbers(bins) == expected).all() and (
        tree.predict(bins) == tree.values[expected]
    ).all()


def test_compact_bin_storage_preserves_all_categories(rows):
    boosted = boost(
        rows, learn_preprocessing(rows, SPEC), [Boosting(rounds=1, max_depth=1)]
    )
    assert boosted.ensembles[0].finished[0].splits == [(0, 2, 299)]
    assert boosted.blocks.toArrow().nbytes < 6000 * 21


def test_finished_trees_are_periodically_applied_to_cached_residuals(
    spark, rows, monkeypatch
):
    pending_counts = []
    seen_blocks = []
    original_run = TrainingPass.run

    def spy_run(self, blocks):
        pending_counts.append(len(self.finished[0]))
        seen_blocks.append(blocks)
        return original_run(self, blocks)

    monkeypatch.setattr(TrainingPass, "run", spy_run)
    boosted = boost(
        rows,
        learn_preprocessing(rows, SPEC),
        [Boosting(rounds=14, max_depth=1, overlap=1)],
    )
    assert max(pending_counts) <= 5 and not any(
        blocks.is_cached for blocks in seen_blocks
    )
    [rmse] = (
        predict(boosted.model(), rows)
        .selectExpr("sqrt(avg(pow(y - prediction, 2)))")
        .first()
    )
    assert boosted.ensembles[0].errors[-1].fit_rmse == pytest.approx(rmse)


def test_prediction_combines_multiple_arrow_batches(rows, setting):
    [model] = (
        boost(rows, learn_preprocessing(rows, SPEC), [Boosting(rounds=1, max_depth=1)])
        .model()
        .stages
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    batch_sizes_df = model._with_predictions(
        rows.coalesce(1), lambda binned: np.full(len(binned[0]), len(binned[0]))
    )
    assert sorted(
        row["count"] for row in batch_sizes_df.groupBy("prediction").count().collect()
    ) == [1800, 4200]


def test_non_overlapping_tree_uses_histogram_subtraction_without_shuffle(
    rows, monkeypatch
):
    leaf_counts, original_run = [], TrainingPass.run

    def spy_run(self, blocks):
        leaf_counts.extend(
            (len(tree.open), len(tree.counted)) for tree in self.growing[0]
        )
        return original_run(self, blocks)

    def fit_first_tree(overlap):
        [tree] = (
            boost(
                rows, preprocessing, [Boosting(rounds=1, max_depth=4, overlap=overlap)]
            )
            .ensembles[0]
            .finished
        )
        return tree.splits, tree.values.tolist()

    preprocessing = learn_preprocessing(rows, SPEC)
    with monkeypatch.context() as patch:
        patch.setattr("flatworth.ml.boosting.passes.MAX_FETCHED_CELLS", 0)
        without_subtraction = fit_first_tree(overlap=2)
        with_shuffle = fit_first_tree(overlap=1)
    monkeypatch.setattr(TrainingPass, "run", spy_run)
    monkeypatch.delattr("pyspark.RDD.reduceByKey")
    assert fit_first_tree(overlap=1) == with_shuffle == without_subtraction
    assert leaf_counts == [(1, 1), (1, 1), (2, 1), (4, 2)]


def test_router_caches_split_comparisons_across_trees():
    bins = [np.arange(13, dtype=np.uint8), np.arange(13, dtype=np.uint8) % 3]
    router = RowRouter(bins)
    assert (
        router.leaves(TreeSpec([(0, 0, 9)], np.zeros(2), [])).tolist()
        == [0] * 10 + [1] * 3
    )
    bins[0] = None
    assert router.leaves(
        TreeSpec([(0, 1, 2), (0, 0, 9)], np.zeros(3), [])
    ).tolist() == [0, 0, 1] * 3 + [0, 2, 1, 2]


def test_overlapping_trees_share_aggregation_and_get_exact_histograms(monkeypatch):
    rng = np.random.default_rng(5)
    layout = HistogramLayout([20] * 4)
    n = 30_000
    bins, residuals = [*rng.integers(20, size=(4, n), dtype=np.uint8)], rng.integers(
        -999, 999, n
    ) / 8
    trees = []
    for n_splits in (300, 30, 7, 3, 1, 0):
        splits = [rng.integers([i + 1, 4, 20]).tolist() for i in range(n_splits)]
        trees.append(
            TreeSpec(
                splits,
                rng.integers(-99, 99, n_splits + 1) / 8,
                [*range(0, n_splits + 1, 2)],
            )
        )
    calls = []
    original_add_rows = TrainingPass._add_rows
    monkeypatch.setattr(
        TrainingPass, "_add_rows", lambda *args: calls.append(original_add_rows(*args))
    )
    blocks = [
        Block(is_holdout, bins, {0: residuals}) for is_holdout in (False, True, False)
    ]
    sums = dict(TrainingPass(layout, [Boosting()], {0: []}, {0: trees})._sum(blocks))
    assert len(calls) <= len(trees)
    for tree_index, tree in enumerate(trees):
        expected = np.zeros((len(tree.values), 4, 20), complex)
        for feature, feature_bins in enumerate(bins):
            np.add.at(
                expected,
                (tree.leaf_numbers(bins), feature, feature_bins),
                2 + 2j * residuals,
            )
        assert sums[0, tree_index].tolist() == [
            *expected[:, 0].sum(axis=1),
            *expected[tree.open].ravel(),
        ]
        residuals = residuals - tree.predict(bins)


@pytest.mark.parametrize("edges", [[], [0.0], [*np.arange(-9, 9) / 2]])
def test_binning_with_few_edges_matches_searchsorted_without_calling_it(
    edges, monkeypatch
):
    values = np.array([*np.arange(-20, 20) / 4, -0.0, -np.inf, np.inf, np.nan])
    expected = np.searchsorted(edges, values).tolist()
    monkeypatch.delattr(np, "searchsorted")
    assert Bins(["a"], [edges], "kind", []).of_numbers(
        matrix_to_lists(values[:, None])
    ).tolist() == [expected]


def test_partition_count_rounds_up_to_multiple_of_core_count(spark, rows, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("flatworth.runtime.MAX_PARTITION_ROWS", 6000 / (cores + 0.5))
    blocks = boost(
        rows, learn_preprocessing(rows, SPEC), [Boosting(rounds=1, max_depth=1)]
    ).blocks
    assert blocks.rdd.getNumPartitions() == 2 * cores
