"""Test preprocessing, ridge regression and boosting against NumPy reference implementations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flatworth.ml.boosting.bins import HistogramLayout, fit_bins
from flatworth.ml.boosting.fitting import boost
from flatworth.ml.boosting.trees import Boosting, should_stop_early
from flatworth.ml.learners import Forest, Tree, fit_model, prepare_training_data
from flatworth.ml.preprocessing import (
    FEATURE_VECTOR,
    FeatureSpec,
    learn_preprocessing,
    predict,
)
from flatworth.ml.recipe import DEFAULT_TRAINING_CONFIG
from flatworth.ml.ridge import Ridge, fit_ridge
from flatworth.ml.support_vectors import SupportVectors
from tests.support import r2

SPEC = FeatureSpec(
    key="id", label="y", numeric=("a", "b", "gaps", "constant"), category="kind"
)
SMALL_BOOSTING = Boosting(
    learning_rate=0.3, rounds=4, max_leaves=6, min_leaf_rows=15, l2=2.0, max_depth=3
)


@pytest.fixture(scope="module")
def frame():
    rng, n = np.random.default_rng(5), 600
    a, b, with_missing = rng.integers(0, 20, (3, n)).astype(float)
    kind = rng.choice(np.array(["p", "q", "", None]), n)
    y = 1000 + 8 * a + (b - 10) ** 2 + 60 * (kind == "q") + rng.normal(0, 5, n)
    with_missing[::7] = np.nan
    return pd.DataFrame(
        {
            "id": range(n),
            "y": y,
            "a": a,
            "b": b,
            "gaps": with_missing,
            "constant": 0.1,
            "kind": kind,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame).coalesce(2).cache()


def build_design_matrix(train_pdf, pdf):
    """Impute, standardize and one-hot encode `pdf` using statistics from `train_pdf`."""
    numeric_cols = list(SPEC.numeric)
    mean = train_pdf[numeric_cols].mean()
    scale = (
        train_pdf[numeric_cols]
        .fillna(mean)
        .std(ddof=0)
        .where(train_pdf[numeric_cols].nunique() > 1, 1.0)
    )
    one_hot = [pdf.kind == kind for kind in sorted(train_pdf.kind.dropna().unique())]
    return np.column_stack([(pdf[numeric_cols].fillna(mean) - mean) / scale, *one_hot])


def solve_ridge(train_pdf, penalty):
    matrix = np.insert(build_design_matrix(train_pdf, train_pdf), 0, 1.0, axis=1)
    penalties = np.diag([0.0] + [penalty] * (matrix.shape[1] - 1))
    return np.linalg.solve(matrix.T @ matrix + penalties, matrix.T @ train_pdf.y)


def brute_force_boosting_predictions(matrix, labels, settings):
    """Return predictions from standard best-first boosting with an exhaustive split search."""

    def score(mask):
        return residuals[mask].sum() ** 2 / (mask.sum() + settings.l2)

    predictions = np.full(len(labels), labels.mean())
    for _ in range(settings.rounds):
        residuals, leaves = labels - predictions, [(np.full(len(labels), True), 0)]
        while len(leaves) < settings.max_leaves:
            splits = [
                (leaf_index, leaf & (column <= threshold), leaf & (column > threshold))
                for leaf_index, (leaf, depth) in enumerate(leaves)
                for column in matrix.T
                for threshold in np.unique(column)
                if depth < settings.max_depth
            ]
            valid_splits = [
                split
                for split in splits
                if min(split[1].sum(), split[2].sum()) >= settings.min_leaf_rows
            ]
            if not valid_splits:
                break
            leaf_index, *children = max(
                valid_splits,
                key=lambda s: score(s[1]) + score(s[2]) - score(s[1] | s[2]),
            )
            _, depth = leaves.pop(leaf_index)
            leaves += [(child, depth + 1) for child in children]
        for leaf, _ in leaves:
            predictions[leaf] += (
                settings.learning_rate
                * residuals[leaf].sum()
                / (leaf.sum() + settings.l2)
            )
    return predictions


def collect_predictions(model, df):
    return predict(model, df).toPandas().sort_values("id").prediction.to_numpy()


def test_feature_vectors_use_only_training_statistics(rows, frame):
    preprocessor = learn_preprocessing(
        rows.where("id < 300 AND kind IS DISTINCT FROM 'p'"), SPEC
    )
    vectors = (
        preprocessor.transform(rows)
        .orderBy("id")
        .select(vector_to_array(F.col(FEATURE_VECTOR)))
        .toArrow()[0]
    )
    expected = build_design_matrix(frame[(frame.id < 300) & (frame.kind != "p")], frame)
    np.testing.assert_allclose(vectors.to_pylist(), expected, atol=1e-12)


def test_supports_high_cardinality_categories(spark, no_broadcasts):
    columns = (
        "id % 7 + IF(id % 25000 = 3, 300, 0) AS y",
        "id % 7 AS a",
        "0 AS b",
        "0 AS gaps",
        "0 AS constant",
    )
    df = spark.range(50_000).selectExpr("id", "string(id % 25000) AS kind", *columns)
    assert len(learn_preprocessing(df, SPEC).categories) == 25_000
    terms = dict(fit_ridge(df, SPEC, Ridge()).terms().collect())
    assert len(terms) == 25_005 and terms["kind=3"] == pytest.approx(200, abs=0.1)


def test_ridge_matches_closed_form_solution(rows, frame):
    terms = dict(fit_ridge(rows, SPEC, Ridge(penalty=3.0)).terms().collect())
    names = ["intercept", *SPEC.numeric, "kind=", "kind=p", "kind=q"]
    assert terms == pytest.approx(dict(zip(names, solve_ridge(frame, 3.0))), abs=1e-8)


@pytest.mark.parametrize("centre_rows", [0, 1])
def test_ridge_is_unaffected_by_centring_and_unlabelled_rows(
    rows, frame, monkeypatch, centre_rows
):
    monkeypatch.setattr("flatworth.ml.ridge.CENTRE_ROWS", centre_rows)
    unlabelled_df = rows.where("id < 50").withColumn("y", F.lit(None).cast("double"))
    weights = [
        row.weight
        for row in fit_ridge(rows.union(unlabelled_df), SPEC, Ridge()).terms().collect()
    ]
    assert sorted(weights) == pytest.approx(sorted(solve_ridge(frame, 1.0)), abs=1e-8)


def test_bins_are_equal_frequency_regardless_of_offset_outliers_or_partitioning(spark):
    def compute_bin_edges(ids_df):
        columns = {
            "a": "40.4 + id / 1e6",
            "b": "IF(id = 0, 1e15, id)",
            "gaps": "IF(id = 9, 0, 1)",
            "constant": "3",
        }
        df = ids_df.selectExpr(
            "id",
            "id AS y",
            "'p' AS kind",
            *(f"{v} AS {name}" for name, v in columns.items()),
        )
        preprocessor = learn_preprocessing(df, SPEC)
        edges_and_scalings = zip(
            fit_bins(df, preprocessor, max_bins=4).edges, preprocessor.scalings.values()
        )
        return [
            (np.array(edges) * scaling.scale + scaling.mean).round(6).tolist()
            for edges, scaling in edges_and_scalings
        ]

    a, b, rare, constant = compute_bin_edges(spark.range(0, 4000, 1, 1))
    assert a == pytest.approx(
        [40.401, 40.402, 40.403], abs=1e-5
    ) and b == pytest.approx([1000, 2000, 3000], abs=10)
    assert (rare, constant) == ([0], [])
    assert compute_bin_edges(spark.range(3999, -1, -1, 7))[0] == a


@pytest.mark.parametrize(
    "sizes", [(240, 2, 8, 2, 28, 255, 2, 32), (1, 1, 256), (3, 5, 17, 1)]
)
def test_feature_bundling_preserves_per_feature_histograms(sizes):
    rng = np.random.default_rng(1)
    layout = HistogramLayout(sizes)
    bins = [
        *(rng.integers(size, size=5000, dtype=np.uint8) for size in sizes[:-1]),
        np.arange(5000) % sizes[-1],
    ]
    cell_indices = [
        offset + cells.astype(int)
        for offset, cells in zip(layout.first_cells, layout.cells(bins))
    ]
    [histogram] = layout.histograms(
        np.bincount(np.concatenate(cell_indices), minlength=layout.n_cells)[None]
    )
    assert len(layout.bundles) < len(sizes)
    assert histogram.tolist() == [
        n
        for column, size in zip(bins, sizes)
        for n in np.bincount(column, minlength=size)
    ]


def test_boosting_without_overlap_matches_brute_force(rows, frame):
    settings = replace(SMALL_BOOSTING, overlap=1)
    expected = brute_force_boosting_predictions(
        build_design_matrix(frame, frame), frame.y.to_numpy(), settings
    )
    np.testing.assert_allclose(
        collect_predictions(fit_model(rows, SPEC, settings), rows), expected, rtol=1e-7
    )


def test_overlapping_trees_respect_leaf_limits_and_have_exact_leaf_values(rows, frame):
    settings = replace(SMALL_BOOSTING, rounds=8)
    model = fit_model(rows, SPEC, settings)
    bins = model.stages[-1].bins()
    trees = model.stages[-1].trees()
    numeric, categorical = (
        rows.orderBy("id")
        .select(*bins.inputs())
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
        .columns
    )
    binned = [*bins.of_numbers(numeric), bins.of_categories(categorical)]
    leaf_matrix = np.column_stack([tree.leaf_numbers(binned) for tree in trees])
    assert leaf_matrix.shape[1] == settings.rounds

    expected = pd.Series(frame.y.mean(), frame.index)
    for leaf_ids in leaf_matrix.T:
        residuals = (frame.y - expected).groupby(leaf_ids)
        assert (
            residuals.ngroups <= settings.max_leaves
            and residuals.size().min() >= settings.min_leaf_rows
        )
        expected += (
            settings.learning_rate
            * residuals.transform("sum")
            / (residuals.transform("size") + settings.l2)
        )
    np.testing.assert_allclose(collect_predictions(model, rows), expected, rtol=1e-7)
    sequential_predictions = brute_force_boosting_predictions(
        build_design_matrix(frame, frame), frame.y.to_numpy(), settings
    )
    assert r2(frame.y, expected) > r2(frame.y, sequential_predictions) - 0.02


def test_boosted_trees_are_independent_of_partitioning_update_interval_and_other_candidates(
    rows, monkeypatch
):
    def fit_trees(candidates):
        trees = boost(rows, preprocessor, candidates).ensembles[-1].finished
        return [(tree.splits, tree.values.tolist()) for tree in trees]

    preprocessor = learn_preprocessing(rows, SPEC)
    baseline_trees = fit_trees([SMALL_BOOSTING])
    monkeypatch.setattr("flatworth.runtime.MAX_PARTITION_ROWS", 70)
    monkeypatch.setattr("flatworth.ml.boosting.fitting.PASSES_PER_UPDATE", 3)
    assert (
        fit_trees([Boosting(rounds=1, max_depth=2), SMALL_BOOSTING]) == baseline_trees
    )


def test_boosting_uses_multiple_partitions_for_small_input(rows):
    blocks_df = boost(
        rows, learn_preprocessing(rows, SPEC), [Boosting(rounds=1, max_depth=1)]
    ).blocks
    assert blocks_df.select(F.spark_partition_id()).distinct().count() > 1


def test_boosting_stops_early_when_validation_error_stops_improving(rows):
    is_validation = F.col("id") % 4 == 0
    flipped_labels_df = rows.withColumn(
        "y", F.when(is_validation, 2250 - F.col("y")).otherwise(F.col("y"))
    )
    preprocessor = learn_preprocessing(flipped_labels_df.where(~is_validation), SPEC)
    result = boost(
        flipped_labels_df,
        preprocessor,
        [replace(SMALL_BOOSTING, rounds=50, patience=3)],
        is_validation,
    )

    curve = result.learning_curve().orderBy("round").toPandas()
    assert curve.is_last.tolist() == [False, False, False, True]
    assert curve.fit_rmse.is_monotonic_decreasing and set(
        zip(curve.n_fit, curve.n_valid)
    ) == {(450, 150)}
    predictions = result.held_back_predictions().toPandas()
    assert (
        (predictions.label - predictions.prediction) ** 2
    ).mean() ** 0.5 == pytest.approx(curve.valid_rmse.iloc[-1])


@pytest.mark.parametrize(
    ("errors", "stalled"),
    [
        ([5, 5], False),
        ([5, 5, 6], True),
        ([5, 4, 6], False),
        ([9, 4, 6, 4], True),
        ([None] * 3, False),
    ],
)
def test_early_stopping_patience(errors, stalled):
    assert should_stop_early(errors, patience=2) == stalled


@pytest.mark.parametrize(
    "learner",
    [SMALL_BOOSTING, Tree(), Forest(trees=2), SupportVectors(waves=4, passes=5)],
    ids=type,
)
def test_learners_fit_single_row_and_reject_empty_input(rows, frame, learner):
    single_row = frame[frame.kind.isna() & frame.gaps.isna()].iloc[0]
    model = fit_model(rows.where(F.col("id") == int(single_row.id)), SPEC, learner)
    np.testing.assert_allclose(collect_predictions(model, rows), single_row.y)
    with pytest.raises(ValueError, match="no rows"):
        fit_model(rows.where("id < 0"), SPEC, learner)


def test_svr_outperforms_ridge_on_nonlinear_data(rows, frame):
    train_df = rows.where("id < 450")
    test_df = rows.where("id >= 450")
    svr_model = fit_model(
        train_df, SPEC, SupportVectors(waves=60, gamma=0.1, passes=60)
    )
    ridge_model = fit_ridge(train_df, SPEC, Ridge())
    assert (
        r2(frame.y[450:], collect_predictions(svr_model, test_df))
        > 0.95
        > r2(frame.y[450:], collect_predictions(ridge_model, test_df))
    )


def test_full_forest_has_default_tree_count_and_single_row_leaves(spark):
    forest = DEFAULT_TRAINING_CONFIG.full_forest.estimator(1, seed=0)
    assert (
        forest.getMinInstancesPerNode(),
        forest.getMaxDepth(),
        forest.getBootstrap(),
    ) == (1, 30, True)
    assert (
        DEFAULT_TRAINING_CONFIG.full_forest.trees
        == DEFAULT_TRAINING_CONFIG.forest.trees
        == 80
    )
    with pytest.raises(MemoryError, match="spark.driver.memory"):
        next(DEFAULT_TRAINING_CONFIG.full_forest.fit(spark.range(1), 10**9, seed=0))


def test_forest_trained_in_batches_averages_all_trees(rows, frame):
    training_data = prepare_training_data(rows, learn_preprocessing(rows, SPEC))
    forest = Forest(trees=3, max_depth=2, trees_at_once=2)
    model = training_data.fit(forest, 1)
    trees = [tree for stage in model.stages for tree in getattr(stage, "trees", [])]
    row = model.transform(rows).first()
    assert len(trees) == 3 and row.prediction == pytest.approx(
        np.mean([tree.predict(row.features) for tree in trees])
    )
    summed_predictions = (
        training_data.fit_and_predict(forest, 1, rows, "id")
        .toPandas()
        .sort_values("id")
        .prediction
    )
    np.testing.assert_allclose(summed_predictions, collect_predictions(model, rows))


def test_random_search_candidates_include_tuned_settings():
    candidates = DEFAULT_TRAINING_CONFIG.search.draw(42)
    assert (
        candidates
        == DEFAULT_TRAINING_CONFIG.search.draw(42)
        != DEFAULT_TRAINING_CONFIG.search.draw(43)
    )
    assert DEFAULT_TRAINING_CONFIG.tuned in [
        replace(c, learning_rate=round(c.learning_rate, 4), l2=round(c.l2, 4))
        for c in candidates
    ]
