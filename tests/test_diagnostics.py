"""Check model and data diagnostics against equivalent pandas computations."""

import numpy as np
import pytest

from flatworth.listings.cleaning import CleaningPolicy, clean_listings
from flatworth.listings.terms import FEATURES, NUMERIC_FEATURES
from flatworth.ml.linear import fit_linear
from flatworth.ml.preprocessing import predict
from flatworth.plans import diagnostics, market, preparation, training
from flatworth.runtime import create_local_table
from flatworth.sources.tables import read_table
from tests.support import (
    TINY_RECIPE,
    assign_folds,
    is_in_test_split,
    read_pandas,
    collect_row_set,
)


@pytest.fixture(scope="module")
def sides(small_dir):
    apartments = read_pandas(small_dir, "apartments").sort_values("row_id")
    return (
        apartments[~is_in_test_split(apartments.row_id)],
        apartments[is_in_test_split(apartments.row_id)],
    )


def ridge_predictions(train, test, categorical_cols=("district",)):
    numeric_cols = list(NUMERIC_FEATURES)
    mean = train[numeric_cols].mean()
    scale = train[numeric_cols].fillna(mean).std(ddof=0).replace(0, 1)

    def build_design_matrix(pdf):
        categories, train_categories = (
            frame[list(categorical_cols)].fillna("?") for frame in (pdf, train)
        )
        one_hot = [
            categories[name] == value
            for name in categorical_cols
            for value in train_categories[name].unique()
        ]
        return np.column_stack(
            [
                np.ones(len(pdf)),
                (pdf[numeric_cols].fillna(mean) - mean) / scale,
                *one_hot,
            ]
        )

    matrix = build_design_matrix(train)
    penalties = np.diag([0.0] + [1.0] * (matrix.shape[1] - 1))
    return build_design_matrix(test) @ np.linalg.solve(
        matrix.T @ matrix + penalties, matrix.T @ train.price
    )


def rmse(errors):
    return (errors**2).mean() ** 0.5


def test_ridge_jobs_match_closed_form_solution(spark, small_dir, sides):
    train, test = sides
    actual = training.ridge_predictions(spark, small_dir).orderBy("row_id").toPandas()
    np.testing.assert_allclose(actual.y_pred, ridge_predictions(train, test), rtol=1e-9)
    folds = train.groupby(assign_folds(train.row_id, 5))
    expected = [
        rmse(holdout.price - ridge_predictions(train.drop(holdout.index), holdout))
        for _, holdout in folds
    ]
    np.testing.assert_allclose(
        training.ridge_cross_validation(spark, small_dir).toPandas().rmse,
        expected,
        rtol=1e-9,
    )


def test_model_with_multiple_categorical_columns_matches_closed_form_solution(
    spark, medium_dir, store
):
    categorical_cols = ["district", "shop_name", "owner_title"]
    clean_df = clean_listings(
        read_table(spark, medium_dir, "raw_listings"), ["row_id", *categorical_cols[1:]]
    )
    actual = (
        training.custom_feature_model(spark, medium_dir, store.root)
        .orderBy("row_id")
        .toPandas()
    )
    scored = (
        predict(store.load_model("custom_model"), clean_df).orderBy("row_id").toPandas()
    )
    train = scored[~is_in_test_split(scored.row_id)]
    test = scored[is_in_test_split(scored.row_id)]
    np.testing.assert_allclose(
        actual.y_pred, ridge_predictions(train, test, categorical_cols), rtol=1e-8
    )
    assert actual.y_pred.tolist() == test.prediction.tolist()
    assert (
        actual.n_unseen.tolist()
        == sum(~test[name].isin(train[name]) for name in categorical_cols).tolist()
    )
    assert set(actual.n_weights) == {
        14 + train[categorical_cols].nunique(dropna=False).sum()
    }


def test_linear_model_handles_single_row_and_empty_input(spark):
    df = create_local_table(
        spark,
        [(5.0, 1.0, None), (7.0, None, "null")],
        "y double, x double, kind string",
    )
    for predicate, expected in (
        ("y = 5", {(5.0, 0, 2), (5.0, 1, 2)}),
        ("false", {(None, 1, 1)}),
    ):
        model = fit_linear(df.where(predicate), "y", ["x"], ["kind"])
        assert (
            collect_row_set(
                model.transform(df)
                .select("prediction", "n_unseen", "n_weights")
                .distinct()
            )
            == expected
        )


def test_fold_scores_are_consistent_with_search_results(spark, small_dir, sides, store):
    scores = training.search_fold_scores(
        spark, small_dir, store.root, recipe=TINY_RECIPE
    ).toPandas()
    rmse_by_candidate = scores.groupby("candidate").rmse
    best_scores = scores[scores["rank"] == 1].set_index("fold")
    np.testing.assert_allclose(scores.cv_rmse, rmse_by_candidate.transform("mean"))
    np.testing.assert_allclose(
        scores.rmse_std, rmse_by_candidate.transform("std", ddof=0)
    )
    assert (scores.gap == scores.rmse - scores.fold.map(best_scores.rmse)).all()
    assert (
        scores.within_noise
        == (scores.cv_rmse <= best_scores.cv_rmse[0] + best_scores.rmse_std[0])
    ).all()
    assert (
        best_scores.n_held.to_dict()
        == assign_folds(sides[0].row_id, 3).value_counts().to_dict()
    )
    assert all(
        fold.seconds > 0
        for row in store.read("search_results").collect()
        for fold in row.folds
    )


def test_drift_matches_ks_statistic_and_total_variation_distance(
    spark, small_dir, sides, many_slices
):
    requests = read_pandas(small_dir, "valuation_requests").drop_duplicates(
        "request_id"
    )
    report_df = diagnostics.feature_drift_report(spark, small_dir)
    actual = {(row.month.month, row.feature): row[2:] for row in report_df.collect()}
    by_month = requests.groupby(requests.requested_at.dt.month)
    assert len(actual) == len(by_month) * len(FEATURES)
    for (month, feature), metrics in actual.items():
        baseline, current = (
            sides[0][feature].dropna(),
            by_month.get_group(month)[feature].dropna(),
        )
        if feature == "district":
            freq_diffs = baseline.value_counts(normalize=True).sub(
                current.value_counts(normalize=True), fill_value=0
            )
            expected = freq_diffs.abs().sum() / 2, (~current.isin(baseline)).sum()
        else:
            cdfs = [
                np.sort(sample).searchsorted([*baseline, *current], "right")
                / len(sample)
                for sample in (baseline, current)
            ]
            expected = (
                np.abs(cdfs[0] - cdfs[1]).max(),
                (~current.between(baseline.min(), baseline.max())).sum(),
            )
        assert metrics == pytest.approx(
            (
                len(baseline),
                len(current),
                len(by_month.get_group(month)) - len(current),
                *expected,
            )
        )


def test_coordinate_outliers_are_measured_from_district_median(spark, medium_dir):
    policy = CleaningPolicy(min_district_rows=400)
    clean = (
        clean_listings(read_table(spark, medium_dir, "raw_listings"), policy=policy)
        .toPandas()
        .set_index("row_id")
    )
    actual = (
        market.stray_map_pins(spark, medium_dir, policy).toPandas().set_index("row_id")
    )
    centres = clean.groupby("district")[["lat", "lng"]].transform("median")
    assert set(actual.index) == set(
        clean.index[
            (clean.lat - centres.lat).abs() + (clean.lng - centres.lng).abs() > 1
        ]
    )
    np.testing.assert_allclose(
        actual[["centre_lat", "centre_lng"]], centres.loc[actual.index]
    )
    assert (
        actual.kind.tolist() == np.where(actual.lat == 0, "zero", "swapped").tolist()
        and actual.kind.nunique() == 2
    )
    assert clean.district.value_counts().min() >= 400


def test_exact_split_has_expected_test_size_and_balanced_folds(spark, small_dir):
    result = preparation.split_exact_sizes(spark, small_dir).toPandas()
    fold_sizes = result[result.split == "train"].fold.value_counts()
    assert (result.split == "test").sum() == np.ceil(len(result) * 15 / 100)
    assert len(fold_sizes) == 5 and fold_sizes.max() - fold_sizes.min() <= 1
