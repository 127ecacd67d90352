"""Test the results and stored outputs of the training, evaluation and scoring jobs using small models."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from flatworth.listings.terms import OTHER_PROPERTIES
from flatworth.ml.learners import Forest
from flatworth.ml.preprocessing import predict
from flatworth.plans import refresh, scoring, staged, training
from flatworth.plans.cleaning_sql import CLEAN_APARTMENTS
from flatworth.plans.other_properties import (
    other_property_models,
    extract_property_features,
)
from flatworth.sources.store import MissingOutputError
from flatworth.sources.tables import read_table
from tests.support import (
    TINY_RECIPE,
    append_parquet_file,
    is_in_test_split,
    mape,
    r2,
    read_arrow,
    read_pandas,
    run_sql,
)


def read_json(store, name):
    (line,) = (
        line
        for path in Path(store.path(name)).glob("*.json")
        for line in path.read_text().splitlines()
    )
    return json.loads(line)


def test_tuning_saves_best_model_without_test_set_leakage(
    spark, small_dir, tmp_path, store
):
    apartments = read_arrow(small_dir, "apartments")
    prices = np.where(
        is_in_test_split(apartments["row_id"].to_pandas()), 1.0, apartments["price"]
    )
    append_parquet_file(
        tmp_path,
        "apartments",
        apartments.drop_columns("price").append_column("price", pa.array(prices)),
    )

    results = (
        training.tune_boosting(spark, small_dir, store.root, recipe=TINY_RECIPE)
        .orderBy("rank")
        .toPandas()
    )
    altered_results = (
        training.tune_boosting(spark, str(tmp_path), recipe=TINY_RECIPE)
        .orderBy("rank")
        .toPandas()
    )
    assert results.cv_rmse.is_monotonic_increasing
    assert results.cv_rmse.tolist() == pytest.approx(altered_results.cv_rmse.tolist())
    assert len(store.load_model("model").stages[-1].trees()) == results.rounds[0]


def test_tuning_effect_is_measured_against_untuned_boosting(spark, small_dir):
    effect = (
        training.tuning_effect(spark, small_dir, recipe=TINY_RECIPE)
        .toPandas()
        .set_index("model")
    )
    assert effect.n_folds.to_dict() == {"boosting": 5, "forest": 5, "tuned": 3}
    np.testing.assert_allclose(
        effect.change_pct, 100 * (effect.cv_rmse / effect.cv_rmse["boosting"] - 1)
    )


def test_model_comparison_ranks_four_models_by_rmse(spark, small_dir):
    config = replace(TINY_RECIPE, comparison_folds=2)
    leaderboard = (
        training.compare_models(spark, small_dir, recipe=config)
        .orderBy("rank")
        .toPandas()
    )
    assert (
        leaderboard["rank"].tolist() == [1, 2, 3, 4]
        and leaderboard.rmse_mean.is_monotonic_increasing
    )


def test_learning_curve_matches_sequential_boosting(spark, small_dir):
    configs = TINY_RECIPE, replace(
        TINY_RECIPE, boosting=replace(TINY_RECIPE.boosting, overlap=1)
    )
    curves = [
        training.boosting_early_stopping(spark, small_dir, recipe=config).toPandas()
        for config in configs
    ]
    assert curves[0].equals(curves[1]) and curves[0].fit_rmse.is_monotonic_decreasing


def test_heavy_models_outperform_mean_baseline(spark, small_dir):
    leaderboard = training.heavy_model_comparison(
        spark, small_dir, recipe=replace(TINY_RECIPE, comparison_folds=2)
    ).toPandas()
    assert (
        set(leaderboard.model) == {"full_forest", "svr"}
        and (leaderboard.r2_mean > 0.3).all()
    )


def test_decision_tree_predicts_leaf_means(spark, small_dir):
    predictions = training.decision_tree_predictions(spark, small_dir).toPandas()
    labels_by_leaf = predictions[predictions.split == "train"].groupby("y_pred").y_true
    assert labels_by_leaf.size().min() >= 10 and set(predictions.y_pred) == set(
        labels_by_leaf.groups
    )
    np.testing.assert_allclose(labels_by_leaf.mean(), labels_by_leaf.mean().index)


@pytest.mark.parametrize(
    "job", [training.random_forest_predictions, training.boosted_predictions]
)
def test_ensembles_predict_every_test_row(spark, small_dir, job):
    predictions = job(spark, small_dir, recipe=TINY_RECIPE).toPandas()
    apartments = read_pandas(small_dir, "apartments")
    assert sorted(predictions.row_id) == sorted(
        apartments.row_id[is_in_test_split(apartments.row_id)]
    )
    assert r2(predictions.y_true, predictions.y_pred) > 0.1


def test_saves_one_model_per_other_property_type(spark, small_dir, store):
    predictions = other_property_models(
        spark, small_dir, store.root, learner=Forest(trees=2, max_depth=2)
    ).toPandas()
    assert (predictions.y_pred > 0).all() and all(
        store.has(f"models/{name}") for name in OTHER_PROPERTIES
    )
    features_df = extract_property_features(
        read_table(spark, small_dir, "raw_listings")
    )
    reloaded_predictions = (
        predict(store.load_model("models/house"), features_df)
        .select("row_id", "prediction")
        .toPandas()
    )
    houses = predictions[predictions.category == OTHER_PROPERTIES["house"]].merge(
        reloaded_predictions
    )
    assert len(houses) > 0 and (houses.y_pred == houses.prediction).all()


def test_backtest_trains_only_on_earlier_quarters(spark, small_dir):
    results = (
        refresh.quarterly_retrain_backtest(spark, small_dir, recipe=TINY_RECIPE)
        .orderBy("quarter")
        .toPandas()
    )
    frozen, retrained = (
        group.drop(columns="policy") for _, group in results.groupby("policy")
    )
    assert (
        frozen.iloc[0].tolist() == retrained.iloc[0].tolist()
        and frozen.n_train.nunique() == 1
    )
    assert np.diff(retrained.n_train).tolist() == frozen.n_test.tolist()[:-1]


def test_resumed_run_does_not_drop_or_duplicate_rows(spark, small_dir):
    clean_pdf = run_sql(CLEAN_APARTMENTS, small_dir).to_pandas()
    expected_pdfs = [
        clean_pdf,
        clean_pdf,
        clean_pdf[~is_in_test_split(clean_pdf.row_id)],
        clean_pdf[is_in_test_split(clean_pdf.row_id)],
    ]
    stages = (
        staged.resume_staged_run(spark, small_dir, TINY_RECIPE)
        .orderBy("stage_no")
        .toPandas()
    )
    assert stages.finished_in_run.tolist() == [1, 1, 2, 2]
    assert stages.n_rows.tolist() == [len(pdf) for pdf in expected_pdfs]
    assert stages.price_sum.tolist() == pytest.approx(
        [pdf.price.sum() for pdf in expected_pdfs]
    )


def test_stage_raises_on_missing_input(spark, small_dir, store):
    with pytest.raises(MissingOutputError, match="needs a complete split"):
        staged.run_stages(spark, small_dir, store.root, stage="train")


def test_only_stages_with_newer_input_are_rerun(store):
    def make_stage(name, *dependencies):
        def publish_output(output_store):
            with output_store.publishing(name):
                pass

        return staged.Stage(name, dependencies, (name,), publish_output)

    stages = [make_stage("a"), make_stage("b", "a"), make_stage("c", "b")]
    assert list(staged.run_pending_stages(store, stages)) == ["a", "b", "c"]
    assert list(staged.run_pending_stages(store, stages)) == []
    stages[1].run(store)
    assert list(staged.run_pending_stages(store, stages)) == ["c"]
