"""Held-out accuracy with the production settings. Run with `pytest -m full_size`."""

from dataclasses import replace

import pytest
from flatworth.plans import diagnostics, refresh, scoring, training
from flatworth.plans.other_properties import other_property_models
from tests.support import is_in_test_split, mape, r2, read_pandas

pytestmark = pytest.mark.full_size


def test_all_four_models_meet_r2_thresholds(spark, medium_dir):
    r2_by_model = dict(
        training.compare_models(spark, medium_dir).select("model", "r2_mean").collect()
    )
    assert (
        min(r2_by_model.values()) > 0.8
        and min(r2_by_model["forest"], r2_by_model["boosting"]) > 0.85
    )


@pytest.mark.parametrize(
    "job", [training.random_forest_predictions, training.boosted_predictions]
)
def test_untuned_ensembles_meet_accuracy_thresholds(spark, medium_dir, job):
    predictions = job(spark, medium_dir).toPandas()
    assert (
        r2(predictions.y_true, predictions.y_pred) >= 0.85
        and mape(predictions.y_true, predictions.y_pred) <= 15
    )


def test_boosting_reduces_training_and_validation_rmse(spark, medium_dir):
    curve = (
        training.boosting_early_stopping(spark, medium_dir).orderBy("round").toPandas()
    )
    assert (
        curve.fit_rmse.is_monotonic_decreasing
        and curve.valid_rmse.iloc[-1] < 0.4 * curve.valid_rmse[0]
    )


def test_tuned_models_have_low_cv_rmse_relative_to_price_stddev(spark, medium_dir):
    apartments = read_pandas(medium_dir, "apartments")
    max_rmse = 0.39 * apartments.price[~is_in_test_split(apartments.row_id)].std()
    assert (
        training.tune_boosting(spark, medium_dir).where("rank = 1").first().cv_rmse
        < max_rmse
    )
    assert (
        training.tuning_effect(spark, medium_dir)
        .where("model = 'tuned'")
        .first()
        .cv_rmse
        < max_rmse
    )


def test_final_model_generalizes_with_plausible_feature_effects(spark, medium_dir):
    metrics = (
        diagnostics.overfitting_check(spark, medium_dir).toPandas().set_index("part")
    )
    assert (
        metrics.rmse_ratio["train"] < 1.05
        and 0.7 <= metrics.rmse_ratio["test"] <= 1.3
        and metrics.mape["test_new"] <= 15
    )
    curves = (
        diagnostics.price_response_curves(spark, medium_dir)
        .toPandas()
        .sort_values("point")
    )
    ratios = (
        curves.groupby("feature").mean_estimate.last()
        / curves.groupby("feature").mean_estimate.first()
    )
    assert (
        ratios["area_m2"] > 2
        and 1.05 <= ratios["has_repair"] <= 1.25
        and 0.97 <= ratios["is_vip"] <= 1.03
    )


def test_estimates_are_close_to_asking_prices(spark, medium_dir):
    verdicts = scoring.price_gap_verdicts(spark, medium_dir).toPandas()
    assert verdicts.margin[0] <= 0.15 and verdicts.gap_pct.abs().median() < 15


def test_other_property_models_have_median_error_below_20_percent(spark, large_dir):
    predictions = other_property_models(spark, large_dir).toPandas()
    assert (predictions.y_pred / predictions.y_true - 1).abs().groupby(
        predictions.category
    ).median().max() < 0.2


def test_retrained_model_outperforms_frozen_model(spark, medium_dir):
    backtest = refresh.quarterly_retrain_backtest(spark, medium_dir).toPandas()
    latest_mape = (
        backtest[backtest.quarter == backtest.quarter.max()].set_index("policy").mape
    )
    assert (
        latest_mape["retrained"] < latest_mape["frozen"]
        and latest_mape["retrained"] <= 15
    )
