"""Tests for support vector regression when the random Fourier features are too large to cache."""

import numpy as np
import pytest

from flatworth.ml.descent import minimize
from flatworth.ml.learners import fit_model
from flatworth.ml.preprocessing import FeatureSpec, predict
from flatworth.ml.support_vectors import SupportVectors
from tests.support import r2

SPEC = FeatureSpec(key="id", label="y", numeric=("a", "b", "constant"), category="kind")


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.geomspace(1, 1000, 6)
    optimum = np.arange(6.0)
    solution = minimize(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        np.zeros(6),
        80,
    )
    assert solution == pytest.approx(optimum, abs=1e-5)


def test_fit_without_cached_fourier_features_matches_cached_fit(spark, monkeypatch):
    columns = (
        "id % 17 AS a",
        "id % 21 AS b",
        "0.1D AS constant",
        "string(id % 2) AS kind",
    )
    df = (
        spark.range(700)
        .selectExpr("id", *columns)
        .selectExpr("*", "8 * a + pow(b - 10, 2) + 60 * (id % 2) AS y")
    )

    def fit_and_predict():
        model = fit_model(
            df, SPEC, SupportVectors(waves=40, gamma=0.1, penalty=0.01, passes=50)
        )
        return (
            predict(model, df)
            .select("id", "y", "prediction")
            .toPandas()
            .sort_values("id")
        )

    cached = fit_and_predict()
    monkeypatch.setattr("flatworth.ml.support_vectors.MAX_CACHED_BYTES", 0)
    monkeypatch.delattr("flatworth.ml.support_vectors.LinearSVC")
    assert r2(cached.prediction, fit_and_predict().prediction) > 0.999
