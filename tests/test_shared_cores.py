"""Test how concurrent model fits share CPU cores."""

import threading

import pytest

from flatworth.plans import refresh


def test_serving_model_loads_concurrently_with_table_refresh(
    spark, monkeypatch, tmp_path
):
    model_requested = threading.Event()

    def fake_refresh(*_):
        raise LookupError(f"side by side: {model_requested.wait(10)}")

    monkeypatch.setattr(refresh, "saved_model", lambda *_: model_requested.set())
    monkeypatch.setattr(refresh, "_refreshed_clean_table", fake_refresh)
    with pytest.raises(LookupError, match="side by side: True"):
        refresh.quarterly_model_refresh(spark, str(tmp_path))


def test_backtest_allocates_cores_by_training_row_count(spark, monkeypatch):
    concurrency_by_row_count = {}
    scraped_at_expr = (
        "timestamp(add_months('2025-02-15', int(id % 6) * 3)) AS scraped_at"
    )
    clean_df = spark.range(60).selectExpr("id + 1D AS price", scraped_at_expr)

    def fake_fit_model(df, *_, side_by_side=1):
        concurrency_by_row_count[df.count()] = side_by_side

    monkeypatch.setattr(refresh, "read_table", lambda *_: None)
    monkeypatch.setattr(refresh, "clean_listings", lambda *_, carry: clean_df)
    monkeypatch.setattr(refresh, "fit_model", fake_fit_model)
    monkeypatch.setattr(
        refresh, "predict", lambda _, df: df.selectExpr("*", "1D AS prediction")
    )
    assert refresh.quarterly_retrain_backtest(spark, "").count() == 10
    assert concurrency_by_row_count == {10: 7, 20: 3, 30: 2, 40: 1, 50: 1}
