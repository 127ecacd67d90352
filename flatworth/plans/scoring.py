"""Jobs that score new listings with the saved model."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.listings.cleaning import POLICY, to_apartments
from flatworth.listings.parsing import parse_listings
from flatworth.listings.terms import FEATURES
from flatworth.listings.valuation import (
    check_requests,
    estimate_prices,
    create_listings_df,
    with_price_gap,
)
from flatworth.ml.learners import get_known_categories
from flatworth.ml.preprocessing import predict
from flatworth.ml.recipe import DEFAULT_TRAINING_CONFIG, Recipe
from flatworth.operators.categories import get_frequent_values
from flatworth.operators.lookup import join_summary
from flatworth.operators.metrics import regression_metrics
from flatworth.plans.evaluation import saved_model
from flatworth.plans.preparation import load_train_test
from flatworth.plans.training import MODEL, predict_with_actuals
from flatworth.runtime import create_local_table
from flatworth.sources.store import Store
from flatworth.sources.tables import FEATURES_SCHEMA, read_table, require_columns


def price_listings(
    spark: SparkSession, model_dir: str, listings: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Estimate prices for a small batch of listings given as dictionaries of the 15 features."""
    return estimate_prices(
        Store(spark, model_dir).load_model(MODEL), create_listings_df(spark, listings)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report validation errors for each valuation request. Writes invalid rows to `invalid_requests`."""
    districts_df = get_frequent_values(
        read_table(spark, data_dir, "apartments"), "district"
    )
    validated_df = check_requests(
        read_table(spark, data_dir, "valuation_requests"), districts_df
    )
    Store(spark, out_dir).write(
        "invalid_requests", validated_df.filter(~F.col("valid")).distinct()
    )
    return validated_df.select(
        "request_id", "missing", "out_of_range", "unknown_district", "valid"
    ).distinct()


def score_new_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
    listings: Iterable[Mapping[str, object]] | None = None,
) -> DataFrame:
    """Estimate the market price for each valuation request. Writes `estimates`.

    If `listings` (dictionaries of the 15 features) are given, they are scored instead, with IDs starting at 0.
    """
    requests_df = (
        _read_distinct_requests(spark, data_dir)
        if listings is None
        else create_listings_df(spark, listings)
    )
    scored_df = estimate_prices(
        saved_model(spark, data_dir, model_dir, recipe), requests_df
    )
    estimates_df = scored_df.select(
        "request_id", "scored", "known_district", "estimate"
    )
    return Store(spark, out_dir).write("estimates", estimates_df)


def price_gap_verdicts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Classify each asking price as high, fair or low, using the model's test MAPE as the tolerance for fair."""
    requests_df = _read_distinct_requests(spark, data_dir, "asking_price").dropna(
        subset="asking_price"
    )
    model = saved_model(spark, data_dir, model_dir, recipe)
    _, test_df = load_train_test(spark, data_dir)
    metrics_df = regression_metrics(
        predict_with_actuals(model, test_df), "y_true", "y_pred"
    )
    estimates_df = estimate_prices(
        model, requests_df.filter(F.col("asking_price") > 0)
    ).filter("scored")
    classified_df = with_price_gap(
        join_summary(
            estimates_df, metrics_df.select((F.col("mape") / 100).alias("margin")), []
        ),
        "asking_price",
    )
    return classified_df.select(
        "request_id", "asking_price", "estimate", "margin", "gap_pct", "verdict"
    )


def score_raw_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Score each raw apartment listing that passes the plausibility checks, using the model's district categories.

    Listings are not filtered on price, because those with a missing or outlier price need an
    estimate most. Writes `raw_estimates`.
    """
    policy = replace(
        POLICY, required=tuple(name for name in POLICY.required if name != "price")
    )
    plausible_df = policy.plausible(
        parse_listings(read_table(spark, data_dir, "raw_listings"))
    )
    model = saved_model(spark, data_dir, model_dir, recipe)
    districts_df = create_local_table(
        spark, [(name,) for name in get_known_categories(model)], "district string"
    )
    scored_df = predict(model, to_apartments(plausible_df, districts_df), "estimate")
    estimates_df = scored_df.select(
        "row_id", "district", "area_m2", "price", "estimate"
    )
    return Store(spark, out_dir).write("raw_estimates", estimates_df)


def _read_distinct_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read and deduplicate valuation requests; retries produce exact duplicate rows."""
    requests_df = read_table(spark, data_dir, "valuation_requests")
    require_columns(requests_df, FEATURES_SCHEMA)
    return requests_df.select("request_id", *FEATURES, *columns).distinct()
