"""Listing valuation: validate requests, estimate prices and classify asking prices."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.missing import nan_to_null
from flatworth.listings.cleaning import POLICY, CleaningPolicy
from flatworth.listings.terms import FEATURES, FLAGS, MEASURES
from flatworth.ml.learners import get_known_categories
from flatworth.ml.preprocessing import predict
from flatworth.operators.categories import with_membership_flag
from flatworth.operators.rules import all_violations
from flatworth.runtime import create_local_table
from flatworth.sources.tables import FEATURES_SCHEMA, SchemaError, require_columns


def create_listings_df(
    spark: SparkSession, listings: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from dictionaries of the 15 features, using each listing's index as `request_id`."""
    rows = []
    for listing in listings:
        if missing_features := [name for name in FEATURES if name not in listing]:
            raise SchemaError(f"the listing lacks {', '.join(missing_features)}")
        rows.append([len(rows), *(listing[name] for name in FEATURES)])
    return create_local_table(spark, rows, f"request_id bigint, {FEATURES_SCHEMA}")


def estimate_prices(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add `scored`, `known_district` and `estimate` to a batch or stream of listings.

    The model handles missing views and a missing or unknown district. A listing missing any
    other feature is not scored, because its estimate would only reflect an average
    apartment.
    """
    require_columns(listings, FEATURES_SCHEMA)
    is_complete = F.least(*(F.col(name).isNotNull() for name in (*MEASURES, *FLAGS)))
    is_known_district = F.coalesce(
        F.col("district").isin(get_known_categories(model)), F.lit(False)
    )
    return predict(model, nan_to_null(listings), "estimate").withColumns(
        {
            "scored": is_complete,
            "known_district": is_known_district,
            "estimate": F.when(is_complete, F.col("estimate")),
        }
    )


def check_requests(
    requests: DataFrame, districts: DataFrame, policy: CleaningPolicy = POLICY
) -> DataFrame:
    """Validate requests, adding the `missing` and `out_of_range` feature names, `unknown_district` and `valid`."""
    require_columns(requests, FEATURES_SCHEMA)
    sanity_rules = policy.sanity_rules()
    range_rules = {
        "area_m2": sanity_rules["area"],
        "rooms": sanity_rules["rooms"],
        "floor": sanity_rules["floor"],
    }
    range_rules |= {flag: ~F.col(flag).isin(0, 1) for flag in FLAGS}
    checked = with_membership_flag(
        nan_to_null(requests), "_known", "district", districts
    ).withColumns(
        {
            "missing": all_violations({name: F.isnull(name) for name in FEATURES}),
            "out_of_range": all_violations(range_rules),
            "unknown_district": F.col("district").isNotNull() & ~F.col("_known"),
        }
    )
    n_violations = F.size("out_of_range") + F.size(F.array_remove("missing", "views"))
    return checked.withColumn("valid", n_violations == 0).drop("_known")


def verdict(value: Column, low: Column, high: Column) -> Column:
    """Return 'high' above the band, 'low' below it, 'fair' within it, or null if the value or the band is null."""
    return (
        F.when(value > high, "high")
        .when(value < low, "low")
        .when(value.between(low, high), "fair")
    )


def with_price_band(estimates: DataFrame) -> DataFrame:
    """Add `band_low` and `band_high` around `estimate`, using `margin` as a fraction of the estimate."""
    estimate = F.col("estimate")
    margin = F.col("margin")
    return estimates.withColumns(
        {"band_low": estimate * (1 - margin), "band_high": estimate * (1 + margin)}
    )


def with_price_gap(estimates: DataFrame, asking_price_col: str) -> DataFrame:
    """Add `gap_pct` between the asking price and a positive `estimate`, and a `verdict` based on `margin`."""
    estimate = F.col("estimate")
    margin_pct = 100 * F.col("margin")
    gap = F.when(estimate > 0, 100 * (F.col(asking_price_col) - estimate) / estimate)
    return estimates.withColumn("gap_pct", gap).withColumn(
        "verdict", verdict(F.col("gap_pct"), -margin_pct, margin_pct)
    )
