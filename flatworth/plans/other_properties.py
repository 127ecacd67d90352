"""Price models for houses, land, shops and offices, which are priced differently from apartments."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.periods import utc_day
from flatworth.functions.text import extract_first_number
from flatworth.listings.cleaning import POLICY
from flatworth.listings.parsing import parse_listings
from flatworth.listings.terms import OTHER_PROPERTIES
from flatworth.ml.learners import Forest, Learner, fit_model
from flatworth.ml.preprocessing import PREDICTION, FeatureSpec, predict
from flatworth.operators.categories import collapse_rare_values, get_frequent_values
from flatworth.operators.splitting import SEED, get_train_test, with_split
from flatworth.operators.trimming import with_quantile_bounds
from flatworth.runtime import checkpoint, map_concurrently
from flatworth.sources.store import Store
from flatworth.sources.tables import read_table

PRICE_PER_SIZE = FeatureSpec(
    key="row_id",
    label="log_price_per_size",
    numeric=(
        "size",
        "plot_ratio",
        "rooms",
        "lat",
        "lng",
        "day",
        "has_repair",
        "has_bill_of_sale",
        "is_agency",
    ),
    category="location",
)
PROPERTY_FOREST = Forest(trees=30, max_depth=10, min_leaf_rows=3)


def extract_property_features(raw: DataFrame) -> DataFrame:
    """Extract the key, category, price and model features from raw listings. The unit of `size` varies by category."""
    derived_columns = {
        "size": F.col("area_m2"),
        "price_per_size": F.col("price_per_m2"),
        "plot_ratio": F.try_divide(extract_first_number(F.col("land_text")), "area_m2"),
        "day": F.unix_date(utc_day(F.col("scraped_at"))),
    }
    features = parse_listings(raw).withColumns(derived_columns)
    return features.select(
        "row_id", "category", "price", "price_per_size", *PRICE_PER_SIZE.features
    )


def other_property_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    learner: Learner = PROPERTY_FOREST,
) -> DataFrame:
    """Train one model per non-apartment property category and return the test set predictions.

    Saves `models/house`, `models/land`, `models/shop` and `models/office`, which expect the columns
    returned by `extract_property_features`.
    """
    store = Store(spark, out_dir)
    raw = read_table(spark, data_dir, "raw_listings").filter(
        F.col("category").isin(*OTHER_PROPERTIES.values())
    )
    valid_listings = (
        extract_property_features(raw)
        .filter((F.col("price") > 0) & (F.col("size") > 0))
        .dropna(subset=["lat", "lng"])
    )
    with_bounds = with_quantile_bounds(
        checkpoint(valid_listings),
        "price_per_size",
        *POLICY.ratio_quantiles,
        by=["category"],
    )
    dataset = with_split(with_bounds.filter("kept"), "row_id")

    def train_and_predict(category: str) -> DataFrame:
        train, test = get_train_test(
            dataset.filter(F.col("category") == OTHER_PROPERTIES[category])
        )
        if train.isEmpty():
            return test.withColumn("y_pred", F.lit(None).cast("double"))
        model = _fit_price_model(train, learner, seed)
        store.save_model(f"models/{category}", model)
        return predict(model, test, "y_pred")

    predictions = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, train_and_predict, OTHER_PROPERTIES),
    )
    return predictions.select(
        "row_id", "category", "size", F.col("price").alias("y_true"), "y_pred"
    )


def _fit_price_model(train: DataFrame, learner: Learner, seed: int) -> PipelineModel:
    """Fit a model on log price per unit of size, with a final stage that converts predictions back to prices.

    Prices span orders of magnitude. This target makes errors relative, and the trees do not have to
    use their splits on size. Rare locations are treated as unknown.
    """
    frequent_locations = get_frequent_values(
        train, "location", POLICY.min_district_rows
    )
    labelled = train.withColumn(PRICE_PER_SIZE.label, F.log("price_per_size"))
    model_input = collapse_rare_values(
        labelled, "location", "location", frequent_locations, None
    )
    price_expr = f"size * exp({PREDICTION}) AS {PREDICTION}"
    inverse_transform = SQLTransformer(
        statement=f"SELECT * EXCEPT ({PREDICTION}), {price_expr} FROM __THIS__"
    )
    return PipelineModel(
        [
            *fit_model(model_input, PRICE_PER_SIZE, learner, seed).stages,
            inverse_transform,
        ]
    )
