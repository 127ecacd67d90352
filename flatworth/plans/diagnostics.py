"""Diagnostics for the final model: overfitting, partial dependence and feature drift."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.missing import nan_to_null
from flatworth.functions.periods import utc_day
from flatworth.listings.terms import (
    APARTMENT_PRICE,
    FEATURES,
    FLAGS,
    MEASURES,
    NUMERIC_FEATURES,
)
from flatworth.ml.preprocessing import PREDICTION, learn_preprocessing
from flatworth.ml.recipe import DEFAULT_TRAINING_CONFIG, Recipe
from flatworth.ml.validation import Folds
from flatworth.operators.drift import compute_categorical_drift, compute_numeric_drift
from flatworth.operators.metrics import regression_metrics
from flatworth.operators.quantiles import order_statistics
from flatworth.operators.splitting import SEED
from flatworth.plans.evaluation import saved_model
from flatworth.plans.preparation import load_train_test
from flatworth.plans.training import predict_with_actuals
from flatworth.runtime import (
    checkpoint,
    create_local_table,
    map_concurrently,
    run_concurrently,
)
from flatworth.sources.tables import read_table

PARTS = ("train", "cv", "test", "test_seen", "test_new")
PROBE_PERCENTILES = range(5, 100, 10)
ESTIMATES_PER_TASK = 3_000_000


def overfitting_check(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    seed: int = SEED,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Compare the final model's train, cross-validation and test errors, including seen and unseen test homes.

    A home can be listed under several ids, so a test row counts as seen if a training row has the same size,
    floors and coordinates. `rmse_ratio` is relative to 'cv', which evaluates the model's hyperparameters
    on the hyperparameter search folds.
    """
    model, (train, test) = saved_model(
        spark, data_dir, model_dir, recipe
    ), load_train_test(spark, data_dir)
    folds = Folds(train, APARTMENT_PRICE, recipe.search_folds, seed)
    params = model.stages[-1].settings()
    cv_predictions = map_concurrently(
        spark,
        lambda fold: folds.boost(fold, [params]).held_back_predictions(),
        folds.usable,
    )
    # Checkpoint so that adaptive query execution can handle join skew from frequently listed homes.
    train_homes = checkpoint(train.select(*MEASURES).distinct()).withColumn(
        "seen", F.lit("test_seen")
    )
    flagged_test = test.join(train_homes, [*MEASURES], "left")
    test_subset = F.explode(
        F.array(F.lit("test"), F.coalesce("seen", F.lit("test_new")))
    )
    subsets = [
        predict_with_actuals(model, train).select(
            F.lit("train").alias("part"), "y_true", "y_pred"
        ),
        predict_with_actuals(model, flagged_test, "seen").select(
            test_subset, "y_true", "y_pred"
        ),
        *(
            predictions.select(F.lit("cv"), "label", PREDICTION)
            for predictions in cv_predictions
        ),
    ]
    mean_price = F.avg("y_true").alias("mean_price")
    metrics = regression_metrics(
        reduce(DataFrame.union, subsets), "y_true", "y_pred", ["part"], [mean_price]
    )
    metrics_by_subset = {
        row.part: (row.n, row.mean_price, row.rmse, row.mae, row.r2, row.mape)
        for row in metrics.collect()
    }
    report = create_local_table(
        spark,
        [
            (subset, *metrics_by_subset.get(subset, (0, *[None] * 5)))
            for subset in PARTS
        ],
        "part string, n bigint, mean_price double, rmse double, mae double, r2 double, mape double",
    )
    cv_rmse = F.lit(report.filter("part = 'cv'").first().rmse).cast("double")
    return report.withColumn("rmse_ratio", F.try_divide("rmse", cv_rmse))


def price_response_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Compute partial dependence: the final model's mean test prediction with one feature fixed at each grid value.

    The grid uses 0 and 1 for flags, every known category for the district, and the 5th, 15th, ..., 95th
    percentiles of the training data for all other features.
    """
    model, (train, test) = saved_model(
        spark, data_dir, model_dir, recipe
    ), load_train_test(spark, data_dir)
    grid, grid_size = _build_feature_grid(train)
    # Set the partition count explicitly, because scoring costs far more than the input size suggests.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(test.count() * grid_size / ESTIMATES_PER_TASK),
    )
    repartitioned = test.repartition(n_partitions, "row_id").select(*FEATURES)
    exploded = repartitioned.withColumn(
        "probe", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
    )
    feature_overrides = {
        name: F.when(
            F.col("feature") == name, F.col("text" if name == "district" else "value")
        ).otherwise(F.col(name))
        for name in FEATURES
    }
    predictions = model.transform(
        exploded.join(grid, "probe").withColumns(feature_overrides)
    )
    means = predictions.groupBy("probe").agg(
        F.count("*").alias("n_test"), F.avg(PREDICTION).alias("mean_estimate")
    )
    curves = grid.join(means, "probe", "left").fillna(0, "n_test")
    return curves.select(
        "feature",
        "point",
        "value",
        F.col("text").alias("district"),
        "n_test",
        "mean_estimate",
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift of each feature between the valuation requests and the training data.

    No prices are needed, so this gives an early warning. `distance` ranges from 0 (identical distributions)
    to 1, and `n_outside` counts out-of-range values and unseen categories; see `operators.drift`.
    """
    train, _ = load_train_test(spark, data_dir)
    month = F.trunc(utc_day(F.col("requested_at")), "month").alias("period")
    requests = (
        read_table(spark, data_dir, "valuation_requests")
        .select("request_id", month, *FEATURES)
        .distinct()
    )
    combined = checkpoint(
        nan_to_null(
            requests.drop("request_id").union(train.select(F.lit(None), *FEATURES))
        )
    )

    numeric, categorical = (
        combined.unpivot("period", names, "feature", "value")
        for names in (NUMERIC_FEATURES, "district")
    )
    null_flags = [
        df.selectExpr("period", "feature", "value IS NULL AS is_missing")
        for df in (numeric, categorical)
    ]
    count_exprs = F.count_if(~F.col("is_missing")).alias("n_new"), F.count_if(
        "is_missing"
    ).alias("n_missing")
    counts, *drift_metrics = run_concurrently(
        spark,
        lambda: checkpoint(
            DataFrame.union(*null_flags).groupBy("period", "feature").agg(*count_exprs)
        ),
        lambda: compute_numeric_drift(numeric.dropna(subset="value")),
        lambda: compute_categorical_drift(categorical.dropna(subset="value")),
    )
    train_counts = counts.filter("period IS NULL").select(
        "feature", F.col("n_new").alias("n_train")
    )
    return (
        counts.dropna(subset="period")
        .join(train_counts, "feature", "left")
        .fillna(0, "n_train")
        .join(DataFrame.union(*drift_metrics), ["feature", "period"], "left")
        .select(
            F.col("period").alias("month"),
            "feature",
            "n_train",
            "n_new",
            "n_missing",
            "distance",
            "n_outside",
        )
    )


def _build_feature_grid(train: DataFrame) -> tuple[DataFrame, int]:
    """Return the partial dependence grid (`probe` id, `feature`, `point`, and `value` or `text`) and its row count."""

    def percentile_indices(n: Column) -> list[Column]:
        return [
            F.call_function("div", (n - 1) * percentile, F.lit(100))
            for percentile in PROBE_PERCENTILES
        ]

    non_flag_features = [name for name in NUMERIC_FEATURES if name not in FLAGS]
    percentiles = order_statistics(
        train.unpivot([], non_flag_features, "feature", "number"),
        "number",
        percentile_indices,
        ["feature"],
    ).collect()
    values_by_feature = {
        name: sorted({row.value for row in percentiles if row.feature == name})
        for name in non_flag_features
    }
    rows = [
        (name, point, value, None)
        for name, grid_values in (
            values_by_feature | dict.fromkeys(FLAGS, (0, 1))
        ).items()
        for point, value in enumerate(grid_values)
    ]
    districts = learn_preprocessing(train, APARTMENT_PRICE).categories
    rows += [
        ("district", point, None, district) for point, district in enumerate(districts)
    ]
    schema = "probe int, feature string, point int, value double, text string"
    return create_local_table(
        train.sparkSession, [(index, *row) for index, row in enumerate(rows)], schema
    ), len(rows)
