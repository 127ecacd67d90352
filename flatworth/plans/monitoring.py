"""Model monitoring: accuracy of served estimates against subsequent asking prices, per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatworth.functions.missing import nan_to_null
from flatworth.functions.numbers import percent
from flatworth.functions.periods import utc_quarter
from flatworth.listings.estimate_log import get_evaluable_estimates
from flatworth.listings.terms import CURRENCY
from flatworth.listings.valuation import verdict, with_price_band
from flatworth.operators import metrics
from flatworth.operators.histograms import agreement_grid, histogram
from flatworth.operators.lookup import join_summary, materialize, build_lookup_table
from flatworth.operators.ranking import with_rank
from flatworth.runtime import cached, checkpoint
from flatworth.sources.tables import read_table

VERSION = "model_version"
CLOSE_PERCENT = 15


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, R2, MAPE and bias per model version, plus an overall row with a null version."""
    totals = (
        _load_labelled_estimates(spark, data_dir)
        .rollup(VERSION)
        .agg(*metrics.error_aggregates("price", "estimate"))
    )
    return totals.filter(F.col("n") > 0)


def success_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each model version based on the success criteria."""
    return metrics.check_success_criteria(
        _compute_version_metrics(spark, data_dir), [VERSION]
    )


def headline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each model version's headline metrics for non-technical readers."""
    return metrics.format_headline_metrics(
        _compute_version_metrics(spark, data_dir), CURRENCY, [VERSION]
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of residuals (price minus estimate) per model version to check for skewed errors."""
    residuals = checkpoint(
        _load_labelled_estimates(spark, data_dir).selectExpr(
            VERSION, "price - estimate AS residual"
        )
    )
    return histogram(residuals, "residual", [VERSION])


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a square 2D histogram of actual versus predicted prices per model version."""
    return agreement_grid(
        checkpoint(_load_labelled_estimates(spark, data_dir)),
        "price",
        "estimate",
        [VERSION],
    )


def error_by_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors by model version and price decile to check whether accuracy drops for expensive apartments."""
    with cached(_load_labelled_estimates(spark, data_dir)) as estimates:
        decile_metrics = materialize(
            metrics.metrics_by_decile(estimates, "price", "estimate", [VERSION])
        )
    renamed = decile_metrics.withColumnsRenamed(
        {"actual_min": "price_min", "actual_max": "price_max"}
    )
    return renamed.select(
        VERSION, "decile", "n", "price_min", "price_max", "rmse", "mae", "mape", "bias"
    )


def error_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors and check the success criteria per model version and district, ranked by descending MAPE."""
    is_within_tolerance = 100 * F.abs(
        F.col("price") - F.col("estimate")
    ) <= CLOSE_PERCENT * F.col("price")
    within_tolerance_pct = percent(F.count_if(is_within_tolerance), F.count("*")).alias(
        f"within_{CLOSE_PERCENT}_pct"
    )
    estimates = _load_labelled_estimates(spark, data_dir, "district")
    district_metrics = metrics.regression_metrics(
        estimates, "price", "estimate", [VERSION, "district"], [within_tolerance_pct]
    )
    report = district_metrics.drop("bias").withColumn(
        "passed", metrics.DEFAULT_SUCCESS_CRITERIA.met()
    )
    return with_rank(report, "rank", [F.desc("mape")], [VERSION])


def retrain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model version against the success criteria per quarter, and flag when it starts failing."""
    estimates = _load_labelled_estimates(spark, data_dir, "served_at").withColumn(
        "quarter", utc_quarter(F.col("served_at"))
    )
    price_level = F.try_divide(F.sum("price"), F.sum("estimate")).alias("price_level")
    quarterly_metrics = metrics.regression_metrics(
        estimates, "price", "estimate", [VERSION, "quarter"], [price_level]
    )
    previous_failed = F.lag("retrain", default=False).over(
        Window.partitionBy(VERSION).orderBy("quarter")
    )
    return (
        quarterly_metrics.select(VERSION, "quarter", "n", "r2", "mape", "price_level")
        .withColumn("retrain", ~metrics.DEFAULT_SUCCESS_CRITERIA.met())
        .withColumn("new_alert", F.col("retrain") & ~previous_failed)
    )


def estimate_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a band of +/- the model version's MAPE to each estimate, and classify the listed price against it."""
    estimate_log = read_table(spark, data_dir, "estimate_log").select(
        "estimate_id", VERSION, "estimate", "price"
    )
    estimates = checkpoint(
        nan_to_null(estimate_log).dropna(subset="estimate").distinct()
    )
    version_metrics = metrics.regression_metrics(
        estimates.filter("price > 0"), "price", "estimate", [VERSION]
    )
    margins = version_metrics.select(VERSION, (F.col("mape") / 100).alias("margin"))
    price_bands = with_price_band(
        join_summary(
            estimates.filter("estimate > 0"),
            build_lookup_table(margins),
            [VERSION],
            "left",
        )
    )
    price_verdict = F.when(
        F.col("price") > 0,
        verdict(F.col("price"), F.col("band_low"), F.col("band_high")),
    )
    return price_bands.select(
        "estimate_id",
        VERSION,
        "estimate",
        "margin",
        "band_low",
        "band_high",
        price_verdict.alias("verdict"),
    )


def _load_labelled_estimates(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_evaluable_estimates(
        read_table(spark, data_dir, "estimate_log"), *columns
    )


def _compute_version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_metrics(
        _load_labelled_estimates(spark, data_dir), "price", "estimate", [VERSION]
    )
