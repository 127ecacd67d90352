"""Streaming jobs that score valuation requests and monitor the errors of served estimates.

Neither stream has a watermark, because duplicates must be detected and late rows counted however
late they arrive. Their state is one small entry per id, distributed evenly across partitions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatworth.functions.periods import utc_day
from flatworth.listings.estimate_log import get_evaluable_estimates
from flatworth.listings.valuation import estimate_prices
from flatworth.ml.recipe import DEFAULT_TRAINING_CONFIG, Recipe
from flatworth.operators.merging import deduplicate
from flatworth.operators.metrics import DEFAULT_SUCCESS_CRITERIA, regression_metrics
from flatworth.plans.evaluation import saved_model
from flatworth.sources.store import Store
from flatworth.sources.tables import stream_table
from flatworth.streaming.running import (
    read_append_table,
    read_latest_snapshot,
    start,
    start_append_stream,
)

ESTIMATE_STREAM = "estimate_stream"
ESTIMATES_SCHEMA = (
    "request_id bigint, requested_at timestamp, scored boolean, estimate double"
)
DAILY_ERRORS = "daily_errors"
DAILY_ERRORS_SCHEMA = "model_version string, day date, n bigint, rmse double, mae double, mape double, alert boolean"


def start_scoring(
    requests: DataFrame, model: PipelineModel, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append one estimate per request to `estimate_stream`, deduplicating retried requests."""
    scored = estimate_prices(model, deduplicate(requests, "request_id"))
    estimates = scored.select("request_id", "requested_at", "scored", "estimate")
    return start_append_stream(estimates, store, ESTIMATE_STREAM, interval)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Estimate a price for each available valuation request using the saved model."""
    store = Store(spark, out_dir)
    model = saved_model(spark, data_dir, model_dir, recipe)
    start_scoring(
        stream_table(spark, data_dir, "valuation_requests"), model, store
    ).awaitTermination()
    return read_append_table(store, ESTIMATE_STREAM, ESTIMATES_SCHEMA)


def start_error_monitor(
    estimate_log: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain `daily_errors`. It has one row per model version and day, so each micro-batch overwrites it in full."""
    estimates = get_evaluable_estimates(estimate_log, "served_at").withColumn(
        "day", utc_day(F.col("served_at"))
    )
    metrics = regression_metrics(
        estimates, "price", "estimate", ["model_version", "day"]
    ).drop("r2", "bias")

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.write(
            DAILY_ERRORS,
            batch_df.withColumn(
                "alert", F.col("mape") > DEFAULT_SUCCESS_CRITERIA.max_mape
            ),
        )
        store.drop_own_versions(DAILY_ERRORS)

    return start(
        metrics.writeStream.outputMode("complete").foreachBatch(write_batch),
        store,
        DAILY_ERRORS,
        interval,
    )


def stream_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily error metrics per model version from the available estimates, flagging high MAPE."""
    store = Store(spark, out_dir)
    start_error_monitor(
        stream_table(spark, data_dir, "estimate_log"), store
    ).awaitTermination()
    return read_latest_snapshot(store, DAILY_ERRORS, DAILY_ERRORS_SCHEMA)
