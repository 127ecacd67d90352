"""Jobs that refresh the data and the model as new crawls arrive."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.periods import utc_quarter
from flatworth.listings import crawl
from flatworth.listings.cleaning import POLICY, CleaningPolicy, clean_listings
from flatworth.listings.terms import APARTMENT_PRICE
from flatworth.ml.learners import fit_model
from flatworth.ml.preprocessing import PREDICTION, predict
from flatworth.ml.recipe import DEFAULT_TRAINING_CONFIG, Recipe
from flatworth.operators.merging import upsert_newer
from flatworth.operators.metrics import DEFAULT_SUCCESS_CRITERIA, regression_metrics
from flatworth.operators.splitting import get_train_test, with_split
from flatworth.plans.cleaning import publish_clean_table
from flatworth.plans.evaluation import publish_model, saved_model, score_once
from flatworth.plans.training import MODEL
from flatworth.runtime import create_local_table, map_concurrently, run_concurrently
from flatworth.sources.store import Store
from flatworth.sources.tables import read_table

LISTING_PRICES = "listing_prices"
MERGED_LISTINGS = "merged_listings"
FITS_AT_ONCE = 8


def assemble_crawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join cards, detail pages and attributes into the wide table used as input to cleaning.

    Writes `crawl_listings`, plus `crawl_gaps` for records with no match in another feed.
    """
    store = Store(spark, out_dir)
    feeds = _read_crawl_tables(spark, data_dir)
    outputs = {
        "crawl_listings": crawl.join_crawl_feeds(*feeds),
        "crawl_gaps": crawl.gaps(*feeds),
    }
    listings_df, _ = map_concurrently(
        spark, lambda name: store.write(name, outputs[name]), outputs
    )
    return listings_df


def upsert_listing_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest crawled cards into the current asking prices, recording each listing's merge action.

    Writes `listing_prices`, initializing it from the raw export if it does not exist in `out_dir`.
    """
    store = Store(spark, out_dir)
    if not store.has(LISTING_PRICES):
        store.write(
            LISTING_PRICES,
            crawl.get_latest_prices(
                read_table(spark, data_dir, "raw_listings"), "row_id"
            ),
        )
    updates_df = crawl.get_latest_prices(
        read_table(spark, data_dir, "crawl_cards"), "card_id"
    )
    merged_df = upsert_newer(
        store.read(LISTING_PRICES).select(*updates_df.columns),
        updates_df,
        "estate_id",
        "scraped_at",
    )
    return store.write(
        LISTING_PRICES,
        merged_df.withColumn("old_price", F.col("previous.price")).drop("previous"),
    )


def refresh_clean_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: CleaningPolicy = POLICY,
) -> DataFrame:
    """Upsert the new crawl into the raw listings and rebuild the clean table from the result.

    Writes `apartments`, `cleaning_log` and `merged_listings`, which has all raw columns. If `merged_listings`
    already exists in `out_dir`, it is used as the upsert target so that earlier crawls are preserved.
    """
    return _refreshed_clean_table(Store(spark, out_dir), data_dir, policy).drop(
        "row_id", "estate_id"
    )


def quarterly_model_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    recipe: Recipe = DEFAULT_TRAINING_CONFIG,
    policy: CleaningPolicy = POLICY,
) -> DataFrame:
    """Retrain on the refreshed data and replace the serving model if RMSE improves on the new crawl.

    The serving model is loaded from `out_dir`, falling back to `model_dir`. The train/test split is grouped
    by listing, so earlier records of a test apartment cannot leak its price into training. Returns
    the metrics of both models with a `chosen` flag. Writes the outputs of `refresh_clean_table`,
    `refresh_report` and the chosen `model`.
    """
    store = Store(spark, out_dir)
    listing_key = F.coalesce(
        F.col("estate_id").cast("string"), F.concat_ws(":", "source", "source_id")
    )

    def retrain() -> tuple[PipelineModel, DataFrame]:
        clean_df = _refreshed_clean_table(store, data_dir, policy).withColumn(
            "listing", listing_key
        )
        train_df, holdout_df = get_train_test(with_split(clean_df, "listing"))
        return fit_model(train_df, APARTMENT_PRICE, recipe.tuned), holdout_df

    has_stored_model = store.has(MODEL)
    (retrained_model, holdout_df), serving_model = run_concurrently(
        spark,
        retrain,
        lambda: saved_model(
            spark, data_dir, store.root if has_stored_model else model_dir, recipe
        ),
    )
    test_df = holdout_df.filter(F.col("source") == "crawl")
    models = {"serving": serving_model, "retrained": retrained_model}
    metrics = {
        name: regression_metrics(
            predict(models[name], test_df), "price", PREDICTION
        ).first()
        for name in models
    }
    is_better = (
        metrics["serving"].n > 0 and metrics["retrained"].rmse < metrics["serving"].rmse
    )
    chosen_name = "retrained" if is_better else "serving"
    if is_better or not has_stored_model:
        publish_model(
            store, models[chosen_name], score_once(models[chosen_name], holdout_df)
        )

    report_df = create_local_table(
        spark,
        [(name, *row, name == chosen_name) for name, row in metrics.items()],
        "model string, n_test bigint, rmse double, mae double, r2 double, mape double, bias double, chosen boolean",
    )
    return store.write(
        "refresh_report", report_df.withColumn("passed", DEFAULT_SUCCESS_CRITERIA.met())
    )


def quarterly_retrain_backtest(
    spark: SparkSession, data_dir: str, recipe: Recipe = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Backtest quarterly retraining on an expanding window against a model trained only on the first quarter."""
    clean_df = clean_listings(
        read_table(spark, data_dir, "raw_listings"), carry=["row_id", "scraped_at"]
    )
    dated_df = clean_df.dropna(subset="scraped_at").withColumn(
        "quarter", utc_quarter(F.col("scraped_at"))
    )
    # Partition by quarter so that each fit scans only its training quarters.
    partitioned_df = Store(spark).write("quarters", dated_df, partition_by=["quarter"])
    quarter = F.col("quarter")
    quarter_counts = dict(sorted(partitioned_df.groupBy("quarter").count().collect()))
    test_quarters = list(quarter_counts)[1:]
    train_sizes = {
        cutoff: sum(count for start, count in quarter_counts.items() if start < cutoff)
        for cutoff in test_quarters
    }

    def backtest_quarter(cutoff: datetime.date) -> list[tuple]:
        n_train = train_sizes[cutoff]
        # Give each fit about twice its share of cores by row count, since cores are idle between passes.
        concurrent_fits = max(
            min(sum(train_sizes.values()) // (2 * n_train), FITS_AT_ONCE), 1
        )
        model = fit_model(
            partitioned_df.filter(quarter < cutoff),
            APARTMENT_PRICE,
            recipe.tuned,
            side_by_side=concurrent_fits,
        )
        # The earliest model is also the frozen baseline, so evaluate it on all later quarters.
        is_frozen = cutoff == test_quarters[0]
        metrics = _evaluate_by_quarter(
            model,
            partitioned_df.filter(
                quarter >= cutoff if is_frozen else quarter == cutoff
            ),
        )
        frozen_rows = [
            (start, "frozen", n_train, *values)
            for start, values in metrics.items()
            if is_frozen
        ]
        return [(cutoff, "retrained", n_train, *metrics[cutoff]), *frozen_rows]

    result_rows = [
        row
        for rows in map_concurrently(
            spark, backtest_quarter, test_quarters, FITS_AT_ONCE
        )
        for row in rows
    ]
    schema = "quarter date, policy string, n_train bigint, n_test bigint, rmse double, r2 double, mape double"
    return create_local_table(
        spark, sorted(result_rows, key=lambda row: row[:2]), schema
    )


def _evaluate_by_quarter(
    model: PipelineModel, df: DataFrame
) -> dict[datetime.date, tuple]:
    metrics = regression_metrics(
        predict(model, df), "price", PREDICTION, ["quarter"]
    ).collect()
    return {row.quarter: (row.n, row.rmse, row.r2, row.mape) for row in metrics}


def _read_crawl_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("crawl_cards", "crawl_details", "crawl_attributes")
    ]


def _refreshed_clean_table(
    store: Store, data_dir: str, policy: CleaningPolicy
) -> DataFrame:
    if store.has(MERGED_LISTINGS):
        existing_df = store.read(MERGED_LISTINGS)
    else:
        existing_df = crawl.to_source_rows(
            read_table(store.spark, data_dir, "raw_listings")
        )
    merged_df = crawl.upsert_listings(
        existing_df,
        crawl.join_crawl_feeds(
            *_read_crawl_tables(store.spark, data_dir), with_texts=True
        ),
    )
    key_cols = ["row_id", "estate_id", "source", "source_id"]
    return publish_clean_table(
        store, store.write(MERGED_LISTINGS, merged_df), key_cols, policy
    )
