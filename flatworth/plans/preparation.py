"""Train/test splitting and feature preparation for the clean table, without test set leakage."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.listings.terms import APARTMENT_PRICE
from flatworth.ml.preprocessing import (
    FEATURE_VECTOR,
    learn_preprocessing,
    learn_scalings,
)
from flatworth.ml.recipe import DEFAULT_TRAINING_CONFIG
from flatworth.ml.validation import Folds
from flatworth.operators.categories import with_one_hot
from flatworth.operators.splitting import (
    SEED,
    assign_fold,
    get_train_test,
    with_exact_split,
    with_split,
)
from flatworth.plans.cleaning import CLEAN_TABLE
from flatworth.runtime import create_local_table
from flatworth.sources.store import Store
from flatworth.sources.tables import SCHEMAS, read_table

SPLIT_TABLE = "split"


def load_apartments_with_split(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean table with a `split` column, reusing an up-to-date stored split to allow partition pruning."""
    store = Store(spark, folder)
    if store.is_up_to_date(SPLIT_TABLE, [CLEAN_TABLE]):
        return read_stored_split(store)
    return with_split(read_table(spark, folder, CLEAN_TABLE), "row_id")


def load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the train and test sets from the clean table."""
    return get_train_test(load_apartments_with_split(spark, data_dir))


def publish_split(store: Store, clean: DataFrame) -> DataFrame:
    """Write and return the clean rows, partitioned by `split` so that train and test can be read separately."""
    split_df = with_split(clean, "row_id")
    with store.publishing(SPLIT_TABLE) as path:
        split_df.write.partitionBy("split").parquet(path)
        stored = store.spark.read.schema(split_df.schema).parquet(path)
        split_sizes = dict(stored.groupBy("split").count().collect())
        n_clean = clean.count()
        if sum(split_sizes.values()) != n_clean:
            raise RuntimeError(
                f"the stored sides {split_sizes} do not add up to the {n_clean} clean rows"
            )
    return stored


def read_stored_split(store: Store) -> DataFrame:
    """Read the table written by `publish_split`."""
    return store.read(SPLIT_TABLE, f"{SCHEMAS['apartments']}, split string")


def split_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out about 15% of the clean table as the test set. Writes `split`."""
    apartments = read_table(spark, data_dir, "apartments")
    stored = publish_split(Store(spark, out_dir), apartments)
    return stored.select("row_id", "split", *apartments.drop("row_id").columns)


def split_exact_sizes(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Create a seeded hold-out set of exactly 15% and five equal-sized folds, for users who need exact counts."""
    prices = read_table(spark, data_dir, "apartments").select("row_id", "price")
    return with_exact_split(
        prices, "row_id", DEFAULT_TRAINING_CONFIG.comparison_folds, seed=seed
    )


def assign_cv_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign training rows to five model comparison folds and three hyperparameter search folds, with fold sizes."""
    folds_by_column = {
        f"fold{n_folds}": n_folds
        for n_folds in (
            DEFAULT_TRAINING_CONFIG.comparison_folds,
            DEFAULT_TRAINING_CONFIG.search_folds,
        )
    }
    train, _ = load_train_test(spark, data_dir)
    assignments = train.select(
        "row_id",
        *(
            assign_fold("row_id", n_folds, seed).alias(name)
            for name, n_folds in folds_by_column.items()
        ),
    )
    counts = (
        assignments.groupBy(*folds_by_column).agg(F.count("*").alias("n")).collect()
    )
    for name, n_folds in folds_by_column.items():
        fold_sizes = [
            sum(row.n for row in counts if row[name] == fold) for fold in range(n_folds)
        ]
        assignments = assignments.withColumn(
            f"{name}_rows", F.get(F.lit(fold_sizes), name).cast("bigint")
        )
    return assignments


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of all rows using statistics from the training set only."""
    apartments = load_apartments_with_split(spark, data_dir)
    _, scalings = learn_scalings(get_train_test(apartments)[0], APARTMENT_PRICE.numeric)
    scaling_exprs = (
        f"{scaling.sql(name)} AS {name}" for name, scaling in scalings.items()
    )
    return apartments.selectExpr("row_id", "split", *scaling_exprs)


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: standardized numeric features followed by the one-hot district, with price as the label."""
    apartments = load_apartments_with_split(spark, data_dir)
    vectors = learn_preprocessing(
        get_train_test(apartments)[0], APARTMENT_PRICE
    ).transform(apartments)
    return vectors.select(
        "row_id",
        "split",
        vector_to_array(F.col(FEATURE_VECTOR)).alias("features"),
        "price",
    )


def one_hot_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's district using the clean table's categories; unseen districts are all zeros."""
    requests = (
        read_table(spark, data_dir, "valuation_requests")
        .select("request_id", "district")
        .distinct()
    )
    encoded = with_one_hot(
        requests, "district", read_table(spark, data_dir, "apartments")
    )
    return encoded.select(
        "request_id", F.col("index").alias("district_index"), "one_hot"
    )


def fold_preprocessing_stats(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the scaling statistics of each cross-validation fit, computed without its held-out fold."""
    train, _ = load_train_test(spark, data_dir)
    preprocessors = Folds(
        train, APARTMENT_PRICE, DEFAULT_TRAINING_CONFIG.comparison_folds, seed
    ).preprocessing
    n_districts = [preprocessor.known().count() for preprocessor in preprocessors]
    rows = [
        (
            fold,
            feature,
            preprocessor.n_rows,
            scaling.n_null,
            scaling.mean,
            scaling.scale,
            n_districts[fold],
        )
        for fold, preprocessor in enumerate(preprocessors)
        for feature, scaling in preprocessor.scalings.items()
    ]
    schema = "fold int, feature string, n_fit bigint, n_null bigint, mean double, scale double, n_districts int"
    return create_local_table(spark, rows, schema)
