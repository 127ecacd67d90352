"""Deterministic hold-out splits, folds and samples based only on row keys.

Unlike `randomSplit` and `sample`, the results do not depend on row order, partitioning or task
retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.hashing import md5_hash32, shuffle_key
from flatworth.operators.quantiles import order_statistics

SEED = 42
TEST_PERCENT = 15
TRAIN, TEST = "train", "test"


def with_split(df: DataFrame, key: str, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Add `split`, assigning about `test_percent` of keys to 'test'. Assignments are stable as rows are added."""
    return df.withColumn(
        "split",
        F.when(md5_hash32(F.col(key)) % 100 < test_percent, TEST).otherwise(TRAIN),
    )


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame that has a `split` column."""
    train, test = (
        df.filter(F.col("split") == split).drop("split") for split in (TRAIN, TEST)
    )
    return train, test


def assign_fold(key: str, n_folds: int, seed: int = SEED) -> Column:
    """Return the row's zero-based fold index. Folds are roughly equal in size."""
    return (md5_hash32(F.col(key), seed) % n_folds).cast("int")


def with_exact_split(
    df: DataFrame,
    key: str,
    n_folds: int,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` and `fold` with exact sizes. Requires a unique integer key.

    The test set has `test_percent` of the rows, rounded up, and a null fold. Fold sizes differ by
    at most one row, with larger folds first. Rows are never sorted or numbered: only the
    shuffle keys at the fold boundaries are computed.
    """

    def get_fold_start_ranks(n: Column) -> list[Column]:
        n_test = F.call_function("div", n * test_percent + 99, F.lit(100))
        fold_size = F.call_function("div", n - n_test, F.lit(n_folds))
        remainder = (n - n_test) % n_folds
        return [
            n_test + fold_size * fold + F.least(F.lit(fold), remainder)
            for fold in range(n_folds)
        ]

    sort_key = shuffle_key(F.col(key), seed)
    boundaries = order_statistics(
        df.select(sort_key.alias("place")), "place", get_fold_start_ranks
    ).collect()
    fold_number = sum(
        ((sort_key >= boundary.value).cast("int") for boundary in boundaries), F.lit(0)
    )
    return df.withColumns(
        {
            "split": F.when(fold_number > 0, TRAIN).otherwise(TEST),
            "fold": F.when(fold_number > 0, fold_number - 1),
        }
    )


def uniform_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if there are fewer."""
    return df.orderBy(shuffle_key(F.col(key), seed), key).limit(size)
