"""Helpers for materializing intermediate tables in the shared scratch directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatworth.runtime import get_scratch_root

MAX_BROADCAST_ROWS = 500_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Intended for blocks that materialize their results."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once, survives executor loss and allows column pruning."""
    path = f"{get_scratch_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count, which is collected during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_for_join(df: DataFrame) -> DataFrame:
    """A `stored` table of a few columns of fixed width, to be broadcast if it has at most `MAX_BROADCAST_ROWS`.

    A longer one is joined by shuffle. As it comes straight from a scan, adaptive execution can then split hot keys.
    """
    materialized_df, n_rows = materialize_and_count(df)
    return (
        F.broadcast(materialized_df)
        if n_rows <= MAX_BROADCAST_ROWS
        else materialized_df
    )
