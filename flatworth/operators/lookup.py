"""Join per-group summaries back to rows. This is the only module that applies broadcast hints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flatworth.functions.missing import quoted
from flatworth.runtime import checkpoint

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def materialize(summary_df: DataFrame) -> DataFrame:
    """Checkpoint a summary so it is computed once, and collect it to the driver if it is within the broadcast limits."""
    observation = Observation()
    byte_sizes = [F.lit(8 * len(summary_df.columns))]
    for name, dtype in summary_df.dtypes:
        if dtype == "string" or "<" in dtype:
            byte_sizes.append(
                F.coalesce(F.octet_length(F.col(quoted(name)).cast("string")), F.lit(0))
            )
    checkpointed_df = checkpoint(
        summary_df.observe(
            observation,
            F.count("*").alias("rows"),
            F.sum(reduce(add, byte_sizes)).alias("bytes"),
        )
    )
    if (
        observation.get["rows"] > MAX_BROADCAST_ROWS
        or (observation.get["bytes"] or 0) > MAX_BROADCAST_BYTES
    ):
        return checkpointed_df
    return summary_df.sparkSession.createDataFrame(
        checkpointed_df.toArrow(), summary_df.schema
    )


def build_lookup_table(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary for use in joins.

    Within the size limits it is broadcast, so the large side is not shuffled and key skew has no
    cost. Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed
    partitions. AQE does so only if both sides come directly from a shuffle, which holds for a
    checkpoint but not for an aggregate on the same keys.
    """
    lookup_df = summary_df if summary_df.isLocal() else materialize(summary_df)
    return F.broadcast(lookup_df) if lookup_df.isLocal() else lookup_df


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per key to `df`, using null-safe equality.

    Without join keys the summary is a single row, whose values are added as literals.
    """
    if not join_keys:
        row = summary_df.first()
        literals = {
            f.name: F.lit(row[f.name] if row else None).cast(f.dataType)
            for f in summary_df.schema
        }
        return df.withColumns(literals).filter(F.lit(row is not None or how == "left"))
    right_df = summary_df.withColumnsRenamed(
        {key: f"_right_{key}" for key in join_keys}
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in join_keys
    ]
    return df.join(right_df, join_conditions, how).drop(
        *(f"_right_{key}" for key in join_keys)
    )
