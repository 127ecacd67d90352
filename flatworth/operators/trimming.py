"""Quantile-based outlier bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.operators.lookup import join_summary
from flatworth.operators.quantiles import quantile_columns


def with_quantile_bounds(
    df: DataFrame,
    column: str,
    low: float = 0.0,
    high: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the group's exact quantiles as `cut_low` and `cut_high`, and a `kept` flag for rows between them.

    The bounds are inclusive, so all rows equal to a bound are kept. Leave `low` or `high` at its
    default to trim only the other tail.
    """
    bounds = quantile_columns(df, column, {"cut_low": low, "cut_high": high}, by)
    in_bounds = F.col(column).between(F.col("cut_low"), F.col("cut_high"))
    return join_summary(df, bounds, by, "left").withColumn(
        "kept", F.coalesce(in_bounds, F.lit(False))
    )
