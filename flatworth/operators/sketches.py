"""Single-pass approximate aggregates that do not shuffle raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error of a quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
MAX_PARTIAL_SKETCHES = 4_096


def sketch(df: DataFrame, *aggregates: Column, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate per group with functions that have large aggregation buffers.

    One task merges a group's buffers from all partitions, so the partition count is capped.
    """
    return df.coalesce(MAX_PARTIAL_SKETCHES).groupBy(*by).agg(*aggregates)


def quantile_sketch_aggregate(value: Column, probabilities: Sequence[float]) -> Column:
    """Build an approximate quantile aggregate for `sketch`, with a relative rank error of at most 0.0001."""
    value_or_null = F.nanvl(value.cast("double"), F.lit(None))
    return F.percentile_approx(
        value_or_null, [float(p) for p in probabilities], QUANTILE_ACCURACY
    )
