"""Exact distribution drift between new and baseline rows, computed without sorting a group in a single task.

Both functions take one row per non-missing value, with columns `feature`, `value` and `period` (null for
baseline rows). They return `feature`, `period`, a `distance` between 0 and 1, and `n_outside`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from flatworth.operators.lookup import join_summary, build_lookup_table
from flatworth.operators.ranking import with_running_total
from flatworth.runtime import checkpoint


def compute_numeric_drift(values_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance and the number of new values outside the baseline range.

    Only the baseline CDF rises between consecutive new values, so the maximum gap is at or just before a new value.
    """
    new_df, baseline_df = _count_values(values_df)
    new_df = with_running_total(
        new_df, "below", F.col("n"), ["value"], ["feature", "period"]
    )
    baseline_df = with_running_total(
        baseline_df, "known_below", F.col("known"), ["value"], ["feature"]
    )
    cdf_gap_before = F.expr("try_divide(known_below, n_known) - below / n_new")
    cdf_gap_at = F.expr(
        "try_divide(known_below + known, n_known) - (below + n) / n_new"
    )
    is_out_of_range = F.expr("known_below + known = 0 OR known_below = n_known")
    return _group_with_baseline(new_df, baseline_df).agg(
        F.max(F.greatest(F.abs(cdf_gap_before), F.abs(cdf_gap_at))).alias("distance"),
        F.sum(is_out_of_range.cast("int") * F.col("n")).alias("n_outside"),
    )


def compute_categorical_drift(values_df: DataFrame) -> DataFrame:
    """Compute the total variation distance (the sum of relative frequency increases) and count rows with unseen values."""
    increase = F.expr("greatest(n / n_new - try_divide(known, n_known), 0D)")
    return _group_with_baseline(*_count_values(values_df)).agg(
        F.sum(increase).alias("distance"),
        F.expr("sum(IF(known = 0, n, 0)) AS n_outside"),
    )


def _count_values(values_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the new row count `n` per value and period, and the baseline count `known` for every value on either side."""
    counts_df = checkpoint(
        values_df.groupBy("feature", "period", "value").agg(F.count("*").alias("n"))
    )
    baseline_count = F.expr("sum(IF(period IS NULL, n, 0)) AS known")
    return counts_df.dropna(subset="period"), counts_df.groupBy("feature", "value").agg(
        baseline_count
    )


def _group_with_baseline(new_df: DataFrame, baseline_df: DataFrame) -> GroupedData:
    period_totals = build_lookup_table(
        new_df.groupBy("feature", "period").agg(F.sum("n").alias("n_new"))
    )
    baseline_totals = build_lookup_table(
        baseline_df.groupBy("feature").agg(F.sum("known").alias("n_known"))
    )
    joined_df = join_summary(
        new_df.join(baseline_df, ["feature", "value"]),
        period_totals,
        ["feature", "period"],
    )
    joined_df = join_summary(joined_df, baseline_totals, ["feature"])
    return joined_df.filter("n_known > 0").groupBy("feature", "period")
