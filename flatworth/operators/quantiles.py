"""Exact quantiles by iterative histogram refinement.

Spark's `percentile` collects all distinct values of a group in one task. This module only counts
rows: first in logarithmic buckets 0.1% wide, then in finer buckets within those that contain a
target rank, until each target bucket has one distinct value. Rounded data such as prices usually
needs one pass and continuous data two or three. Only bucket counts are shuffled, and the number of
buckets per group is bounded by the range of a double, not by the number of rows.

Null and NaN values are ignored. Groups with no other values are omitted from the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.operators.lookup import join_summary, materialize, build_lookup_table
from flatworth.operators.ranking import sum_preceding
from flatworth.operators.sketches import sketch, quantile_sketch_aggregate

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

BUCKETS_PER_LOG_UNIT = 1024
SUBCELLS = 65_536
# The log of the smallest positive double is above -745, so this shift makes every log positive.
LOG_SHIFT = 746


def order_statistics(
    df: DataFrame,
    column: str,
    ranks: Callable[[Column], Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values at the given ranks in each group, without sorting the rows.

    `ranks` maps a group's size to a list of zero-based target ranks; out-of-range ranks are
    omitted. Returns `by`, `target` (the index into that list), `n`, `value` and `next_value`, the
    value at the next rank or null for the last rank.
    """
    values = (
        df.select(*by, F.col(column).alias("_value"))
        .filter(F.col("_value").isNotNull() & ~F.isnan("_value"))
        .withColumn("_cell", log_bucket(F.col("_value")))
    )
    pending = materialize(_build_initial_buckets(values, ranks, by))
    is_resolved = F.col("_low") == F.col("_high")
    resolved = pending.filter(is_resolved)
    while not pending.filter(~is_resolved).isEmpty():
        pending = materialize(
            _refine_buckets(
                values, build_lookup_table(pending).filter(~is_resolved), by
            )
        )
        resolved = resolved.unionByName(pending.filter(is_resolved))

    next_value = F.when(F.col("_rank") + 1 < F.col("_rows"), F.col("_low")).otherwise(
        F.col("_above")
    )
    return resolved.select(
        *by, "target", "n", F.col("_low").alias("value"), next_value.alias("next_value")
    )


def quantile_rows(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact, linearly interpolated quantiles as rows of `by`, `probability`, `n` and `value`."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"probabilities must lie between 0 and 1, got {list(probabilities)}"
        )

    def get_positions(n: Column) -> list[Column]:
        # Use decimal arithmetic so that floating-point error cannot shift an integer position.
        return [(n - 1) * F.lit(round(Decimal(str(p)), 15)) for p in probabilities]

    order_stats = order_statistics(
        df, column, lambda n: [F.floor(pos) for pos in get_positions(n)], by
    )
    fraction = (F.get(F.array(*get_positions(F.col("n"))), "target") % 1).cast("double")
    lower = F.col("value").cast("double")
    upper = F.col("next_value").cast("double")
    value = F.when((fraction == 0) | (lower == upper), lower).otherwise(
        lower + (upper - lower) * fraction
    )
    probability = F.get(F.lit([float(p) for p in probabilities]), "target")
    return order_stats.select(
        *by, probability.alias("probability"), "n", value.alias("value")
    )


def quantile_columns(
    df: DataFrame, column: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return exact quantiles as a lookup table with one row per group and one column per named quantile."""
    quantiles_df = quantile_rows(df, column, list(quantiles.values()), by)
    aggs = [
        F.max(F.when(F.col("probability") == p, F.col("value"))).alias(name)
        for name, p in quantiles.items()
    ]
    return build_lookup_table(quantiles_df.groupBy(*by).agg(*aggs))


def quantile_values(
    df: DataFrame, column: str, probabilities: Sequence[float], exact: bool = True
) -> list[float | None]:
    """Collect a column's quantiles for use as thresholds; each is None if the column has no values."""
    if not exact:
        approx_quantiles = sketch(
            df, quantile_sketch_aggregate(F.col(column), probabilities)
        ).first()[0]
        return approx_quantiles or [None] * len(probabilities)
    quantiles = {
        row.probability: row.value
        for row in quantile_rows(df, column, probabilities).collect()
    }
    return [quantiles.get(p) for p in probabilities]


def log_bucket(value: Column) -> Column:
    """Return the log-scale bucket index (0.1% relative width), which is non-decreasing in `value`."""
    number = value.cast("double")
    magnitude = F.rint((F.log(F.abs(number)) + LOG_SHIFT) * BUCKETS_PER_LOG_UNIT)
    return F.when(number == 0, 0.0).otherwise(F.signum(number) * magnitude)


def _bucket_aggregates() -> list[Column]:
    return [
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _select_rank_buckets(buckets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the bucket containing each target rank, and make the rank relative to the start of that bucket."""
    window = Window.partitionBy(*by, "target").orderBy("_low")
    rebased = buckets.withColumns(
        {
            "_rank": F.col("_rank") - sum_preceding(F.col("_rows"), window),
            "_above": F.coalesce(F.lead("_low").over(window), "_above"),
        }
    )
    return rebased.filter("_rank >= 0 AND _rank < _rows")


def _build_initial_buckets(
    values: DataFrame, ranks: Callable[[Column], Sequence[Column]], by: Sequence[str]
) -> DataFrame:
    target_ranks = [rank.cast("bigint") for rank in ranks(F.col("n"))]
    buckets = (
        values.groupBy(*by, "_cell")
        .agg(*_bucket_aggregates())
        .selectExpr(
            "*",
            f"explode(sequence(0, {len(target_ranks) - 1})) AS target",
            "NULL AS _above",
        )
        .withColumn("n", F.sum("_rows").over(Window.partitionBy(*by, "target")))
        .withColumn("_rank", F.get(F.array(*target_ranks), "target"))
    )
    return _select_rank_buckets(buckets, by)


def _refine_buckets(
    values: DataFrame, pending: DataFrame, by: Sequence[str]
) -> DataFrame:
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    candidates = join_summary(values, pending, [*by, "_cell"]).filter(
        value.between(low, high)
    )
    # Split small buckets directly into their distinct values.
    sub_bucket = F.when(F.col("_rows") <= SUBCELLS, value).otherwise(
        F.floor((value - low) / (high - low) * SUBCELLS)
    )
    group_keys = [*by, "_cell", "target", "n", "_rank", "_above"]
    buckets = candidates.groupBy(*group_keys, sub_bucket.alias("_subcell")).agg(
        *_bucket_aggregates()
    )
    return _select_rank_buckets(buckets.drop("_subcell"), by)
