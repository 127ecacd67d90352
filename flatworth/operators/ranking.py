"""Ranks and running totals that avoid sorting a large group in one task.

Rows are range-partitioned. Each partition is ranked or summed independently, and the totals of
the preceding partitions are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flatworth.operators.lookup import join_summary, materialize, build_lookup_table
from flatworth.runtime import checkpoint


def sum_preceding(weight: Column, window: WindowSpec) -> Column:
    """Sum `weight` over the preceding rows of the window, returning 0 for the first row."""
    return (
        F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )


def with_rank(
    df: DataFrame, name: str, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's one-based rank within its group; ties share the lowest rank.

    Intended for aggregated tables. Tables small enough to broadcast skip range partitioning.
    """
    df = materialize(df)
    if df.isLocal():
        return df.withColumn(
            name, F.rank().over(Window.partitionBy(*by).orderBy(*order))
        )
    local_rank = F.rank().over(Window.partitionBy(*by, "_slice").orderBy(*order))
    ranked = _partition_with_offsets(df, order, by, F.lit(1)).withColumn(
        name, (F.col("_offset") + local_rank).cast("int")
    )
    return ranked.drop("_slice", "_offset")


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `weight` over the group's preceding rows. `order` must be unique within a group."""
    local_total = sum_preceding(
        weight, Window.partitionBy(*by, "_slice").orderBy(*order)
    )
    totals_df = _partition_with_offsets(df, order, by, weight).withColumn(
        name, F.col("_offset") + local_total
    )
    return totals_df.drop("_slice", "_offset")


def with_count_below(
    df: DataFrame, name: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the number of rows in the group with a strictly lower value, or null if the value is null.

    Only distinct values are sorted, so even a very frequent value adds just one row to the sort.
    """
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("_rows"))
    )
    counts_below = with_running_total(counts, name, F.col("_rows"), [column], by).drop(
        "_rows"
    )
    return join_summary(df, counts_below, [*by, column], "left")


def _partition_with_offsets(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str], weight: Column
) -> DataFrame:
    # Range boundaries are sampled; checkpoint so that both downstream reads and retries see the same ones.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    totals = partitioned.groupBy(*by, "_slice").agg(F.sum(weight).alias("_total"))
    offset = sum_preceding(F.col("_total"), Window.partitionBy(*by).orderBy("_slice"))
    offsets = build_lookup_table(totals.select(*by, "_slice", offset.alias("_offset")))
    return join_summary(partitioned, offsets, [*by, "_slice"])
