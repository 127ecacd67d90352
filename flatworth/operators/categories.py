"""Categorical operators: value counts, top groups, modes, rare-value collapsing and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.operators.lookup import build_lookup_table
from flatworth.operators.ranking import with_rank


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the row count `n` of each non-null value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"))
    )


def get_frequent_values(df: DataFrame, column: str, min_rows: int = 1) -> DataFrame:
    """Return a single-column lookup table of the values that occur in at least `min_rows` rows."""
    return build_lookup_table(
        value_counts(df, column).filter(F.col("n") >= min_rows).select(column)
    )


def with_membership_flag(
    df: DataFrame, output_col: str, column: str, values_df: DataFrame
) -> DataFrame:
    """Flag whether the column's value is in a single-column table of distinct values; false for null."""
    joined_df = df.join(
        values_df.toDF("_member"), F.col(column) == F.col("_member"), "left"
    )
    return joined_df.withColumn(output_col, F.col("_member").isNotNull()).drop(
        "_member"
    )


def collapse_rare_values(
    df: DataFrame,
    output_col: str,
    column: str,
    frequent_df: DataFrame,
    replacement: str | None,
) -> DataFrame:
    """Add a copy of the column with every value not in `frequent_df` set to `replacement`."""
    flagged_df = with_membership_flag(df, "_kept", column, frequent_df)
    return flagged_df.withColumn(
        output_col, F.when(F.col("_kept"), F.col(column)).otherwise(replacement)
    ).drop("_kept")


def get_largest_groups(
    df: DataFrame, column: str, k: int, *extra_aggs: Column
) -> DataFrame:
    """Return the top `k` groups by row count, with `n`, `size_rank` and any extra aggregates.

    Counts and extra aggregates share one aggregation, so the input is scanned once. Ties are broken
    by ascending value.
    """
    sort_order = [F.desc("n"), F.asc(column)]
    groups_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n"), *extra_aggs)
    )
    return (
        groups_df.orderBy(*sort_order)
        .limit(k)
        .withColumn("size_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )


def compute_group_mode(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by ascending value."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n"))
    )
    return counts_df.groupBy(*by).agg(
        F.min_by(column, F.struct(-F.col("n"), column)).alias(column)
    )


def with_one_hot(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """One-hot encode a column using its values in `reference_df`, indexed from 0 in sorted order.

    Adds the `index` column and the `one_hot` array. Null or unseen values get a null index and an
    all-zero array.
    """
    ranked_df = with_rank(
        value_counts(reference_df, column).select(column), "rank", [column]
    )
    vocabulary = build_lookup_table(
        ranked_df.select(column, (F.col("rank") - 1).alias("index"))
    )
    vocab_size = vocabulary.count()
    index = F.col("index")

    def zeros(count: Column | int) -> Column:
        return F.array_repeat(F.lit(0), count)

    one_hot = F.concat(zeros(index), F.lit([1]), zeros(vocab_size - index - 1))
    return df.join(vocabulary, column, "left").withColumn(
        "one_hot", F.coalesce(one_hot, zeros(vocab_size))
    )
