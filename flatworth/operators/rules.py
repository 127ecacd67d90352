"""Row-level validation rules. A rule set maps each rule name to its violation condition.

A condition that evaluates to null is not a violation, so a missing value is reported only by the
rule that checks for missing values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.runtime import create_local_table

Rules = Mapping[str, Column]


def first_violation(rules: Rules) -> Column:
    """Return the name of the first rule the row violates, or null if the row is valid."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def all_violations(rules: Rules) -> Column:
    """Return the names of all rules the row violates, in rule order; empty if the row is valid."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass all rules."""
    return df.filter(first_violation(rules).isNull())


def count_violations(df: DataFrame, rules: Rules, key: str) -> DataFrame:
    """Count violations per rule: `n_broken`, `n_only` (rows failing only it) and `first_key` (lowest failing key)."""
    flags = {
        f"_broken_{i}": F.coalesce(condition, F.lit(False))
        for i, condition in enumerate(rules.values())
    }
    flagged_df = df.withColumns(flags).withColumn(
        "_alone", sum(F.col(flag).cast("int") for flag in flags) == 1
    )
    counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(flag).alias("n_broken"),
            F.count_if(F.col(flag) & F.col("_alone")).alias("n_only"),
            F.min(F.when(F.col(flag), F.col(key))).alias("first_key"),
        )
        for name, flag in zip(rules, flags)
    ]
    return flagged_df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def funnel(
    df: DataFrame, reason: Column, steps: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return input, dropped and output row counts per step, from a single aggregation by rejection reason.

    `steps` maps each step, in order, to its rejection reasons. Valid rows have a null reason.
    """
    counts_by_reason = dict(df.groupBy(reason).count().collect())
    records = []
    rows_in = sum(counts_by_reason.values())
    for step_no, (step, reasons) in enumerate(steps.items(), start=1):
        dropped = sum(counts_by_reason.get(name, 0) for name in reasons)
        records.append((step_no, step, rows_in, dropped, rows_in - dropped))
        rows_in -= dropped
    return create_local_table(
        df.sparkSession,
        records,
        "step_no int, step string, rows_in bigint, dropped bigint, rows_out bigint",
    )
