"""Projection helpers for columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of how many downstream filters use them.

    Predicate pushdown through a plain projection inlines the expression into every filter
    condition, so three checks on a parsed number would run its regular expression four times.
    Filters on generator output are not pushed down, while filters on other columns still reach the scan.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))
