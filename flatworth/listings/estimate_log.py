"""The log of estimates shown to sellers and their subsequent asking prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.operators.merging import deduplicate


def get_evaluable_estimates(estimate_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the deduplicated estimates that have a value and a positive asking price.

    Accepts a batch or a stream and returns `model_version`, `estimate`, `price` and any `extra_cols`.
    Redelivered rows are exact duplicates, so other columns can be pruned before the shuffle.
    """
    valid_rows = estimate_log.dropna(subset=["estimate", "price"]).filter(
        F.col("price") > 0
    )
    projected = valid_rows.select(
        "estimate_id", "model_version", "estimate", "price", *extra_cols
    )
    return deduplicate(projected, "estimate_id").drop("estimate_id")
