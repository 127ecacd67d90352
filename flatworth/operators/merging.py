"""Deduplicate change feeds and upsert their latest rows into a keyed table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Keys must be non-null, and rows sharing a key must be identical.

    In batch mode, `distinct` already drops duplicates before the shuffle. In streaming mode it does not, and
    would send all duplicates of a row to one task, so each Arrow batch is deduplicated first.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` per key. `extra_aggs` replace columns of the same name.

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per task.
    """
    grouped = df.groupBy(key)
    excluded_cols = grouped.agg(*extra_aggs).columns if extra_aggs else [key]
    latest = F.max_by(
        F.struct(*(name for name in df.columns if name not in excluded_cols)),
        F.struct(*order_by),
    )
    return grouped.agg(latest.alias("_latest"), *extra_aggs).select(
        key, "_latest.*", *excluded_cols[1:]
    )


def upsert_newer(
    target_df: DataFrame, changes_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Upsert changes whose key is new or whose `version_col` is strictly greater than the target's.

    Both inputs must have the same columns, one row per key and no null versions. The result adds
    `action` ('inserted', 'updated', 'stale' or 'untouched') and `previous`, the original target row as a
    struct. The upsert is idempotent: reapplying the same changes leaves the data unchanged.
    """
    values = F.struct(*(name for name in target_df.columns if name != key))
    joined_df = target_df.select(key, values.alias("previous")).join(
        changes_df.select(key, values.alias("_change")), key, "full"
    )
    previous = F.col("previous")
    change = F.col("_change")
    action = (
        F.when(previous.isNull(), "inserted")
        .when(change.isNull(), "untouched")
        .when(change[version_col] > previous[version_col], "updated")
        .otherwise("stale")
    )
    current = F.when(action.isin("inserted", "updated"), change).otherwise(previous)
    return joined_df.withColumn("_current", current).select(
        key, "_current.*", action.alias("action"), "previous"
    )
