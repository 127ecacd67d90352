"""Sampling and fold assignment of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.llm.scratch import materialize_for_join
from flatworth.llm.tasks import text_or_empty


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and a 0/1 `label` for a deterministic, uniform sample of at most `max_rows` documents.

    Labels with a null id or value are dropped. Rows are deduplicated by id, keeping the maximum label and one text.
    """
    valid_labels_df = labels_df.select(
        "doc_id", (F.col(label_col) > 0).cast("int").alias("label")
    ).dropna()
    sampled_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    joined_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        materialize_for_join(sampled_df), "doc_id"
    )
    return joined_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
