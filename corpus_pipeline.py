"""Preprocess crawled documents into token ids for language model training.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

The data directory contains `documents`, `labels` for training the toxicity model, and `benchmark` for decontamination.
Each stage writes its output as Parquet under the stage name, and the next stage reads from those files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.llm import bpe, decontamination, near_duplicates, pii, toxicity
from flatworth.llm.queries import TOXICITY_THRESHOLD, train_toxicity_model
from flatworth.runtime import build_session
from flatworth.sources.store import Store
from flatworth.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Documents with no words are kept."""
    return toxicity.drop_toxic(
        docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id. Documents with no words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 10% of the item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, and recompute `n_chars`. Null text stays null."""
    sanitized = pii.sanitize(docs)
    if "n_chars" not in docs.columns:
        return sanitized
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return sanitized.withColumn("n_chars", F.coalesce(length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the BPE token `ids`, their count and digest, and the round-trip `decoded` text. Null text has no ids."""
    return bpe.with_round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing their outputs to `out_dir` or, by default, the shared scratch space."""
    store = Store(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("out_dir", help="folder for the output of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
