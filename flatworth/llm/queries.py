"""Queries that run each corpus operator on the full tables in a data directory, using production settings.

Large outputs, such as token ids and texts, are summarized by size and digest so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatworth.llm import (
    bpe,
    decontamination,
    near_duplicates,
    pii,
    quality,
    repeats,
    token_files,
    toxicity,
    url_filter,
)
from flatworth.llm.labels import is_in_fold
from flatworth.runtime import create_local_table
from flatworth.sources.store import Store
from flatworth.sources.tables import read_table

# URL filter rules for the crawl: (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Held-out fold as (fold index, number of folds) and decision threshold for each classifier.
QUALITY_HELD_OUT, QUALITY_THRESHOLD = (2, 4), 0.7
TOXICITY_HELD_OUT = (0, 5)
TOXICITY_THRESHOLD = 0.5
NEAR_DUPLICATE_SIMILARITY = near_duplicates.SimilaritySettings(
    shingle_words=3, percent=85
)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their spans, and all spans as kind:start:end."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.with_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in pii.IDENTIFIER_TYPES),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "term")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = bpe.with_round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from `URL_RULES`, falling back to the keyword-based host blocklist."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_table(spark, URL_RULES, url_filter.RULES_SCHEMA)
    verdicts = url_filter.with_url_verdicts(
        pages, rules, url_filter.build_keyword_blocklist(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(*QUALITY_HELD_OUT)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _classify_scores(
        quality.with_quality(docs, model), held_out, QUALITY_THRESHOLD
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a digest of what remains."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_in_fold(*TOXICITY_HELD_OUT)
    )
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out of training."""
    scored = toxicity.with_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _classify_scores(scored, is_in_fold(*TOXICITY_HELD_OUT), TOXICITY_THRESHOLD)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group under `NEAR_DUPLICATE_SIMILARITY` and whether it is kept."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as shards under `token_ids`, then read back each document's offset, token count and checksum."""
    with Store(spark, out_dir).publishing("token_ids") as shard_dir:
        token_files.write_token_files(
            read_table(spark, data_dir, "documents"), shard_dir, tokenizer_path
        )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return token_files.read_token_files(spark, shard_dir).select(
        "doc_id", "start", n_tokens, "ids_crc32"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: whether any items match, how many, and how closely."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def _classify_scores(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
