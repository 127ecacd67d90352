"""I-Match fingerprints with lexicon randomisation (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon holds terms with mid-range inverse document frequency (IDF), which excludes stop words and typos. A
fingerprint is a hash of a text's sorted distinct lexicon terms, followed by one hash per random subset of the
lexicon. An edit changes only the hashes of subsets that contain an edited term. The subsets form series of
decreasing size: large subsets match only near-duplicates, while small ones also match partially overlapping texts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.missing import quoted
from flatworth.llm.scratch import materialize, materialize_and_count
from flatworth.llm.tasks import (
    Batches,
    to_list_array,
    lengths_to_bounds,
    list_bounds,
    map_batches,
    expand_lengths,
    text_chunks,
    make_text_udf,
    text_or_empty,
)
from flatworth.llm.words import GOLDEN_RATIO, Words, mix64

HASH_DIGITS = 16
EMPTY_TERMS_HASH = "0" * HASH_DIGITS
MAX_BROADCAST_TERMS = 2_000_000


@dataclass(frozen=True)
class IMatchSettings:
    """Settings for the lexicon's IDF range and random subsets. IDF is ln(documents / documents with the term).

    Each of the `series` has `depth` nested subsets, each keeping a `thinning` fraction of the previous one.
    Texts with fewer than `min_terms` lexicon terms are fingerprinted on all their terms to avoid false positives.
    """

    min_idf: float = math.log(10)
    max_idf: float = math.log(10_000)
    min_documents: int = 2
    min_terms: int = 5
    series: int = 8
    depth: int = 8
    thinning: float = 0.4


@dataclass(frozen=True)
class Lexicon:
    """An I-Match lexicon: a table with the hash of each `term` in the configured IDF range."""

    settings: IMatchSettings
    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, settings: IMatchSettings = IMatchSettings()
) -> Lexicon:
    """Compute each term's document frequency over all rows of `docs` and keep the terms in the IDF range."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for texts in (batch["text"] for batch in batches if len(batch)):
            batch_terms = np.concatenate(
                [_distinct_terms(texts[chunk])[1] for chunk in text_chunks(texts)]
            )
            yield pa.record_batch(
                list(np.unique(batch_terms, return_counts=True)), ["term", "n"]
            )

    partial_counts_df = map_batches(
        docs.select(text_or_empty().alias("text")),
        count_doc_frequencies,
        "term bigint, n bigint",
    )
    idf = F.log(F.lit(docs.count()) / F.col("n"))
    in_lexicon = idf.between(settings.min_idf, settings.max_idf) & (
        F.col("n") >= settings.min_documents
    )
    terms_df = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("n").alias("n"))
        .where(in_lexicon)
        .select("term")
    )
    return Lexicon(settings, *materialize_and_count(terms_df))


def with_fingerprints(
    df: DataFrame, lexicon: Lexicon, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add fingerprint columns. `columns` maps output names to text columns, by default `fingerprint` to `text`.

    A fingerprint is a string of concatenated hex hashes and does not depend on term order or case.
    Null texts and texts without terms get an all-zero fingerprint. Lexicons with up to `MAX_BROADCAST_TERMS` terms are
    broadcast to avoid a shuffle; larger ones are joined.
    """
    spark, columns = df.sparkSession, columns or {"fingerprint": "text"}
    if lexicon.size > MAX_BROADCAST_TERMS:
        for output_col, input_col in columns.items():
            df = _with_fingerprint_by_join(df, lexicon, output_col, input_col)
        return df
    settings = lexicon.settings
    lexicon_bc = spark.sparkContext.broadcast(
        pd.Index(lexicon.terms.toArrow()["term"].to_numpy())
    )

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        text_indices, terms = _distinct_terms(texts)
        return _compute_fingerprints(
            text_indices,
            terms,
            lexicon_bc.value.get_indexer(terms) >= 0,
            len(texts),
            settings,
        )

    fingerprint_udf = make_text_udf(spark, fingerprint_texts, "string")
    return df.withColumns(
        {
            output_col: fingerprint_udf(input_col)
            for output_col, input_col in columns.items()
        }
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching hashes, ignoring subsets empty in both texts. Equal fingerprints score 1."""
    hashes = (
        F.regexp_extract_all(fingerprint, F.lit(f".{{{HASH_DIGITS}}}"), 0)
        for fingerprint in (left, right)
    )
    matches = F.array_compact(
        F.zip_with(
            *hashes, lambda a, b: F.when((a != b) | (a != EMPTY_TERMS_HASH), a == b)
        )
    )
    return F.when(left == right, 1.0).otherwise(
        F.size(F.array_remove(matches, False)) / F.size(matches)
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.terms(texts)
    return words.distinct(words.hashes())


def _compute_fingerprints(
    text_indices: np.ndarray,
    terms: np.ndarray,
    in_lexicon: np.ndarray,
    n_texts: int,
    settings: IMatchSettings,
) -> pa.Array:
    """Compute each text's fingerprint from its distinct terms, which must be sorted in ascending order."""
    keep_mask = (
        in_lexicon
        | (
            np.bincount(text_indices[in_lexicon], minlength=n_texts)
            < settings.min_terms
        )[text_indices]
    )
    text_indices, terms = text_indices[keep_mask], terms[keep_mask].view(np.uint64)

    def hash_subset(subset: np.ndarray) -> np.ndarray:
        subset_text_indices, ranks = expand_lengths(
            np.bincount(text_indices[subset], minlength=n_texts)
        )
        hashes = np.zeros(n_texts, np.uint64)
        np.add.at(
            hashes,
            subset_text_indices,
            mix64(terms[subset] + ranks.view(np.uint64) * GOLDEN_RATIO),
        )
        return hashes

    hashes = [hash_subset(np.arange(len(terms)))]
    for seed in mix64(np.arange(1, settings.series + 1, dtype=np.uint64)):
        sampling_hashes, subset = mix64(terms ^ seed), np.arange(len(terms))
        for level in range(1, settings.depth + 1):
            subset = subset[
                sampling_hashes[subset] < np.uint64(settings.thinning**level * 2**64)
            ]
            hashes.append(hash_subset(subset))
    return pa.array(
        [row.tobytes().hex() for row in np.column_stack(hashes).astype(">u8")],
        pa.string(),
    )


def _with_fingerprint_by_join(
    df: DataFrame, lexicon: Lexicon, output_col: str, input_col: str
) -> DataFrame:
    settings = lexicon.settings

    def extract_terms(texts: pa.Array) -> pa.Array:
        text_indices, terms = _distinct_terms(texts)
        return to_list_array(
            terms, lengths_to_bounds(np.bincount(text_indices, minlength=len(texts)))
        )

    def fingerprint_flagged_terms(term_lists: pa.Array) -> pa.Array:
        flagged_terms = term_lists.flatten().to_numpy()
        return _compute_fingerprints(
            expand_lengths(np.diff(list_bounds(term_lists)))[0],
            flagged_terms // 2,
            flagged_terms % 2 == 1,
            len(term_lists),
            settings,
        )

    terms = make_text_udf(df.sparkSession, extract_terms, "array<bigint>")(input_col)
    exploded_df = df.select(
        F.md5(text_or_empty(input_col)).alias("digest"),
        F.explode_outer(terms).alias("term"),
    )
    flagged_df = exploded_df.join(
        lexicon.terms.withColumn("in_band", F.lit(1)), "term", "left"
    )
    flagged_terms = F.sort_array(
        F.collect_set(2 * F.col("term") + F.coalesce("in_band", F.lit(0)))
    ).alias("marked")
    terms_by_text_df = flagged_df.groupBy("digest").agg(flagged_terms)
    fingerprints_df = materialize(
        terms_by_text_df.withColumn(
            "marked", F.arrow_udf(fingerprint_flagged_terms, "string")("marked")
        )
    ).alias("found")
    joined_df = df.alias("row").join(
        fingerprints_df,
        F.md5(text_or_empty(f"row.{input_col}")) == F.col("found.digest"),
    )
    columns = {name: F.col(f"row.{quoted(name)}") for name in df.columns} | {
        output_col: F.col("found.marked")
    }
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))
