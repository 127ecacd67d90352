"""Near-duplicate detection using an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Index the remaining documents by each (position, value) of their signature and compute posting list lengths.
3. Apply prefix filtering: two signatures that match in T of K positions share one of their K - T + 1 shortest posting
   lists, so only those are merged. Collisions in the longer lists are counted from a sketch of one byte per position.
4. Verify candidate pairs with at least T collisions against their full shingle sets. Candidates are first grouped
   into clusters so that each text is sent only once.
5. Compute connected components over the verified edges and exact duplicates.

Posting lists and clusters of any size are processed in `tiles`, without dropping pairs or materializing them as rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.functions.missing import quoted
from flatworth.llm.components import connected_components
from flatworth.llm.minhash import (
    match_threshold,
    build_shingle_sets,
    compute_signatures,
)
from flatworth.llm.scratch import releasing_shuffles, materialize, materialize_for_join
from flatworth.llm.tasks import to_list_array, make_text_udf, text_or_empty
from flatworth.llm.tiles import connect_pairs, find_spanning_edges
from flatworth.llm.words import mix64

SUMMARY_TYPE = "struct<n_shingles: bigint, digest: binary, postings: array<bigint>, sketch: binary>"
LINKABLE_PREDICATE = "id IS NOT NULL AND n_shingles > 0"


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent` %.
    `miss_chance` is the false negative rate at that threshold; it is far lower for more similar pairs. Large groups
    are split into blocks of about `block_rows` documents or `block_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 64
    miss_chance: float = 1e-6
    block_rows: int = 512
    block_shingles: int = 500_000

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature positions for a candidate pair."""
        return match_threshold(self.n_hashes, self.percent / 100, self.miss_chance)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` (whether the row has that id).

    Null texts and texts without words never match. Rows with a null id never match either, and are kept. Rows that
    share an id are treated as one document with all of their edges. Shingles are compared by 64-bit hash.
    """
    with releasing_shuffles(docs.sparkSession):
        summaries, components = _compute_summaries_and_components(docs, similarity)
    return summaries.join(components, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all input columns.

    Rows are also deduplicated on id and text, unless the text has no words. That step shuffles only rows with
    duplicate ids.
    """
    with releasing_shuffles(docs.sparkSession):
        summaries, components = _compute_summaries_and_components(docs, similarity)
        id_counts = (
            summaries.where(LINKABLE_PREDICATE)
            .groupBy(F.col("id").alias("doc_id"))
            .count()
        )
        duplicate_ids = materialize_for_join(
            id_counts.where("count > 1").select("doc_id")
        )
    result = docs.join(components.select(F.col("id").alias("doc_id")), "doc_id", "anti")
    if not duplicate_ids.isEmpty():
        has_words = text_or_empty().rlike(r"\S")
        duplicates = result.join(duplicate_ids, "doc_id", "semi")
        deduped = (
            duplicates.where(has_words)
            .dropDuplicates(["doc_id", "text"])
            .union(duplicates.where(~has_words))
        )
        result = result.join(duplicate_ids, "doc_id", "anti").union(deduped)
    return result.select(*map(quoted, docs.columns))


def _compute_summaries_and_components(
    docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), text_or_empty().alias("text")
    )
    summary_udf = make_text_udf(
        docs.sparkSession, partial(_summarize, similarity), SUMMARY_TYPE
    )
    summaries = materialize(
        texts.select("id", summary_udf("text").alias("summary")).select(
            "id", "summary.*"
        )
    )

    linkable = summaries.where(LINKABLE_PREDICATE)
    canonical = (
        linkable.groupBy("digest")
        .agg(F.min("id").alias("root"), F.max("id").alias("last"))
        .where("root < last")
    )
    duplicates = (
        linkable.join(materialize_for_join(canonical), "digest")
        .where("id != root")
        .select("id", "digest", "root")
    )
    prefixes = materialize(
        _select_posting_prefixes(
            linkable.join(materialize_for_join(duplicates), ["id", "digest"], "anti"),
            similarity,
        )
    )

    weight = F.lit(1 / similarity.block_rows)
    postings = prefixes.select(
        F.explode("prefix").alias("group"),
        "id",
        "typicality",
        "sketch",
        weight.alias("weight"),
    )
    candidates = connected_components(
        find_spanning_edges(postings, partial(_connect_signatures, similarity))
    )

    roots = candidates.select(F.col("root").alias("id"), "root").distinct()
    candidate_clusters = materialize_for_join(
        candidates.union(roots).withColumnRenamed("root", "group")
    )
    members = texts.join(candidate_clusters, "id").withColumn(
        "summary", summary_udf("text")
    )
    weight = F.greatest(weight, F.col("summary.n_shingles") / similarity.block_shingles)
    typicality = materialize_for_join(
        prefixes.groupBy("id").agg(F.max("typicality").alias("typicality"))
    )
    members = members.select(
        "group", "id", "text", "summary.sketch", weight.alias("weight")
    ).join(typicality, "id")
    verified_edges = find_spanning_edges(
        materialize(members), partial(_connect_sets, similarity)
    )
    return summaries, connected_components(
        verified_edges.union(duplicates.select("id", "root"))
    )


def _summarize(similarity: SimilaritySettings, texts: pa.Array) -> pa.Array:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    postings = mix64(
        compute_signatures(sets, similarity.n_hashes)
        + np.arange(similarity.n_hashes, dtype=np.uint64)
    )
    digests = [
        xxhash.xxh3_128_digest(sets.hashes[start:end])
        for start, end in pairwise(sets.bounds.tolist())
    ]
    fields = {
        "n_shingles": np.diff(sets.bounds),
        "digest": pa.array(digests, pa.binary()),
        "postings": to_list_array(
            postings.view(np.int64).ravel(),
            np.arange(len(texts) + 1) * similarity.n_hashes,
        ),
        "sketch": pa.array(
            [row.tobytes() for row in postings.astype(np.uint8)], pa.binary()
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _select_posting_prefixes(
    summaries: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the `prefix` of shared posting lists to merge for each document that shares enough lists to match."""
    postings = summaries.select("id", F.explode("postings").alias("list"))
    # Shared posting lists outnumber the documents, so use a shuffle join regardless of input size.
    lengths = materialize(
        postings.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    )
    sorted_lists = F.sort_array(F.collect_set(F.struct("length", "list")))[
        "list"
    ].alias("lists")
    doc_lists = (
        postings.join(lengths, "list")
        .groupBy("id")
        .agg(sorted_lists, F.sum("length").alias("typicality"))
    )
    prefix_len = F.size("lists") - similarity.min_collisions + 1
    prefixes = doc_lists.where(prefix_len > 0).select(
        "id", "typicality", F.slice("lists", 1, prefix_len).alias("prefix")
    )
    return prefixes.join(summaries.select("id", "sketch"), "id")


def _build_collision_filter(
    sketches: pa.Array, min_collisions: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate that selects pairs with at least `min_collisions` matching sketch bytes.

    Equal signature values have equal sketch bytes, so collisions are never undercounted.
    """
    matrix = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(sketches), -1
    )
    return (
        lambda a, b: (matrix.take(a, axis=0) == matrix.take(b, axis=0)).sum(
            axis=1, dtype=np.int16
        )
        >= min_collisions
    )


def _connect_signatures(
    similarity: SimilaritySettings, rows: pa.RecordBatch, bounds: np.ndarray
) -> np.ndarray:
    return connect_pairs(
        rows["root"].to_numpy(),
        bounds,
        _build_collision_filter(rows["sketch"], similarity.min_collisions),
    )


def _connect_sets(
    similarity: SimilaritySettings, rows: pa.RecordBatch, bounds: np.ndarray
) -> np.ndarray:
    sets = build_shingle_sets(rows["text"], similarity.shingle_words)
    labels = rows["root"].to_numpy()
    is_candidate = _build_collision_filter(rows["sketch"], similarity.min_collisions)

    def connect_tile(start: int, end: int) -> np.ndarray:
        sizes = np.diff(sets.bounds[start : end + 1])
        bitmaps = _build_bitmaps(
            sets.hashes[sets.bounds[start] : sets.bounds[end]], sizes
        )

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_candidate(start + left, start + right)
            a, b = left[mask], right[mask]
            overlap = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(
                axis=1, dtype=np.int64
            )
            mask[mask] = (overlap > 0) & (
                100 * overlap >= similarity.percent * (sizes[a] + sizes[b] - overlap)
            )
            return mask

        return connect_pairs(
            labels[start:end], np.array([0, end - start]), is_near_duplicate
        )

    return np.concatenate(
        [connect_tile(start, end) for start, end in pairwise(bounds.tolist())]
    )


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitmap with one bit per shingle that occurs in at least two sets."""
    shingle_ids = pd.factorize(hashes)[0]
    is_shared = np.bincount(shingle_ids) > 1
    mask = is_shared[shingle_ids]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[mask]
    bits = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_ids * bitmaps.shape[1] + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps
