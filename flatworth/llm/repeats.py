"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. Each task sorts the sampled suffixes of its documents (`suffix_sampling`). Duplicates of an earlier document's suffix
   in the same sort batch are resolved locally, so a very common passage is not shuffled once per occurrence.
2. The remaining suffixes are bucketed by prefix and shuffled as front-coded runs (`suffix_runs`).
3. Each bucket's runs are merged with loser trees that skip known common prefixes (`loser_tree`). This yields its part
   of the sparse suffix array and the longest common prefix (LCP) array, which identify the repeated windows.

The result is exact because bytes are compared rather than hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flatworth.llm.loser_tree import as_byte_strings, merge_runs, build_lcp_array
from flatworth.llm.scratch import releasing_shuffles, materialize
from flatworth.llm.suffix_runs import RUNS_SCHEMA, decode_runs, encode_runs
from flatworth.llm.suffix_sampling import (
    MAX_PENALTY,
    SLOT_BITS,
    Suffixes,
    WindowSettings,
    sample_suffixes,
    seed_hashes,
)
from flatworth.llm.tasks import (
    Batches,
    to_list_array,
    lengths_to_bounds,
    list_bounds,
    map_batches,
    run_bounds,
    expand_lengths,
    text_or_empty,
)
from flatworth.llm.words import sliding_uint64_view, concat_texts, mix64

SUFFIXES_PER_SORT = 300_000
# Document fraction and minimum text size sampled to find frequent seeds. These seeds only affect load balancing.
SEED_SAMPLE_FRACTION = 2**-12
SEED_SAMPLE_BYTES = 2**20
MIN_SEED_COUNT = 8
FREQUENT_SEEDS = 2**16

# A shuffled row holds either a run or one document's locally resolved duplicate byte ranges, as start << 32 | end.
EXCHANGE_SCHEMA = RUNS_SCHEMA.append(pa.field("doc_id", pa.int64())).append(
    pa.field("ranges", pa.list_(pa.int64()))
)
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    settings: WindowSettings = WindowSettings(),
    batch_size: int = SUFFIXES_PER_SORT,
) -> DataFrame:
    """Remove every byte window that also occurs in the original text of a document with a smaller `doc_id`.

    Each output row has `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes. Span boundaries may split
    a UTF-8 character. Null text is treated as empty. Rows with a null id pass through and do not affect other rows.
    Rows that share an id count as one document: they are not deduplicated against each other, and ranges found in any
    are removed from all. A task sorts or merges about `batch_size` suffixes at a time, regardless of text length.
    """
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = math.ceil(n_bytes * 2 / (settings.slack + 2) / batch_size)
    n_buckets = max(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    penalties = spark.sparkContext.broadcast(
        compute_seed_penalties(texts_df, n_bytes, settings)
    )

    def sort_partition(batches: Batches) -> Batches:
        for suffixes in _batch_suffixes(batches, settings, penalties.value, batch_size):
            runs, local_ranges = _sort_into_runs(suffixes, n_buckets, settings)
            yield from pa.concat_tables(
                map(pa.table, (runs, local_ranges)), promote_options="default"
            ).to_batches()

    def merge_partition(batches: Batches) -> Batches:
        runs = []
        for batch in batches:
            yield batch.select(["doc_id", "ranges"]).drop_null()
            runs += batch.select(RUNS_SCHEMA.names).drop_null().to_pylist()
        if runs:
            yield _find_repeated_ranges(runs, settings)

    # Sort for determinism, so that a retried task resolves the same suffixes locally as the failed attempt.
    runs_df = map_batches(
        texts_df.dropna().sortWithinPartitions("doc_id", "text"),
        sort_partition,
        from_arrow_schema(EXCHANGE_SCHEMA),
    )
    runs_df = runs_df.withColumn(
        "bucket", F.coalesce("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)))
    )
    shuffled_df = runs_df.repartitionById(n_buckets, F.col("bucket").cast("int"))
    repeats_df = map_batches(
        shuffled_df, merge_partition, "doc_id bigint, ranges array<bigint>"
    )
    with releasing_shuffles(spark):
        ranges_df = materialize(
            repeats_df.groupBy("doc_id").agg(
                F.flatten(F.collect_list("ranges")).alias("ranges")
            )
        )
    return map_batches(
        texts_df.join(ranges_df, "doc_id", "left"),
        lambda batches: map(_remove_ranges, batches),
        RESULT_SCHEMA,
    )


def compute_seed_penalties(
    texts_df: DataFrame, n_bytes: int, settings: WindowSettings
) -> np.ndarray:
    """Compute penalties for `sample_suffixes` that grow with a seed's frequency in a sample of the `n_bytes` of text."""

    def count_seeds(batches: Batches) -> Batches:
        for batch in batches:
            view = sliding_uint64_view(concat_texts(batch["text"])[0])
            last_eight = view[settings.seed_length - 8 :]
            seeds, counts = np.unique(
                seed_hashes(view[: len(last_eight)], last_eight), return_counts=True
            )
            yield pa.record_batch({"seed": seeds.view(np.int64), "n": counts})

    sample_df = texts_df.sample(
        min(max(SEED_SAMPLE_FRACTION, SEED_SAMPLE_BYTES / n_bytes), 1.0), seed=0
    )
    counts_df = (
        map_batches(sample_df, count_seeds, "seed bigint, n bigint")
        .groupBy("seed")
        .agg(F.sum("n").alias("n"))
    )
    top_seeds = (
        counts_df.where(F.col("n") >= MIN_SEED_COUNT)
        .orderBy(F.desc("n"))
        .limit(FREQUENT_SEEDS)
        .toArrow()
    )
    slots = top_seeds["seed"].to_numpy().view(np.uint64) >> np.uint64(64 - SLOT_BITS)
    levels = np.minimum(
        1 + np.log2(top_seeds["n"].to_numpy() / MIN_SEED_COUNT) // 2, MAX_PENALTY
    )
    penalties = np.zeros(2**SLOT_BITS, np.uint8)
    np.maximum.at(penalties, slots, levels.astype(np.uint8))
    return penalties


def _batch_suffixes(
    batches: Batches, settings: WindowSettings, penalties: np.ndarray, batch_size: int
) -> Iterator[Suffixes]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for suffixes in sample_suffixes(
            batch["doc_id"].to_numpy(), batch["text"], settings, penalties
        ):
            buffer.append(suffixes)
            n_buffered += len(suffixes.offsets)
            if n_buffered >= batch_size:
                combined = Suffixes.concatenate(buffer)
                buffer = []
                n_buffered = 0
                yield combined
    if buffer:
        yield Suffixes.concatenate(buffer)


def _sort_into_runs(
    suffixes: Suffixes, n_buckets: int, settings: WindowSettings
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return one sorted run per bucket and the byte ranges of the duplicates resolved locally."""
    after = suffixes.after[:, : settings.length]
    before = suffixes.before[:, : settings.slack]
    fields = after, before, suffixes.n_after, suffixes.n_before
    keys = as_byte_strings(np.column_stack(fields))
    order = np.argsort(keys)
    group_bounds = run_bounds(keys[order])
    doc_ids = suffixes.doc_ids[order]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )
    duplicates, order = order[is_duplicate], order[~is_duplicate]

    ends = (
        suffixes.after[:, start : start + 8].view(np.uint64)[order, 0]
        for start in (0, settings.seed_length - 8)
    )
    buckets = (mix64(seed_hashes(*ends)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    bucket_order = np.argsort(buckets, kind="stable")
    runs = encode_runs(
        suffixes.take(order[bucket_order]), buckets[bucket_order], settings
    )
    offsets = suffixes.offsets[duplicates]
    starts = offsets - suffixes.n_before[duplicates]
    ends = offsets + suffixes.n_after[duplicates]
    return runs, _group_ranges_by_document(suffixes.doc_ids[duplicates], starts, ends)


def _find_repeated_ranges(runs: list[dict], settings: WindowSettings) -> pa.RecordBatch:
    """Merge a bucket's runs and return the byte ranges of windows that also occur in an earlier document.

    Two windows that start `shift` bytes before their anchors are equal if those `shift` bytes match and the suffixes
    match on the remaining bytes. Each condition holds within contiguous groups of the corresponding sort order.
    """
    length = settings.length
    suffixes, lcp, bounds = decode_runs(runs, settings)
    order, lcp = merge_runs(suffixes.after, lcp, bounds, length)
    max_lcp = _max_neighbour_lcp(lcp)
    candidates = np.flatnonzero(max_lcp + suffixes.n_before[order] >= length)
    if not len(candidates):
        return _group_ranges_by_document(candidates, candidates, candidates)
    lcp = np.minimum.reduceat(
        lcp[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
    )
    suffixes = suffixes.take(order[candidates])
    max_lcp = max_lcp[candidates]

    seed_ids = np.cumsum(lcp < settings.seed_length)
    backward_order = np.argsort(
        as_byte_strings(
            np.column_stack(
                [seed_ids.astype(">u4")[:, None].view(np.uint8), suffixes.before]
            )
        )
    )
    backward_lcp = build_lcp_array(suffixes.before, backward_order, settings.slack) * (
        lcp >= settings.seed_length
    )
    ranks = np.argsort(backward_order)
    min_shifts = length - np.minimum(max_lcp, suffixes.n_after)
    max_shifts = np.minimum(_max_neighbour_lcp(backward_lcp)[ranks], suffixes.n_before)

    max_matched = np.full(len(candidates), -1)
    min_matched = np.full(len(candidates), length)
    for shift in range(settings.slack + 1):
        rows = np.flatnonzero((min_shifts <= shift) & (shift <= max_shifts))
        group_keys = (
            np.cumsum(lcp < length - shift)[rows] << 32
            | np.cumsum(backward_lcp < shift)[ranks[rows]]
        )
        window_ids = pd.factorize(group_keys)[0]
        doc_ids = suffixes.doc_ids[rows]
        min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        duplicates = rows[doc_ids > min_doc_ids[window_ids]]
        max_matched[duplicates], min_matched[duplicates] = shift, np.minimum(
            min_matched[duplicates], shift
        )
    # All windows of a suffix contain its seed, so their union is one contiguous range.
    has_match = max_matched >= 0
    starts = suffixes.offsets - max_matched
    ends = suffixes.offsets - min_matched + length
    return _group_ranges_by_document(
        suffixes.doc_ids[has_match], starts[has_match], ends[has_match]
    )


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], 0))


def _merge_ranges(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each document, and return them sorted by document and start."""
    starts = np.sort(doc_indices << 32 | starts)
    ends = np.sort(doc_indices << 32 | ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts % 2**32, ends % 2**32


def _group_ranges_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    doc_indices, starts, ends = _merge_ranges(doc_indices, starts, ends)
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "ranges": to_list_array(starts << 32 | ends, run_bounds(doc_indices)),
        }
    )


def _remove_ranges(rows: pa.RecordBatch) -> pa.RecordBatch:
    texts = rows["text"].cast(pa.binary()).to_pylist()
    ranges = rows["ranges"].flatten().to_numpy()
    sizes, doc_indices = (
        np.array([len(text) for text in texts], np.int64),
        expand_lengths(np.diff(list_bounds(rows["ranges"])))[0],
    )
    starts, ends = ranges >> 32, np.minimum(ranges % 2**32, sizes[doc_indices])
    doc_indices, starts, ends = _merge_ranges(
        *(values[starts < ends] for values in (doc_indices, starts, ends))
    )
    bounds = lengths_to_bounds(np.bincount(doc_indices, minlength=len(texts)))
    deduplicated = [
        b"".join(
            text[a:b]
            for a, b in zip(
                [0, *ends[first:last].tolist()], [*starts[first:last].tolist(), None]
            )
        )
        for text, (first, last) in zip(texts, pairwise(bounds.tolist()))
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
    )
    columns = {
        "doc_id": rows["doc_id"],
        "n_bytes": sizes,
        "spans": spans,
        "kept": pa.array(deduplicated, pa.binary()),
    }
    return pa.record_batch(columns)
