"""Benchmark decontamination: detect exact and approximate copies of benchmark items in documents.

Texts are lowercased, whitespace-normalized and compared as UTF-8 bytes. An item-length window of a document is a
candidate match if it shares a `cgk` key with the item in any segment. Documents are split into non-overlapping segments
and items into sliding segments, which covers windows at every offset. Walks are added until synthetic copies of the
items, with the maximum allowed edits, reach the target recall in every length class. Each candidate is then verified
by its exact edit distance.
"""

from __future__ import annotations

import logging
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.llm.cgk import RandomWalk, iter_key_chunks
from flatworth.llm.scratch import materialize, materialize_for_join
from flatworth.llm.tasks import (
    Batches,
    lengths_to_bounds,
    map_batches,
    releases_memory,
    run_bounds,
    expand_lengths,
    text_chunks,
    text_or_empty,
)
from flatworth.runtime import create_local_table

log = logging.getLogger(__name__)

LEAKS_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, distance bigint"
# Each item is indexed with the longest segment length that fits in it at least three times.
SEGMENT_LENGTHS = (24, 16, 10, 6, 3)
# Boundaries between item length classes, in segments. Recall is measured separately for each class.
LENGTH_CLASSES = (3.5, 4, 5, 6, 8, 12)
NUM_TEST_COPIES = 1000
FILTER_BITS = 24
HITS_PER_STEP = 2**18
# Matches a word or any other single character. Scripts without spaces (e.g. Thai, kana, Han) are split per character.
TOKEN_PATTERN = re.compile(
    r"[^\W_\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff\U00020000-\U0003ffff]+|."
)


@dataclass(frozen=True)
class LeakPolicy:
    """Leak detection settings. An item has leaked if a passage is within `max_edit_share * len(item)` edits of it.

    Exact copies are always found; recall for copies with the maximum allowed edits is about `target_recall`. Items
    shorter than `min_item_bytes` must match exactly and on word boundaries, to avoid false positives.
    The benchmark is processed in blocks of `block_bytes`, with one scan of the documents per block. A block's index
    uses about 300 times the block size in memory per task.
    """

    max_edit_share: float = 0.1
    target_recall: float = 0.95
    max_walks: int = 32
    min_item_bytes: int = 20
    block_bytes: int = 2**19
    seed: int = 42

    def max_edits(self, item: bytes) -> int:
        """Return the maximum edit distance that still counts as a match for the item."""
        return math.floor(self.max_edit_share * len(item))


@dataclass(frozen=True)
class ItemIndex:
    """LSH index of items that share a segment length and walks. The key table is built lazily on first use."""

    item_ids: Sequence[int | None]
    items: Sequence[bytes]
    segment_length: int
    walks: list[RandomWalk]

    @cached_property
    def _table(self) -> tuple[np.ndarray, ...]:
        bounds = lengths_to_bounds([len(item) for item in self.items])
        item_indices, offsets = expand_lengths(
            np.diff(bounds) - self.segment_length + 1
        )
        data = np.frombuffer(b"".join(self.items), np.uint8)
        segments = sliding_window_view(data, self.segment_length)[
            bounds[item_indices] + offsets
        ]
        keys, segment_indices = map(
            np.concatenate, zip(*iter_key_chunks(self.walks, segments))
        )
        order = np.argsort(keys)
        key_filter = np.zeros(2**FILTER_BITS, bool)
        key_filter[keys & (2**FILTER_BITS - 1)] = True
        return (
            key_filter,
            keys[order],
            segment_indices[order].astype(np.int32),
            item_indices,
            offsets,
        )

    def candidates(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield arrays of (text index, item index, first window start, last window start) per segment-item key match.

        Rows are in segment order, and are built from about `HITS_PER_STEP` hits at a time regardless of key skew.
        """
        key_filter, sorted_keys, segment_indices, item_indices, offsets = self._table
        length = self.segment_length
        text_indices, positions = expand_lengths(
            np.array([len(text) // length for text in texts])
        )
        segments = np.frombuffer(
            b"".join(text[: len(text) // length * length] for text in texts), np.uint8
        )
        for keys, probes in iter_key_chunks(self.walks, segments.reshape(-1, length)):
            filter_hits = np.flatnonzero(key_filter.take(keys & (2**FILTER_BITS - 1)))
            filter_hits = filter_hits[np.argsort(keys[filter_hits])]
            probes = probes[filter_hits]
            bucket_starts = sorted_keys.searchsorted(keys[filter_hits])
            counts = (
                sorted_keys.searchsorted(keys[filter_hits], "right") - bucket_starts
            )
            ranks = np.unique_inverse(probes)[1]
            steps = (np.cumsum(np.bincount(ranks, counts)) // HITS_PER_STEP)[ranks]
            for step in np.unique(steps):
                hits, bucket_offsets = expand_lengths(counts * (steps == step))
                probe = probes[hits]
                entry = segment_indices[bucket_starts[hits] + bucket_offsets]
                pair_keys = probe * len(self.items) + item_indices[entry]
                window_starts = positions[probe] * length - offsets[entry]
                order = np.lexsort((window_starts, pair_keys))
                bounds = run_bounds(pair_keys[order])
                first = order[bounds[:-1]]
                last = order[bounds[1:] - 1]
                yield np.column_stack(
                    [
                        text_indices[probe[first]],
                        item_indices[entry[first]],
                        window_starts[first],
                        window_starts[last],
                    ]
                )


@dataclass(frozen=True)
class PhraseIndex:
    """Inverted index of items too short for CGK hashing, keyed by each item's rarest token."""

    item_ids: Sequence[int | None]
    items: Sequence[bytes]

    @cached_property
    def _table(self) -> dict[str, list[tuple[int, set[str], str]]]:
        phrases = [TOKEN_PATTERN.findall(item.decode()) for item in self.items]
        table = {}
        counts = Counter(token for tokens in phrases for token in tokens)
        for item_idx, tokens in enumerate(phrases):
            rarest_token = min(tokens, key=lambda token: (counts[token], -len(token)))
            table.setdefault(rarest_token, []).append(
                (item_idx, set(tokens), _join_tokens(tokens))
            )
        return table

    def matches(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) for each text that contains an item's tokens consecutively."""
        for text_idx, text in enumerate(texts):
            tokens = TOKEN_PATTERN.findall(text.decode())
            text_tokens = set(tokens)
            joined_text = _join_tokens(tokens)
            for token in self._table.keys() & text_tokens:
                for item_idx, item_tokens, phrase in self._table[token]:
                    if item_tokens <= text_tokens and phrase in joined_text:
                        yield text_idx, item_idx


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return `doc_id`, `item_id` and the minimum edit `distance` for each item found in each row of `docs`.

    `benchmark` must have `item_id` and `text` columns. Null texts never match, and null ids are passed through.
    Duplicate documents produce duplicate leaks, while duplicate items count once. The documents are not shuffled.
    """
    return _find_leaks_by_text(docs, benchmark, policy).drop("text_hash")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, number of leaked items (`n_items`) and their `least_distance`.

    Each row is evaluated on its own text, even if its id is duplicated or null.
    """
    aggregations = F.count_distinct(F.struct("item_id")).alias("n_items"), F.min(
        "distance"
    ).alias("least_distance")
    leaks_df = (
        _find_leaks_by_text(docs, benchmark, policy)
        .groupBy("doc_id", "text_hash")
        .agg(*aggregations)
    )
    n_items = F.coalesce("leaked.n_items", F.lit(0))
    joined_df = _join_leaks(
        docs.select("doc_id", _text_hash().alias("hash")),
        F.col("doc.hash"),
        leaks_df,
        "left",
    )
    return joined_df.select(
        "doc.doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "least_distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy = LeakPolicy()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, keeping all columns and any clean rows with the same id."""
    leaks_df = (
        _find_leaks_by_text(docs, benchmark, policy)
        .select("doc_id", "text_hash")
        .distinct()
    )
    return _join_leaks(docs, _text_hash("doc.text"), leaks_df, "anti")


def infix_distance(item: bytes, passage: bytes) -> int:
    """Return the minimum edit distance from `item` to any substring of `passage` (Myers' 1999 bit-vector algorithm)."""
    if item in passage:
        return 0
    match_masks = dict.fromkeys(passage, 0)
    for pos, byte in enumerate(item):
        match_masks[byte] = match_masks.get(byte, 0) | 1 << pos
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)
    vert_plus = full_mask
    vert_minus = 0
    distance = len(item)
    min_distance = len(item)
    for match_mask in map(match_masks.get, passage):
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        if horiz_plus & high_bit:
            distance += 1
        elif horiz_minus & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_plus <<= 1
        vert_plus = (horiz_minus << 1 | ~(diag_zero | horiz_plus)) & full_mask
        vert_minus = horiz_plus & diag_zero & full_mask
    return min_distance


@releases_memory
def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, policy: LeakPolicy
) -> DataFrame:
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        _text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
    )
    leaks_df = create_local_table(spark, [], LEAKS_SCHEMA)
    for block in _iter_benchmark_blocks(benchmark, policy):
        indexes_bc = spark.sparkContext.broadcast(list(_build_indexes(block, policy)))
        block_leaks_df = map_batches(
            texts_df,
            lambda batches: _search_batches(batches, indexes_bc.value, policy),
            LEAKS_SCHEMA,
        )
        leaks_df = leaks_df.union(materialize(block_leaks_df))
        indexes_bc.unpersist()
    return leaks_df


def _text_hash(column: str = "text") -> Column:
    return F.xxhash64(text_or_empty(column))


def _join_leaks(
    docs: DataFrame, text_hash: Column, leaks_df: DataFrame, how: str
) -> DataFrame:
    join_conditions = [
        F.expr("doc.doc_id <=> leaked.doc_id"),
        text_hash == F.col("leaked.text_hash"),
    ]
    return docs.alias("doc").join(
        materialize_for_join(leaks_df).alias("leaked"), join_conditions, how
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return [
        b" ".join(text.split())
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


def _join_tokens(tokens: Sequence[str]) -> str:
    """Join and surround tokens with newlines, a safe delimiter because normalized text never contains one."""
    return "\n".join(["", *tokens, ""])


def _iter_benchmark_blocks(
    benchmark: DataFrame, policy: LeakPolicy
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Yield blocks of (item id, normalized text), collecting about `block_bytes` to the driver at a time."""
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        / policy.block_bytes
    )
    for block_idx in range(n_blocks):
        table = (
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
            )
            .toArrow()
            .sort_by("text")
        )
        pairs = zip(table["item_id"].to_pylist(), _normalize_texts(table["text"]))
        yield [(item_id, item) for item_id, item in pairs if item]


def _build_indexes(
    block: Sequence[tuple[int | None, bytes]], policy: LeakPolicy
) -> Iterator[ItemIndex | PhraseIndex]:
    min_bytes = max(policy.min_item_bytes, 3 * SEGMENT_LENGTHS[-1])
    if short_items := [
        (item_id, item) for item_id, item in block if len(item) < min_bytes
    ]:
        yield PhraseIndex(*zip(*short_items))
    by_segment_length: dict[int, list] = {}
    for item_id, item in block:
        if len(item) >= min_bytes:
            by_segment_length.setdefault(
                next(n for n in SEGMENT_LENGTHS if 3 * n <= len(item)), []
            ).append((item_id, item))
    for length, pairs in by_segment_length.items():
        item_ids, items = zip(*pairs)
        yield ItemIndex(
            item_ids, items, length, _sample_walks_for_recall(items, length, policy)
        )


def _sample_walks_for_recall(
    items: Sequence[bytes], segment_length: int, policy: LeakPolicy
) -> list[RandomWalk]:
    """Sample up to `max_walks` walks, until maximally edited test copies reach the target recall in every length class.

    Short items span fewer document segments and are missed more often, which averaging over all items would hide.
    """
    rng = np.random.default_rng(policy.seed)
    trials = []
    for _, (*class_items,) in groupby(
        sorted(items, key=len), lambda item: _length_class(item, segment_length)
    ):
        sampled_items = class_items[:: math.ceil(len(class_items) / NUM_TEST_COPIES)]
        source_indices = np.arange(NUM_TEST_COPIES) % len(sampled_items)
        copies = [
            _make_test_copy(sampled_items[i], segment_length, policy, rng)
            for i in source_indices
        ]
        trials.append(
            (sampled_items, source_indices, copies, np.zeros(NUM_TEST_COPIES, bool))
        )
    walks, recall = [], 0.0
    while not walks or (
        recall < policy.target_recall and len(walks) < policy.max_walks
    ):
        walks.append(RandomWalk.draw(segment_length, rng))
        for sampled_items, source_indices, copies, is_found in trials:
            for candidates in ItemIndex(
                (), sampled_items, segment_length, walks[-1:]
            ).candidates(copies):
                copy_indices, item_indices = candidates[:, :2].T
                is_found[copy_indices[source_indices[copy_indices] == item_indices]] = (
                    True
                )
        recall = min(is_found.mean() for *_, is_found in trials)
    level = logging.INFO if recall >= policy.target_recall else logging.WARNING
    log.log(
        level,
        "%d walks find %.1f %% of the most edited copies in the hardest class",
        len(walks),
        100 * recall,
    )
    return walks


def _length_class(item: bytes, segment_length: int) -> int:
    return sum(
        len(item) >= n_segments * segment_length for n_segments in LENGTH_CLASSES
    )


def _make_test_copy(
    item: bytes, padding: int, policy: LeakPolicy, rng: np.random.Generator
) -> bytes:
    """Return a copy of the item with random insertions, deletions and substitutions, padded to a random offset."""
    edited = bytearray(item)
    n_edits = policy.max_edits(item)
    positions = np.sort(rng.choice(len(item), n_edits, replace=False))[::-1].tolist()
    for pos, edit_type, byte in zip(
        positions, rng.integers(3, size=n_edits).tolist(), rng.bytes(n_edits)
    ):
        edited[pos : pos + (edit_type != 0)] = [byte] * (edit_type != 1)
    return rng.bytes(rng.integers(padding)) + edited + rng.bytes(padding)


def _search_batches(
    batches: Batches, indexes: Sequence[ItemIndex | PhraseIndex], policy: LeakPolicy
) -> Batches:
    for rows in (
        batch[chunk] for batch in batches for chunk in text_chunks(batch["text"])
    ):
        texts = _normalize_texts(rows["text"])
        for index in indexes:
            leaks = _verify_candidates(texts, index, policy)
            text_indices = pa.array([text_idx for text_idx, _ in leaks], pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(text_indices),
                    "text_hash": rows["text_hash"].take(text_indices),
                    "item_id": pa.array(
                        [index.item_ids[item_idx] for _, item_idx in leaks], pa.int64()
                    ),
                    "distance": pa.array(leaks.values(), pa.int64()),
                }
            )


def _verify_candidates(
    texts: Sequence[bytes], index: ItemIndex | PhraseIndex, policy: LeakPolicy
) -> dict[tuple[int, int], int]:
    """Return the edit distance for each (text index, item index) pair within the policy's threshold."""
    if isinstance(index, PhraseIndex):
        return dict.fromkeys(index.matches(texts), 0)
    distances = {}
    for text_idx, item_idx, passage in _iter_candidate_passages(texts, index, policy):
        item = index.items[item_idx]
        best = distances.get((text_idx, item_idx), policy.max_edits(item) + 1)
        if (
            best
            and _edit_distance_lower_bound(item, passage) < best
            and (distance := infix_distance(item, passage)) < best
        ):
            distances[text_idx, item_idx] = distance
    return distances


def _iter_candidate_passages(
    texts: Sequence[bytes], index: ItemIndex, policy: LeakPolicy
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (text index, item index, passage) candidates, merging overlapping windows into a single passage."""
    candidates = (row for batch in index.candidates(texts) for row in batch.tolist())
    for text_idx, windows in groupby(candidates, itemgetter(0)):
        open_spans: dict[int, slice] = {}
        for _, item_idx, first_start, last_start in windows:
            max_edits = policy.max_edits(index.items[item_idx])
            new_span = slice(
                max(first_start - max_edits, 0),
                last_start + len(index.items[item_idx]) + max_edits,
            )
            if new_span.start > open_spans.get(item_idx, new_span).stop:
                yield text_idx, item_idx, texts[text_idx][open_spans.pop(item_idx)]
            current_span = open_spans.get(item_idx, new_span)
            open_spans[item_idx] = slice(
                min(current_span.start, new_span.start),
                max(current_span.stop, new_span.stop),
            )
        yield from (
            (text_idx, item_idx, texts[text_idx][span])
            for item_idx, span in open_spans.items()
        )


def _edit_distance_lower_bound(item: bytes, passage: bytes, ngram_size: int = 5) -> int:
    """Return a cheap lower bound: each non-overlapping n-gram of the item missing from the passage needs an edit."""
    return sum(
        [
            item[start : start + ngram_size] not in passage
            for start in range(0, len(item), ngram_size)
        ]
    )
