"""Tests that repeated-passage removal matches a brute-force sliding-window search."""

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from flatworth.llm.loser_tree import merge_runs
from flatworth.llm.queries import remove_repeated_passages
from flatworth.llm.repeats import remove_repeats, compute_seed_penalties
from flatworth.llm.suffix_sampling import Suffixes, WindowSettings, sample_suffixes
from flatworth.llm.tasks import lengths_to_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import read_pandas


def reference_remove_repeats(rows, window_length=50):
    """Return the byte count, removed spans and retained bytes for each document id."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window_length]
            for start in range(len(data) - window_length + 1)
        ]
        removed_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removed_mask[start : start + window_length] = b"\1" * window_length
        seen.update(windows)
        retained = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
            retained,
        )
    return result


def run_repeat_removal(docs, *settings):
    rows_by_id = collect_by_id(remove_repeats(docs, *settings))
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for doc_id, row in rows_by_id.items()
    }


def prefix_lengths(strings):
    return [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(strings))]


@pytest.mark.parametrize("n_runs", [1, 2, 3, 8, 37])
def test_loser_tree_merge_returns_sorted_order_and_lcp_lengths(n_runs):
    rng = random.Random(n_runs)
    sizes = [rng.randint(1, 80) for _ in range(n_runs)]
    runs = [
        sorted(bytes(rng.choices(b"\0a\xff", [1, 30, 1], k=30)) for _ in range(size))
        for size in sizes
    ]
    strings = sum(runs, [])
    matrix = np.frombuffer(
        b"".join(string + bytes(8) for string in strings), np.uint8
    ).reshape(-1, 38)
    run_lcps = np.concatenate(list(map(prefix_lengths, runs)))
    order, merged_lcps = merge_runs(
        matrix, run_lcps, lengths_to_bounds(list(map(len, runs))), 30
    )
    assert sorted(order) == list(range(len(strings)))
    assert ([strings[row] for row in order], merged_lcps.tolist()) == (
        sorted(strings),
        prefix_lengths(sorted(strings)),
    )


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    text_gen = TextGenerator(5)
    passage = text_gen.text(60)
    long_text = text_gen.text(30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        text_gen.edited(long_text, 900),
        "ab" * 4000,
        "ba" * 30,
        "\0" * 60,
        "\0" * 50 + "a",
    ]
    excerpts = [
        passage[text_gen.randrange(200) :][: text_gen.randrange(40, 200)]
        for _ in range(150)
    ]
    texts += [
        f"{text_gen.text(20)} {excerpt}{text_gen.text(9)}" for excerpt in excerpts
    ]
    texts += ["q" * 49, "q" * 49, "q" * 25, "z" * 50, "z" * 50]
    ids = text_gen.sample(range(-(2**61), 2**61), len(texts))
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "ranges", "bucket", "spans", "kept"
    )
    assert run_repeat_removal(docs, WindowSettings(), 2000) == reference_remove_repeats(
        zip(ids, texts)
    )


@pytest.mark.parametrize("windowing", [WindowSettings(16, 8), WindowSettings(12, 12)])
def test_matches_reference_on_repetitive_binary_alphabet_texts(spark, windowing):
    rng = random.Random(2)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(400))) for _ in range(80)]
    assert run_repeat_removal(
        documents(spark, texts), windowing
    ) == reference_remove_repeats(enumerate(texts), windowing.length)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    text = TextGenerator().text(30)
    rows = remove_repeats(
        documents(spark, [text] * 5 + ["short"], [None, 1, 1, 2, 2, 2])
    ).collect()
    actual = sorted((row.doc_id or 0, row.kept.decode()) for row in rows)
    assert actual == [(0, text), (1, text), (1, text), *[(2, "")] * 3]
    assert remove_repeats(documents(spark, [])).collect() == []


def test_seed_penalties_reduce_skew_from_frequent_passage(spark):
    text_gen = TextGenerator(1)
    windowing = WindowSettings()
    passage = text_gen.text(30)
    texts = [f"{text_gen.text(20)} {passage} {text_gen.text(20)}" for _ in range(900)]
    penalties = compute_seed_penalties(documents(spark, texts), 1, windowing)

    def max_suffixes_per_seed(penalties):
        suffixes = Suffixes.concatenate(
            sample_suffixes(np.arange(900), pa.array(texts), windowing, penalties)
        )
        distinct_suffixes = np.unique(
            np.column_stack([suffixes.after, suffixes.before]), axis=0
        )
        return np.unique(
            distinct_suffixes[:, : windowing.seed_length], axis=0, return_counts=True
        )[1].max()

    assert (
        max_suffixes_per_seed(penalties)
        < 100
        < 800
        < max_suffixes_per_seed(0 * penalties)
    )


def test_query_reports_sizes_and_digest(spark, small_dir):
    docs = read_pandas(small_dir, "documents")
    assert {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(
            remove_repeated_passages(spark, small_dir)
        ).items()
    } == {
        doc_id: (
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained) in reference_remove_repeats(
            zip(docs.doc_id, docs.text)
        ).items()
    }
