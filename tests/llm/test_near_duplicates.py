"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations

import pyarrow as pa
import pytest

from flatworth.llm.components import connected_components
from flatworth.llm.minhash import (
    match_threshold,
    build_shingle_sets,
    compute_signatures,
)
from flatworth.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from flatworth.llm.queries import group_near_duplicates
from flatworth.runtime import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import read_pandas, collect_row_set


def reference_shingles(text, size):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def reference_clusters(rows, shingle_size, threshold_pct):
    shingles = {doc_id: reference_shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {
        (doc_id, len(shingles[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    }


def test_signature_match_distribution_fits_threshold_assumptions():
    text_gen = TextGenerator()
    pair_vocabularies = [[f"{i}-{word}" for word in range(100)] for i in range(2000)]
    texts = [
        " ".join(text_gen.sample(subset, 90))
        for words in pair_vocabularies
        for subset in (words[:90], words[10:])
    ]
    signatures = compute_signatures(build_shingle_sets(pa.array(texts), 1), 64)
    matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert (matches.mean(), matches.std()) == pytest.approx((64 * 0.8, 3.2), abs=0.25)
    assert match_threshold(64, 0.8, 1e-6) == 34 < matches.min()


def test_groups_dense_cluster_chain_and_edge_cases_in_small_blocks_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("flatworth.llm.scratch.MAX_BROADCAST_ROWS", -1)
    text_gen = TextGenerator(4)
    base_text = text_gen.text(120)
    chain = [text_gen.text(100)]
    long_text = text_gen.text(40_000)
    distant_variants = [text_gen.edited(base_text, 7) for _ in range(25)]
    for _ in range(25):
        chain.append(text_gen.edited(chain[-1], 2))
    numbered_words = [f"w{i}" for i in range(22)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\vwords",
        "É",
        "é",
        long_text,
        text_gen.edited(long_text, 50),
    ]
    texts += [base_text] * 40 + chain + distant_variants
    texts += [
        " ".join(words)
        for words in (numbered_words, numbered_words[:19], numbered_words[4:])
    ]
    texts += [text_gen.edited(base_text, text_gen.randint(1, 5)) for _ in range(80)]
    texts += [text_gen.edited(text, 1) for text in distant_variants]
    ids = text_gen.sample(range(-(2**61), 2**61), len(texts))
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "id", "root", "group", "summary", "kept"
    )
    assert collect_row_set(
        find_near_duplicate_groups(docs, SimilaritySettings(3, 85, block_rows=8))
    ) == reference_clusters(zip(ids, texts), 3, 85)


def test_connected_components_of_path_and_star_graphs(spark):
    path = TextGenerator().sample(range(1, 200), 199)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, node) for node in range(500, 600)
    ] * 2
    components_df = connected_components(
        create_local_table(spark, [*edges, (7, 7)], "id bigint, root bigint")
    )
    assert dict(collect_row_set(components_df)) == dict.fromkeys(
        range(2, 200), 1
    ) | dict.fromkeys([*range(501, 600), 999], 500)


def test_handles_duplicate_and_null_ids(spark):
    text = TextGenerator().text(50)
    duplicates_df = documents(
        spark, [text] * 4 + [f"{text} more", None], [None, None, 1, 1, 2, 2]
    )
    docs = with_conflicting_columns(duplicates_df, "id", "root").select(
        "text", "id", "root", "doc_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert (
        deduped_df.columns,
        sorted(row.doc_id or 0 for row in deduped_df.collect()),
    ) == (docs.columns, [0, 0, 1])


def test_deduplicates_rows_but_keeps_distinct_texts_with_same_id(spark):
    docs = documents(
        spark, ["same"] * 50 + ["other", " ", " ", "alone"], [1] * 53 + [2]
    )
    assert sorted(row.text for row in drop_near_duplicates(docs).collect()) == [
        " ",
        " ",
        "alone",
        "other",
        "same",
    ]


def test_query_matches_pairwise_reference(spark, small_dir):
    docs = read_pandas(small_dir, "documents")
    assert collect_row_set(
        group_near_duplicates(spark, small_dir)
    ) == reference_clusters(zip(docs.doc_id, docs.text), 3, 85)
