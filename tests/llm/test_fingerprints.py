"""Tests that I-Match fingerprints ignore out-of-lexicon terms and lose similarity as texts diverge."""

import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from flatworth.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from flatworth.runtime import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)

TEXT_GENERATOR = TextGenerator(6)
TEXTS = [TEXT_GENERATOR.text(300) for _ in range(205)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS))


def compute_similarities(spark, lexicon, pairs):
    df = with_fingerprints(
        create_local_table(spark, pairs, "a string, b string"),
        lexicon,
        {"x": "a", "y": "b"},
    )
    return [
        row[0]
        for row in df.select(fingerprint_similarity(F.col("x"), F.col("y"))).collect()
    ]


def test_fingerprint_depends_only_on_distinct_terms_in_idf_range(spark, lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in set(text.split()))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if count >= 2 and math.log(len(TEXTS) / count) >= math.log(10)
    }
    doc_terms = sorted(lexicon_terms & set(TEXTS[0].split()))
    variants = [
        " — ".join(doc_terms * 2).upper() + ", “tyypo”",
        " ".join(doc_terms[1:]),
    ]
    same_terms_score, missing_term_score = compute_similarities(
        spark, lexicon, [(TEXTS[0], variant) for variant in variants]
    )
    assert (
        lexicon.size == len(lexicon_terms)
        and 0.5 < missing_term_score < same_terms_score == 1
    )


def test_similarity_decreases_with_edit_rate(spark, lexicon):
    pairs = [
        (text, TEXT_GENERATOR.edited(text, n_edits))
        for n_edits in (3, 30, 150, 300)
        for text in TEXTS[:50]
    ]
    similarities = compute_similarities(spark, lexicon, pairs)
    mean_1pct, mean_10pct, mean_50pct, mean_100pct = (
        fmean(similarities[start : start + 50]) for start in range(0, 200, 50)
    )
    assert (
        mean_1pct > 0.7
        and mean_1pct > 2 * mean_10pct > 4 * mean_50pct > 8 * mean_100pct
    )


def test_joined_lexicon_matches_broadcast_on_edge_cases(spark, lexicon, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, TEXTS[1], TEXTS[1], " ".join(TEXTS * 3)]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)),
        "term",
        "digest",
        "marked",
        "fingerprint",
    )
    broadcast_rows = with_fingerprints(docs, lexicon).collect()
    monkeypatch.setattr("flatworth.llm.fingerprints.MAX_BROADCAST_TERMS", 0)
    assert Counter(with_fingerprints(docs, lexicon).collect()) == Counter(
        broadcast_rows
    )
    assert {row.text for row in broadcast_rows if set(row.fingerprint) == {"0"}} == set(
        EDGE_CASE_TEXTS[:3]
    )
    assert len({row.fingerprint for row in broadcast_rows}) == len(texts) - 3


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert with_fingerprints(empty_df, build_lexicon(empty_df)).collect() == []
