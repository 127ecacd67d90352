"""Tests that decontamination detects exact and edited benchmark items without false positives."""

import random

import numpy as np

from flatworth.llm.cgk import RandomWalk
from flatworth.llm.decontamination import (
    ItemIndex,
    LeakPolicy,
    contamination_report,
    drop_contaminated,
    find_leaks,
    infix_distance,
)
from flatworth.llm.queries import find_benchmark_leaks
from flatworth.runtime import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import read_pandas, collect_row_set


def reference_distance(item, passage):
    text = np.frombuffer(passage, np.uint8)
    positions = np.arange(len(passage) + 1)
    costs = np.zeros(len(passage) + 1, int)
    for prefix_length, byte in enumerate(item, start=1):
        costs = np.append(
            prefix_length, np.minimum(costs[1:] + 1, costs[:-1] + (text != byte))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def normal(text):
    return b" ".join(text.lower().encode().split())


def benchmark(spark, items):
    return create_local_table(spark, items, "item_id bigint, text string")


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        item, passage = (
            bytes(rng.choices(b"abc", k=rng.randint(min_length, 90)))
            for min_length in (1, 0)
        )
        assert infix_distance(item, passage) == reference_distance(item, passage)


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    text = rng.integers(1, 256, 400, np.uint8)
    pair = np.stack([text, np.roll(text, 1)])
    distances = [
        np.not_equal(*RandomWalk.draw(400, rng).embed(pair).T).sum() for _ in range(21)
    ]
    assert np.median(distances) < 20 < 390 < np.not_equal(*pair).sum()


def test_finds_edited_items_at_target_recall_with_exact_distance(spark):
    text_gen = TextGenerator(2)
    items = [
        " ".join(text_gen.sample(text_gen.vocabulary, text_gen.randint(7, 50)))
        for _ in range(40)
    ]

    def make_contaminated_text(item):
        characters = list(item)
        for position in sorted(
            text_gen.sample(range(len(item)), text_gen.randint(0, len(item) // 7)),
            reverse=True,
        ):
            characters[position] = text_gen.choice(
                ["", "x", characters[position] + "y"]
            )
        return f"{text_gen.text(text_gen.randrange(40))} {''.join(characters)} {text_gen.text(text_gen.randrange(40))}"

    texts = [make_contaminated_text(items[i % 40]) for i in range(400)]
    distances = [
        (i, i % 40, reference_distance(normal(items[i % 40]), normal(text)))
        for i, text in enumerate(texts)
    ]
    expected = {
        leak for leak in distances if 10 * leak[2] <= len(normal(items[leak[1]]))
    }
    two_block_policy = LeakPolicy(block_bytes=5000)
    actual = collect_row_set(
        find_leaks(
            documents(spark, texts),
            benchmark(spark, enumerate(items)),
            two_block_policy,
        )
    )
    assert {leak for leak in expected if leak[2] == 0} < actual <= expected
    assert 0.95 * len(expected) <= len(actual) < len(texts)


def test_short_item_meets_target_recall_among_long_items(spark):
    text_gen = TextGenerator(4)
    short_item, *long_items = (
        " ".join(text_gen.sample(text_gen.vocabulary, 80)).replace("ä", "y")
        for _ in range(60)
    )
    short_item = short_item[:80].strip()

    def make_contaminated_text():
        characters = list(short_item)
        for position in text_gen.sample(range(len(short_item)), len(short_item) // 10):
            characters[position] = text_gen.choice(
                ["", "x", characters[position] + "z"]
            )
        return f"{text_gen.text(text_gen.randrange(20))} {''.join(characters)} {text_gen.text(20)}"

    docs = documents(spark, [make_contaminated_text() for _ in range(1000)])
    # The 95% recall target minus three standard errors at this sample size.
    assert (
        find_leaks(docs, benchmark(spark, enumerate([short_item, *long_items]))).count()
        >= 930
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    text_gen = TextGenerator(3)
    item = text_gen.text(30)
    items = benchmark(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "two words")],
    )
    texts = [
        f"{text_gen.text(200_000)} {item}",
        item.upper().replace(" ", " \n"),
        item,
        item,
        item[:60],
        *EDGE_CASE_TEXTS,
    ]
    ids = [0, None, 2, 2, *range(4, len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "item_id", "distance", "leaked"
    )
    report = [
        tuple(row)
        for row in contamination_report(docs, items).orderBy("doc_id").collect()
    ]
    short_doc_id = texts.index("two words")
    other_rows = [
        (i, True, 1, 0) if i == short_doc_id else (i, False, 0, None)
        for i in range(4, len(texts))
    ]
    assert report == [(doc_id, True, 2, 0) for doc_id in (None, 0, 2, 2)] + other_rows
    assert collect_row_set(drop_contaminated(docs, items)) == collect_row_set(
        docs.where(f"doc_id >= 4 AND doc_id != {short_doc_id}")
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(texts)
    assert contamination_report(documents(spark, []), items).collect() == []


def test_short_items_are_matched_exactly_on_word_boundaries(spark):
    items = benchmark(spark, enumerate(["Two words", "42", "c++", "漢字"]))
    texts = [
        "“TWO \n words”, 42.",
        "two wordsmiths 142 é42",
        "two wards",
        "in c++",
        "これは漢字です",
        "words two",
        None,
    ]
    assert collect_row_set(find_leaks(documents(spark, texts), items)) == {
        (0, 0, 0),
        (0, 1, 0),
        (3, 2, 0),
        (4, 3, 0),
    }


def test_keeps_clean_rows_sharing_duplicate_or_null_id_with_leaks(spark):
    item = TextGenerator(5).text(30)
    clean_text = TextGenerator(6).text(30)
    docs = documents(spark, [item, clean_text, None] * 2, [None] * 3 + [1] * 3)
    items = benchmark(spark, [(1, item)])
    assert collect_row_set(drop_contaminated(docs, items)) == {
        (None, clean_text),
        (None, None),
        (1, clean_text),
        (1, None),
    }
    assert sorted(
        row.n_items for row in contamination_report(docs, items).collect()
    ) == [0, 0, 0, 0, 1, 1]


def test_common_phrase_yields_all_candidates_in_bounded_batches(monkeypatch):
    text_gen = TextGenerator(7)
    phrase = "which of the following statements about the passage is true"
    items = [f"{phrase} {text_gen.text(20)}".encode() for _ in range(100)]
    index = ItemIndex(
        range(100), items, 24, [RandomWalk.draw(24, np.random.default_rng(0))]
    )
    texts = [f"{phrase} ".encode() * 300, b"", items[7]]
    expected = np.concatenate(list(index.candidates(texts)))
    monkeypatch.setattr("flatworth.llm.decontamination.HITS_PER_STEP", 1000)
    batches = list(index.candidates(texts))
    assert np.array_equal(np.concatenate(batches), expected) and max(
        map(len, batches)
    ) < 1100 < 30_000 < len(expected)


def test_query_matches_substring_search(spark, medium_dir):
    items = read_pandas(medium_dir, "benchmark").text
    rows_by_id = collect_by_id(find_benchmark_leaks(spark, medium_dir))
    docs = read_pandas(medium_dir, "documents")
    expected = {
        doc.doc_id: sum(item in doc.text for item in items) for doc in docs.itertuples()
    }
    assert (
        any(expected.values())
        and {doc_id: row.n_items for doc_id, row in rows_by_id.items()} == expected
    )
