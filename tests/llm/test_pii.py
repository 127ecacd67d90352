"""Tests for detecting and redacting PII and revealing terms. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest

from flatworth.llm.pii import (
    DisclosurePolicy,
    find_revealing_terms,
    sanitize,
    with_pii_spans,
)
from flatworth.llm.queries import find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import find_plan_lines, read_pandas


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    numbers = ["0", "1", "25", "256", "007", "1.2.3", "4111 1111 1111 1111", "555 01"]
    fragments = [*"@@...--+ _()é😀\n", "a", "b.c", *numbers]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"{'0' * 30}1.2.3.4",
        "+1 (234) 555-0100",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    rows_by_id = collect_by_id(with_pii_spans(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in rows_by_id[doc_id].spans if span.kind != "term"
        ] == reference_pii_spans(text), text
    assert {span.kind for row in rows_by_id.values() for span in row.spans} >= set(
        REFERENCE_PII_RULES
    )


def test_handles_long_character_runs_and_many_identifiers(spark):
    texts = [
        "1" * 300_000 + ".",
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    rows_by_id = collect_by_id(sanitize(documents(spark, [*texts, "é"])))
    assert [rows_by_id[doc_id].text for doc_id in range(5)] == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


@pytest.fixture(scope="module")
def letters(spark):
    texts = [
        "Write to Quenby Zxyl at qz@example.org, as QUENBY said",
        "😀 Quenby Zxyl is at QZ@example.org today",
        *[
            "A hapax, as she said to the queen, is no evidence, as she said to Vorth 10.0.0.1"
        ]
        * 2,
        None,
    ]
    return documents(
        spark,
        texts
        + [
            f"Write to the queen {'x' * n} today, as she said, is at home"
            for n in range(35)
        ],
    )


def test_disclosure_is_fraction_of_entity_information_content(spark, letters):
    actual = {
        row.term: row.disclosure
        for row in find_revealing_terms(
            letters, DisclosurePolicy(threshold=0)
        ).collect()
    }
    expected = {
        "quenby": 1,
        "zxyl": 1,
        "vorth": 1,
        "at": math.log(40 / 37) / math.log(40 / 2),
    }
    assert {term: actual[term] for term in expected} == pytest.approx(
        expected
    ) and "hapax" not in actual


def test_revealing_terms_are_generalised_or_removed_and_other_texts_unchanged(
    spark, letters
):
    docs = with_conflicting_columns(
        letters, "spans", "terms", "text_hash", "found", "doc"
    )
    result = sanitize(docs)
    before = collect_by_id(docs)
    after = collect_by_id(result)
    assert result.columns == docs.columns
    assert [after[doc_id].text for doc_id in range(3)] == [
        "Write to qu*  at <EMAIL>, as qu* said",
        "😀 qu*  is at <EMAIL> today",
        "A hapax, as she said to the queen, is no evidence, as she said to  <IP>",
    ]
    assert all(after[doc_id] == before[doc_id] for doc_id in range(4, 40))


def test_counts_name_and_address_cooccurrence_at_any_distance(spark):
    body = "and so on " * 30
    distant_texts = [f"Dear Quenby, {body * n} qz@example.org" for n in (1, 2)]
    mixed_texts = [
        f"{body * n} Vorth 10.0.0.1" if n <= 4 else f"Vorth {body * n} 10.0.0.1"
        for n in range(1, 11)
    ]
    duplicate_texts = [f"Dear Hapax, {body} once@example.org"] * 2
    docs = documents(
        spark, [*distant_texts, *mixed_texts, *duplicate_texts, *[f"Dear {body}"] * 100]
    )
    rows = find_revealing_terms(docs).collect()
    assert sorted(row.term for row in rows) == ["quenby"] * 2 + ["vorth"] * 10
    assert [row.disclosure for row in rows] == pytest.approx([1] * 12)
    assert collect_by_id(sanitize(docs))[0].text == f"Dear , {body} <EMAIL>"


def test_handles_overlapping_identifiers_duplicate_rows_and_empty_input(spark):
    docs = documents(
        spark, ["x 1.2.3.4@example.org y +4222222222222 z"] * 3, [1, 1, None]
    )
    assert [row.text for row in sanitize(docs).collect()] == [
        "x <EMAIL> y <PHONE> z"
    ] * 3
    assert sanitize(documents(spark, [])).collect() == []


def test_query_counts_identifiers_without_python_udfs(spark, small_dir):
    result = find_personal_data(spark, small_dir)
    assert not find_plan_lines(result, "Python") + find_plan_lines(result, "Arrow")
    rows_by_id = collect_by_id(result)
    for doc in read_pandas(small_dir, "documents").itertuples():
        spans = reference_pii_spans(doc.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert rows_by_id[doc.doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert rows_by_id[doc.doc_id].spans.startswith(serialized_spans)
