"""Test that byte-pair encoding and decoding match the tokenizers library."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from flatworth.llm.bpe import with_bpe_ids, with_decoded_text, with_round_trip
from flatworth.llm.queries import encode_and_decode
from flatworth.llm.tokenizing import (
    ID_LIST_TYPE,
    CachedEncoder,
    read_tokenizer,
    text_encoder,
)
from flatworth.runtime import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    load_reference_tokenizer,
    with_conflicting_columns,
)
from tests.support import find_plan_lines, read_pandas

FRAGMENTS = [
    *"aAeé'sdtß1٣ΣσİÅ!.-<|>😀漢\u0301\u0327 \n\x1c\x85\u00a0\u200b\u2003\ufeff",
    "'ll",
    "<|endoftext|>",
    "ing",
]


def test_edge_case_texts_match_reference_tokenizer(spark):
    rng = random.Random(1)
    tokenizer = load_reference_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|startoftext|>b <|ENDOFTEXT|>",
        "hahaha" * 20_000,
        "word " * 100_000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(300)]
    texts += [
        "".join(
            chr(rng.randrange(0xD800) + rng.choice([0, 0x10000])) for _ in range(40)
        )
        for _ in range(100)
    ]
    rows_by_id = collect_by_id(
        with_round_trip(
            with_conflicting_columns(documents(spark, texts), "ids", "decoded")
        )
    )
    wordwise_ids = text_encoder(spark, read_tokenizer())(pa.array(texts)).to_pylist()
    for doc_id, text in enumerate(texts):
        expected_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows_by_id[doc_id].ids == wordwise_ids[doc_id] == expected_ids
        assert rows_by_id[doc_id].decoded == tokenizer.decode(
            expected_ids, skip_special_tokens=False
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = with_bpe_ids(documents(spark, ["a b"] * 3, [1, 1, None])).collect()
    assert [row.ids for row in rows] == [
        load_reference_tokenizer().encode("a b").ids
    ] * 3
    assert with_decoded_text(with_bpe_ids(documents(spark, []))).collect() == []


def test_decoding_skips_unknown_ids(spark):
    df = create_local_table(
        spark, [([0, None, -5, 10**6, 1],), (None,), ([],)], "ids array<int>"
    )
    assert [row.decoded for row in with_decoded_text(df).collect()] == ['! "', "", ""]


def test_cached_encoder_is_correct_after_eviction():
    encoder = CachedEncoder(
        lambda words: pa.array([[int(word)] * 2 for word in words], ID_LIST_TYPE),
        capacity=4,
    )
    for numbers in ([1, 2, 3, 4, 5, 1], [6, 5, 1, 7], [2, 9, 9, 6], []):
        ids = encoder.concatenated(
            pa.array([list(map(str, numbers))], pa.list_(pa.string()))
        )
        assert ids.to_pylist() == [[number for number in numbers for _ in range(2)]]


def test_byte_level_round_trip_is_lossless(spark):
    rng = random.Random(2)
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS + [" "] * 12, k=40)) for _ in range(500)),
    ]
    rows_by_id = collect_by_id(with_round_trip(documents(spark, texts), path))
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(text or "" for text in texts):
        assert (rows_by_id[doc_id].ids, rows_by_id[doc_id].decoded) == (
            tokenizer.encode(text).ids,
            text,
        )


def test_rejects_tokenizer_with_cross_word_merges(spark):
    model = models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])
    with pytest.raises(ValueError, match="word by word"):
        text_encoder(spark, Tokenizer(model).to_str())


def test_encode_and_decode_returns_digests_without_shuffle(spark, small_dir):
    result = encode_and_decode(spark, small_dir)
    tokenizer = load_reference_tokenizer()
    assert not find_plan_lines(result, "Exchange")
    rows_by_id = collect_by_id(result)
    for doc in read_pandas(small_dir, "documents").itertuples():
        ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert rows_by_id[doc.doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
