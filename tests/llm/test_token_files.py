"""Tests that token ids round-trip through shard files losslessly and in order."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest

from flatworth.llm import simple8b
from flatworth.llm.queries import export_token_ids
from flatworth.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    load_reference_tokenizer,
    with_conflicting_columns,
)
from tests.support import read_pandas


@pytest.mark.parametrize("length", [0, 1, 17, 239, 1024, 1025, 5000])
@pytest.mark.parametrize("bits", [0, 1, 3, 7, 12, 16, 32])
def test_simple8b_decodes_any_range(length, bits):
    rng = np.random.default_rng(length + bits)
    ids = rng.integers(0, 2**bits, length).astype(np.uint32) >> rng.integers(
        0, 3, length
    ).astype(np.uint32)
    ids[rng.random(length) < 0.005] = 2**32 - 1
    encoded = simple8b.encode(ids)
    for start, end in [(0, length), (length // 3, length // 2), (length, length)]:
        assert simple8b.decode(encoded, start, end).tolist() == ids[start:end].tolist()


def test_simple8b_uses_densest_packing_and_escapes_outliers():
    encoded = simple8b.encode(np.array([0] * 59 + [70_000] + [6] * 20, np.uint32))
    assert encoded.words.tolist() == [2 << 60 | 2**59 - 1, 4 << 60 | 2**60 - 1]
    assert encoded.escapes.tolist() == [70_000]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, many_slices):
    text_gen = TextGenerator()
    tokenizer = load_reference_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        *(text_gen.text(text_gen.randint(1, 300)) for _ in range(60)),
        text_gen.text(150_000),
    ]
    rows = [(3**i % 1009 * 2**50 - 2**58, text) for i, text in enumerate(texts)]
    rows += [(7, "twice"), (7, "twice"), (7, "another"), (None, "no id")]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    write_token_files(
        with_conflicting_columns(docs, "ids", "place", "start"),
        str(tmp_path),
        shard_ids=1500,
    )
    # Simulate a partial shard left by a task that failed mid-write.
    (tmp_path / "shards" / "0000000000000000-lost.s8b").write_bytes(b"S8B")

    rows.sort(key=lambda row: (row[0] is None, row[0], row[1] or ""))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    assert [
        row[:3]
        for row in read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ] == expected
    assert len(list((tmp_path / "shards").iterdir())) > 10


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_corrupt_shards():
    content = Shard(
        np.array([1]),
        np.array([0, 99]),
        simple8b.encode(np.arange(99, dtype=np.uint32)),
    ).to_bytes()
    for corrupted in (content[:-1], b"PAR1" + content[4:]):
        with pytest.raises(ValueError):
            Shard.from_bytes(corrupted)


def test_query_reports_offsets_and_checksums(spark, small_dir):
    expected = []
    offset = 0
    tokenizer = load_reference_tokenizer()
    for doc in read_pandas(small_dir, "documents").sort_values("doc_id").itertuples():
        ids = [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 1]
        expected.append(
            (
                doc.doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert sorted(map(tuple, export_token_ids(spark, small_dir).collect())) == expected
