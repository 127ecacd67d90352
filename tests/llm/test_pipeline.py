"""Tests that every corpus pipeline stage takes effect. The injected insults, name and address are synthetic."""

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    load_reference_tokenizer,
)
from tests.support import read_pandas


def test_drops_or_redacts_bad_documents_and_keeps_clean_and_edge_case_rows(
    spark, medium_dir, tmp_path, store
):
    docs, labels, items = (
        read_pandas(medium_dir, name) for name in ("documents", "labels", "benchmark")
    )

    def make_filler(prefix):
        return " ".join(f"{prefix}x{i}" for i in range(200))

    injected_texts = {
        "toxic": f"{make_filler('a')} you stupid idiot, worthless moron",
        "original": make_filler("b"),
        "copy": make_filler("b"),
        "near copy": make_filler("b").replace("bx100", "changed"),
        "leak": f"{make_filler('c')} {items.text[3]}",
        "personal": f"{make_filler('d')} {'-' * 30} Zxyl: nobody@example.org",
        **dict(enumerate(EDGE_CASE_TEXTS)),
    }
    ids = {name: 10**6 + i for i, name in enumerate(injected_texts)}
    texts = [*injected_texts.values(), "no id", "twice", "twice"]
    extra_docs = pd.DataFrame(
        {"doc_id": pd.array([*ids.values(), None, -1, -1], "Int64"), "text": texts}
    )
    input_docs = (
        pd.concat([docs, extra_docs])
        .astype({"n_chars": "Int64"})
        .assign(score="own", spans="own", root="own", id="own")
    )
    for name, table in {
        "documents": input_docs,
        "labels": labels,
        "benchmark": items,
    }.items():
        table.to_parquet(tmp_path / f"{name}.parquet", index=False)

    result = corpus_pipeline.run(spark, str(tmp_path), store.root)
    stage_dfs = [store.read(name) for name, _ in corpus_pipeline.STAGES]
    assert all(df.columns == list(input_docs.columns) for df in stage_dfs[:-1])
    ids_by_stage = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stage_dfs
    ]
    dropped_by_stage = [
        [name for name in injected_texts if ids[name] not in stage_ids]
        for stage_ids in ids_by_stage
    ]
    assert dropped_by_stage == [
        ["toxic"],
        ["toxic", "copy", "near copy"],
        *[["toxic", "copy", "near copy", "leak"]] * 3,
    ]

    rows_by_id = collect_by_id(result.where("doc_id IS NULL OR doc_id >= 0"))
    redacted_text = f"{make_filler('d')} {'-' * 30} : <EMAIL>"
    row = rows_by_id[ids["personal"]]
    assert (row.text, row.n_chars, row.score) == (
        redacted_text,
        len(redacted_text),
        "own",
    )
    assert row.ids == load_reference_tokenizer().encode(redacted_text).ids
    assert [
        rows_by_id[ids[i]].text for i in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert None in rows_by_id and result.where("doc_id = -1").count() == 1
    assert labels[labels.toxic == 0].doc_id.isin(ids_by_stage[0]).mean() > 0.98


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, small_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), small_dir
        ).collect()
        == []
    )
