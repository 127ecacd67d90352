"""Tests that the quality and toxicity classifiers learn labels and score full texts. The insults are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flatworth.llm import gru
from flatworth.llm.labels import sample_labelled_docs
from flatworth.llm.quality import fit_quality, with_quality
from flatworth.llm.queries import score_quality, score_toxicity
from flatworth.llm.rule_ensemble import fit_rules, fit_lasso_logistic
from flatworth.llm.text_statistics import STATISTICS, text_statistics
from flatworth.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)
from flatworth.runtime import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import read_pandas, collect_row_set


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, quality int").selectExpr(
        "*", "quality AS toxic"
    )


def test_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, ["a", "a", None, "c", "d"], [1, 1, 2, 3, None])
    labels = make_labels_df(spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)])
    assert collect_row_set(
        sample_labelled_docs(docs, labels, "toxic", 9).select("text", "label")
    ) == {("a", 1), ("", 0)}
    assert sample_labelled_docs(docs, labels, "toxic", 1).count() == 1


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, ["Go go go!\nGo go go!\n# 42 42", None])
    rows_by_id = collect_by_id(
        docs.select("doc_id", text_statistics(spark).alias("statistics"))
    )
    expected = (
        2 / 27,
        4 / 27,
        0,
        2 / 27,
        1 / 27,
        9,
        19 / 9,
        1 / 9,
        5 / 9,
        1 / 9,
        7 / 9,
        3,
        2 / 3,
        2 / 3,
    )
    assert tuple(rows_by_id[0].statistics) == pytest.approx(expected)
    assert tuple(rows_by_id[1].statistics) == (0,) * len(STATISTICS)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(2000, bool), rng.random((2000, 12)) < 0.3])
    labels = 1.0 * (
        rng.random(2000) < gru.sigmoid(2.0 * design[:, 1] - 1.5 * design[:, 2] - 0.5)
    )
    weights = fit_lasso_logistic(design, labels, 0.02, 2000)
    gradient = design.T @ (labels - gru.sigmoid(design @ weights)) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, 0.02, -0.02], abs=1e-6)
        and (np.abs(gradient[3:]) < 0.02).all()
    )


def test_compiled_rules_recover_a_conjunction(spark):
    train, test = (
        pd.DataFrame(
            np.random.default_rng(seed).random((2000, 4)), columns=list("abcd")
        )
        for seed in (1, 2)
    )
    model = fit_rules(train, 1.0 * train.eval("a > 0.4 and c <= 0.7").to_numpy())
    scored = (
        spark.createDataFrame(test).withColumn("score", model.probability()).toPandas()
    )
    assert ((scored.score > 0.5) == scored.eval("a > 0.4 and c <= 0.7")).mean() > 0.99
    assert len(model.weights) < 15 and {
        condition.statistic for condition in next(iter(model.weights))
    } == {"a", "c"}


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = gru.ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(d_logits)
    base_logits = gru.ForwardPass(weights, inputs, mask).logits
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            delta = (
                gru.ForwardPass(weights, inputs, mask).logits - base_logits
            ) @ d_logits
            values[index] -= 1e-7
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_detects_unseen_insult_variants_anywhere_in_long_text(spark):
    text_gen = TextGenerator(8)

    def make_toxic_text(n_words):
        return " ".join(
            text_gen.sample(
                [
                    *text_gen.words(n_words),
                    *(f"zwix{word}" for word in text_gen.words(2)),
                ],
                n_words + 2,
            )
        )

    texts = [
        make_toxic_text(100) if i % 4 == 0 else text_gen.text(100) for i in range(300)
    ]
    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(300)])
    model = fit_toxicity(documents(spark, texts), labels, ToxicitySettings(rounds=2))
    long_text = text_gen.text(30_001)
    test_texts = [
        f"Zwixoxo! {long_text}",
        f"{long_text} “ZWIXEXE” {long_text}",
        f"{long_text} zwixuxu",
        long_text,
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, test_texts), "score", "label")
    scores = [
        row.score
        for _, row in sorted(collect_by_id(with_toxicity(docs, model)).items())
    ]
    assert (
        min(scores[:3]) > 0.5 > max(scores[3:])
        and scores[3] == scores[4]
        and scores[5:8] == [0, 0, 0]
    )
    assert collect_row_set(drop_toxic(docs, model)) == collect_row_set(
        docs.where("doc_id >= 3")
    )


def test_learns_rare_insult_from_four_examples(spark):
    text_gen = TextGenerator(9)

    def make_text_with(word):
        return f"{text_gen.text(text_gen.randrange(60))} {word} {text_gen.text(text_gen.randrange(60))}"

    texts = [
        make_text_with(word) for word in ["zwixo"] * 60 + ["quovvex"] * 4 + [""] * 236
    ]
    labels = make_labels_df(spark, [(i, int(i < 64)) for i in range(300)])
    model = fit_toxicity(documents(spark, texts), labels, ToxicitySettings(rounds=2))
    scores = model.scores(
        pa.array([make_text_with(word) for word in ["quovvex"] * 10 + [""] * 10])
    )
    assert scores[:10].min() > 0.5 > scores[10:].max()


@pytest.mark.parametrize(
    ("fit", "score", "expected"),
    [(fit_quality, with_quality, 0.5), (fit_toxicity, with_toxicity, 0)],
)
def test_score_is_constant_without_labels(spark, fit, score, expected):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)), "score"
    )
    empty_df = documents(spark, [])
    model = fit(empty_df, make_labels_df(spark, []))
    scores = [row.score for row in score(docs, model).collect()]
    assert scores == pytest.approx([expected] * 2 * len(EDGE_CASE_TEXTS), abs=1e-6)
    assert score(empty_df, model).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "threshold"),
    [(score_quality, "quality", 2, 4, 0.7), (score_toxicity, "toxic", 0, 5, 0.5)],
)
def test_classifies_held_out_documents(
    spark, large_dir, tmp_path, query, label, fold, folds, threshold
):
    labels = read_pandas(large_dir, "labels")
    labels["is_held_out"] = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in labels.doc_id
    ]
    # Flip the held-out labels so that any leakage into training shows up in the results.
    labels.assign(**{label: labels[label] ^ labels.is_held_out.astype(int)}).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    scored = query(spark, str(tmp_path)).toPandas().merge(labels)
    assert (scored.held_out == scored.is_held_out).all() and (
        scored.predicted == (scored.score >= threshold)
    ).all()
    positive_rates = scored[scored.held_out].groupby(label).predicted.mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.9
