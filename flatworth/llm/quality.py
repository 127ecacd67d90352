"""Document quality scoring with an interpretable `rule_ensemble` trained on `text_statistics` features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.llm.labels import sample_labelled_docs
from flatworth.llm.rule_ensemble import RuleEnsemble, RuleSettings, fit_rules
from flatworth.llm.text_statistics import text_statistics

MAX_TRAINING_ROWS = 20_000


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: RuleSettings = RuleSettings(),
) -> RuleEnsemble:
    """Fit a model to the `quality` column (0 or 1) of `labels`, using at most `max_rows` documents.

    Features are collected to the driver instead of the texts. With no labels, the model predicts 0.5.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_rows)
    features = sample.withColumn("text", text_statistics(docs.sparkSession)).select(
        "doc_id", "label", "text.*"
    )
    table = features.toArrow().sort_by("doc_id")
    return fit_rules(
        table.drop_columns(["doc_id", "label"]).to_pandas(),
        np.array(table["label"], float),
        settings,
    )


def with_quality(
    docs: DataFrame, model: RuleEnsemble, name: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1 for each full text, without a shuffle. Null texts are scored as empty strings."""
    features = docs.withColumn(name, text_statistics(docs.sparkSession))
    return features.withColumn(name, model.probability(F.col(name).getField))
