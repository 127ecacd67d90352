"""Ridge regression on arbitrary numeric and categorical columns, as a pipeline of built-in `pyspark.ml` stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from flatworth.functions.missing import quoted
from flatworth.ml.preprocessing import FEATURE_VECTOR, PREDICTION, learn_scalings


def fit_linear(
    df: DataFrame,
    label: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    penalty: float = 1.0,
) -> PipelineModel:
    """Fit a ridge regression, minimizing the sum of squared errors plus `penalty` times the sum of squared weights.

    The intercept is not regularized. Numeric columns are imputed and standardized. Each categorical value,
    including null, gets its own weight; values not seen in `df` get none. The model adds `prediction`,
    `n_unseen` (the row's number of unseen values) and `n_weights` (the model's number of weights).
    If `df` is empty, the model predicts null.
    """
    n_rows, scalings = learn_scalings(df, [label, *numeric_cols])
    inputs = {
        f"_scaled_{i}": scalings[name].sql(name)
        for i, name in enumerate(numeric_cols)
        if scalings[name].varies
    }
    keys = {
        f"_key_{i}": f"coalesce(concat('=', {quoted(name)}), 'null')"
        for i, name in enumerate(categorical_cols)
    }
    stages, unseen_exprs, cardinalities = (
        [_make_column_transformer(inputs | keys)],
        [f"{len(keys)}"],
        [],
    )
    if keys and n_rows:
        index_cols = [f"{key}_index" for key in keys]
        indexer = StringIndexer(
            inputCols=[*keys], outputCols=index_cols, handleInvalid="keep"
        )
        stages.append(indexer.fit(stages[0].transform(df)))
        cardinalities = [len(values) for values in stages[-1].labelsArray]
        unseen_exprs = [
            f"int({index_col} = {size})"
            for index_col, size in zip(index_cols, cardinalities)
        ]
        # The encoder drops the last index, which holds unseen values. Skip constant columns, as their weight is 0.
        for index_col in (
            index_col for index_col, size in zip(index_cols, cardinalities) if size > 1
        ):
            stages.append(
                OneHotEncoder(inputCol=index_col, outputCol=f"{index_col}_one_hot")
            )
            inputs[f"{index_col}_one_hot"] = index_col

    outputs = {
        "n_unseen": " + ".join(unseen_exprs),
        "n_weights": f"{len(numeric_cols) + sum(cardinalities)}",
    }
    if inputs and scalings[label].varies:
        # Spark averages the loss and scales the label, so rescale the penalty to compensate.
        params = {
            "regParam": penalty * scalings[label].scale / n_rows,
            "standardization": False,
        }
        stages.append(VectorAssembler(inputCols=[*inputs], outputCol=FEATURE_VECTOR))
        stages.append(
            LinearRegression(labelCol=label, tol=1e-14, maxIter=1000, **params)
        )
    else:
        outputs[PREDICTION] = (
            f"{scalings[label].mean!r}D" if n_rows else "CAST(NULL AS DOUBLE)"
        )
    return Pipeline(stages=[*stages, _make_column_transformer(outputs)]).fit(df)


def _make_column_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        ["*", *(f"{expression} AS {name}" for name, expression in columns.items())]
    )
    return SQLTransformer(statement=f"SELECT {select_list} FROM __THIS__")
