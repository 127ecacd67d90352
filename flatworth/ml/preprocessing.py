"""Feature preprocessing: build a model's input vector with mean imputation, standardization and one-hot encoding.

Statistics are computed for a whole DataFrame, or for all cross-validation folds at once, and can be exported
as built-in `pyspark.ml` stages. Categories stay in a DataFrame until a model needs to collect them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flatworth.functions.missing import quoted
from flatworth.operators.lookup import materialize
from flatworth.runtime import require_heap, run_concurrently

FEATURE_VECTOR = "features"
LABEL = "label"
PREDICTION = "prediction"
# Approximate memory overhead per collected category, excluding its name.
BYTES_PER_CATEGORY = 200


@dataclass(frozen=True)
class FeatureSpec:
    """Column names for a regression: a unique row key, the label, numeric features and one categorical feature."""

    key: str
    label: str
    numeric: tuple[str, ...]
    category: str

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, self.category)


@dataclass(frozen=True)
class Scaling:
    """Standardization parameters for one numeric feature. Missing values are mean-imputed, so they scale to 0."""

    n_null: int
    mean: float
    scale: float
    varies: bool

    def sql(self, name: str) -> str:
        """Return the SQL expression that standardizes the column `name`."""
        return (
            f"coalesce(({number_sql(name)} - ({self.mean!r}D)) / {self.scale!r}D, 0D)"
        )


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing statistics fitted on the `n_rows` training rows outside the `held_out` fold.

    `vocabulary` lists each `category` across all folds, with `only_fold` set if it occurs in exactly one fold.
    """

    spec: FeatureSpec
    n_rows: int
    label: Scaling
    scalings: dict[str, Scaling]
    vocabulary: DataFrame
    held_out: int

    def known(self) -> DataFrame:
        """Return the distinct `category` values in the training rows."""
        return self.vocabulary.filter(
            f"only_fold IS DISTINCT FROM {self.held_out}"
        ).select("category")

    @cached_property
    def categories(self) -> tuple[str, ...]:
        """The training categories, collected to the driver and sorted by code point."""
        if not self.vocabulary.isLocal():
            n_bytes = (
                self.known()
                .agg(F.sum(F.octet_length("category") + BYTES_PER_CATEGORY))
                .first()[0]
                or 0
            )
            require_heap(
                self.vocabulary.sparkSession,
                n_bytes,
                f"the values of {self.spec.category}",
            )
        return tuple(sorted(row.category for row in self.known().collect()))

    def require_rows(self) -> None:
        """Raise `ValueError` if there are no training rows."""
        if self.n_rows == 0:
            raise ValueError("there are no rows to learn from")

    def standardized(self) -> dict[str, str]:
        """Map each numeric feature to the SQL expression that standardizes it."""
        return {name: scaling.sql(name) for name, scaling in self.scalings.items()}

    def stages(self, spark: SparkSession) -> list[Transformer]:
        """Build the stages that add `features`: the standardized numeric features, then the one-hot encoded category.

        A null or unseen category is encoded as all zeros.
        """
        scaled_exprs = {
            f"_scaled_{i}": expression
            for i, expression in enumerate(self.standardized().values())
        }
        select_list = ", ".join(
            f"{expression} AS {name}" for name, expression in scaled_exprs.items()
        )
        if not self.categories:
            return [
                SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
                VectorAssembler(inputCols=list(scaled_exprs), outputCol=FEATURE_VECTOR),
            ]
        # The indexer maps unseen values to an extra, final index, which the encoder drops.
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(self.categories) + 1}
        }
        empty_df = spark.range(0).select(
            F.col("id").cast("double").alias("_slot", metadata=metadata)
        )
        return [
            StringIndexerModel.from_labels(
                list(self.categories), self.spec.category, "_index", "keep"
            ),
            # Adding 0 strips the category names from the column metadata, as the encoder rejects an empty name.
            SQLTransformer(
                statement=f"SELECT *, {select_list}, _index + 0 AS _slot FROM __THIS__"
            ),
            OneHotEncoder(inputCol="_slot", outputCol="_one_hot").fit(empty_df),
            VectorAssembler(
                inputCols=[*scaled_exprs, "_one_hot"], outputCol=FEATURE_VECTOR
            ),
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector column to `df`."""
        return (
            PipelineModel(self.stages(df.sparkSession))
            .transform(df)
            .select(*df.columns, FEATURE_VECTOR)
        )


def learn_scalings(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, Scaling]]:
    """Return the row count and each column's mean and population standard deviation."""
    n_rows, scalings = _merge_fold_stats(
        _compute_fold_stats(df, columns, F.lit(0)), len(columns)
    )
    return n_rows, dict(zip(columns, scalings))


def learn_preprocessing(df: DataFrame, spec: FeatureSpec) -> Preprocessing:
    """Compute means, population standard deviations and categories from all rows of `df`."""
    return learn_fold_preprocessing(df, spec, F.lit(-1), 1)[0]


def learn_fold_preprocessing(
    df: DataFrame, spec: FeatureSpec, fold: Column, n_folds: int
) -> list[Preprocessing]:
    """Fit one `Preprocessing` per fold, using only the rows outside that fold."""
    spark = df.sparkSession
    columns = (spec.label, *spec.numeric)
    only_fold = F.when(F.min(fold) == F.max(fold), F.min(fold)).alias("only_fold")
    vocab_df = (
        df.groupBy(F.col(quoted(spec.category)).alias("category"))
        .agg(only_fold)
        .dropna(subset="category")
    )
    stats, vocab_df = run_concurrently(
        spark,
        lambda: _compute_fold_stats(df, columns, fold),
        lambda: materialize(vocab_df),
    )

    def fit_excluding_fold(held_out: int) -> Preprocessing:
        n_rows, (label, *scalings) = _merge_fold_stats(
            [row for row in stats if row.fold != held_out], len(columns)
        )
        return Preprocessing(
            spec, n_rows, label, dict(zip(spec.numeric, scalings)), vocab_df, held_out
        )

    return [fit_excluding_fold(held_out) for held_out in range(n_folds)]


def predict(model: Transformer, df: DataFrame, name: str = PREDICTION) -> DataFrame:
    """Add the model's prediction to `df` as the column `name`, dropping the model's intermediate columns."""
    return model.transform(df).select(
        *map(quoted, df.columns), F.col(PREDICTION).alias(name)
    )


def number_sql(name: str) -> str:
    """Return the SQL expression that casts a column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def _compute_fold_stats(
    df: DataFrame, columns: Sequence[str], fold: Column
) -> list[Row]:
    """Compute the count, mean, variance, min and max for each fold and `column` index.

    The columns are unpivoted because aggregating them all in wide format would make Spark's
    generated code too large for the JVM to compile.
    """
    unpivoted = F.expr(
        f"posexplode(array({', '.join(map(number_sql, columns))})) AS (column, value)"
    )
    aggregates = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    return (
        df.select(fold.alias("fold"), unpivoted)
        .groupBy("fold", "column")
        .agg(
            F.count("*").alias("n_rows"),
            *(func("value").alias(name) for name, func in aggregates.items()),
        )
        .collect()
    )


def _merge_fold_stats(
    stats: Sequence[Row], n_columns: int
) -> tuple[int, list[Scaling]]:
    n_rows = sum(row.n_rows for row in stats if row.column == 0)
    stats_by_column = (
        [row for row in stats if row.column == column and row.n]
        for column in range(n_columns)
    )
    return n_rows, [
        _compute_pooled_scaling(column_stats, n_rows)
        for column_stats in stats_by_column
    ]


def _compute_pooled_scaling(stats: Sequence[Row], n_rows: int) -> Scaling:
    """Pool the moments of disjoint folds. Imputed rows count toward the variance's denominator but not its numerator."""
    n = sum(row.n for row in stats)
    low = min((row.low for row in stats), default=0.0)
    high = max((row.high for row in stats), default=0.0)
    if low == high:
        return Scaling(n_rows - n, low, 1.0, False)
    mean = math.fsum(row.n * row.mean for row in stats) / n
    sum_of_squares = math.fsum(
        row.n * (row.variance + (row.mean - mean) ** 2) for row in stats
    )
    return Scaling(n_rows - n, mean, math.sqrt(sum_of_squares / n_rows) or 1.0, True)
