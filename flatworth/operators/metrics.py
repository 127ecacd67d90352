"""Regression metrics as plain aggregates, so that all metrics for all groups are computed in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.numbers import format_number
from flatworth.operators.lookup import join_summary, build_lookup_table
from flatworth.operators.projection import with_columns_no_pushdown
from flatworth.operators.quantiles import order_statistics


@dataclass(frozen=True)
class SuccessCriteria:
    """Acceptance thresholds for a price model."""

    min_r2: float = 0.85
    max_mape: float = 15.0

    def checks(self) -> dict[str, tuple[float, Column]]:
        """Map each metric column to its threshold and pass condition. A null metric fails."""
        return {
            "r2": (self.min_r2, F.coalesce(F.col("r2") >= self.min_r2, F.lit(False))),
            "mape": (
                self.max_mape,
                F.coalesce(F.col("mape") <= self.max_mape, F.lit(False)),
            ),
        }

    def met(self) -> Column:
        """Return a boolean column that is true when a metrics row passes all checks."""
        return F.least(*(passed for _, passed in self.checks().values()))


DEFAULT_SUCCESS_CRITERIA = SuccessCriteria()


def error_aggregates(actual_col: str, predicted_col: str) -> list[Column]:
    """Return aggregate expressions for `n`, `rmse`, `mae`, `r2`, `mape` (percent) and `bias` (actual minus predicted).

    R2 is null when all actual values are equal. The optimizer prunes unused aggregates.
    """
    actual = F.col(actual_col)
    error = actual - F.col(predicted_col)
    mse = F.avg(error * error)
    return [
        F.count("*").alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2"),
        F.avg(F.try_divide(100 * F.abs(error), F.abs(actual))).alias("mape"),
        F.avg(error).alias("bias"),
    ]


def regression_metrics(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute `error_aggregates` and any `extra_aggs` per group, ignoring rows missing either value."""
    # Block predicate pushdown, which would make the null filter evaluate the model a second time.
    valid_df = with_columns_no_pushdown(
        df, {"_predicted": F.col(predicted_col)}
    ).dropna(subset=[actual_col, "_predicted"])
    return valid_df.groupBy(*by).agg(
        *error_aggregates(actual_col, "_predicted"), *extra_aggs
    )


def metrics_by_decile(
    df: DataFrame, actual_col: str, predicted_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics per `decile` of the actual value, with its range `actual_min` to `actual_max`.

    A row's decile is based on the fraction of rows strictly below it, so ties share a decile.
    This requires only nine boundaries per group rather than a rank for every row.
    """

    def get_boundary_positions(n: Column) -> list[Column]:
        return [F.call_function("div", n * i + 9, F.lit(10)) - 1 for i in range(1, 10)]

    upper_bounds = (
        order_statistics(df, actual_col, get_boundary_positions, by)
        .groupBy(*by)
        .agg(F.collect_list("value").alias("_tops"))
    )
    decile = sum(
        ((F.col(actual_col) > F.get("_tops", i)).cast("int") for i in range(9)),
        F.lit(1),
    )
    binned_df = join_summary(df, build_lookup_table(upper_bounds), by).withColumn(
        "decile", decile
    )
    range_aggs = [
        F.min(actual_col).alias("actual_min"),
        F.max(actual_col).alias("actual_max"),
    ]
    return regression_metrics(
        binned_df, actual_col, predicted_col, [*by, "decile"], range_aggs
    )


def check_success_criteria(
    metrics_df: DataFrame,
    by: Sequence[str] = (),
    criteria: SuccessCriteria = DEFAULT_SUCCESS_CRITERIA,
) -> DataFrame:
    """Return one row per group and criterion, with `target`, `value`, `passed` and the overall `accepted` flag."""
    check_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            "n",
            F.lit(float(target)).alias("target"),
            F.col(metric).alias("value"),
            passed.alias("passed"),
        )
        for metric, (target, passed) in criteria.checks().items()
    ]
    return metrics_df.select(
        *by, F.inline(F.array(*check_structs)), criteria.met().alias("accepted")
    )


def format_headline_metrics(
    metrics_df: DataFrame, currency: str, by: Sequence[str] = ()
) -> DataFrame:
    """Format metrics as rounded text for non-technical readers."""
    currency_format = {"thousands": ",", "unit": f" {currency}"}
    return metrics_df.select(
        *by,
        format_number(F.col("mape"), decimals=1, unit="%").alias("error_share"),
        format_number(100 * F.col("r2"), unit="%").alias("fit"),
        format_number(F.col("n"), thousands=" ").alias("tested"),
        format_number(F.col("rmse"), **currency_format).alias("rmse_text"),
        format_number(F.col("mae"), **currency_format).alias("mae_text"),
    )
