"""Missing-value handling. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    Spark sorts NaN above all numbers and propagates it through sums, whereas nulls are skipped.
    """
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )
