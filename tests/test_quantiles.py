"""Test exact quantiles and ranks against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flatworth.operators.quantiles import (
    order_statistics,
    quantile_rows,
    quantile_values,
)
from flatworth.operators.ranking import with_count_below, with_rank
from flatworth.operators.trimming import with_quantile_bounds
from flatworth.runtime import create_local_table
from tests.support import NAN

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.995, 1]
RNG = np.random.default_rng(1)
GROUPS = {
    "wide": RNG.choice([-1, 1], 500) * 10 ** RNG.uniform(-300, 300, 500),
    "narrow": 40.4 + RNG.normal(0, 1e-9, 900),
    "hot": np.append(np.full(400, 100.0), RNG.normal(100, 0.01, 800)),
    "zeros": np.array([-0.0, 0.0, 0.0, 5e-324, -1.0]),
    "single": np.array([7.0]),
    None: np.arange(101.0),
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [
        (group, float(value)) for group, samples in GROUPS.items() for value in samples
    ]
    return create_local_table(
        spark,
        [*rows, ("hot", NAN), ("hot", None), ("missing", NAN)],
        "group string, x double",
    )


def assert_quantiles_match(df):
    actual = quantile_rows(df, "x", PROBABILITIES, ["group"]).collect()
    expected = {
        (group, p): np.quantile(samples, p)
        for group, samples in GROUPS.items()
        for p in PROBABILITIES
    }
    assert {(row.group, row.probability): row.value for row in actual} == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert all(row.n == len(GROUPS[row.group]) for row in actual)


def test_quantiles_match_numpy(values):
    assert_quantiles_match(values)


def test_quantiles_match_numpy_with_dense_buckets_and_no_broadcasts(
    values, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("flatworth.operators.quantiles.SUBCELLS", 16)
    assert_quantiles_match(values)


def test_quantiles_are_null_when_all_values_are_missing(values):
    missing_df = values.where("group = 'missing'")
    assert (
        quantile_values(missing_df, "x", [0.5])
        == quantile_values(missing_df, "x", [0.5], exact=False)
        == [None]
    )


def test_rejects_out_of_range_probabilities(values):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantile_rows(values, "x", [50])


def test_order_statistics_preserve_large_integer_precision(spark):
    df = spark.range(2**62, 2**62 + 50)
    actual = order_statistics(df, "id", lambda n: [F.lit(3), n - 1, n]).collect()
    assert {row.target: (row.value, row.next_value) for row in actual} == {
        0: (2**62 + 3, 2**62 + 4),
        1: (2**62 + 49, None),
    }


def test_trimming_keeps_all_rows_tied_at_quantile_bound(spark):
    df = create_local_table(
        spark, [(x,) for x in (1.0, 2.0, 2.0, 2.0, 9.0, None)], "x double"
    )
    assert [
        row.x
        for row in with_quantile_bounds(df, "x", 0.25, 0.75).where("kept").collect()
    ] == [2.0] * 3


def test_count_below_matches_pandas(values):
    actual = with_count_below(
        values.where(~F.isnan("x")), "below", "x", ["group"]
    ).toPandas()
    expected = actual.groupby("group", dropna=False).x.rank(method="min") - 1
    pd.testing.assert_series_equal(actual.below, expected, check_names=False)


def test_rank_matches_pandas_without_broadcasts(values, no_broadcasts, many_slices):
    actual = with_rank(
        values.dropna(subset="x"), "place", [F.desc("x")], ["group"]
    ).toPandas()
    assert (
        actual.place
        == actual.groupby("group", dropna=False).x.rank(method="min", ascending=False)
    ).all()
