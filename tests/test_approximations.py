"""Check that approximate quantiles and distinct counts stay within their error bounds."""

import pytest

from flatworth.plans import audit, cleaning
from tests.support import read_pandas

RANK_ERROR = 0.001


def assert_near_rank(values, estimate, probability):
    n = len(values)
    assert (values < estimate).sum() <= (probability + RANK_ERROR) * n + 1
    assert (values <= estimate).sum() >= (probability - RANK_ERROR) * n - 1


def test_price_quantiles(spark, large_dir):
    raw = read_pandas(large_dir, "raw_listings").dropna(subset="price")
    quantiles = audit.approx_price_quantiles(spark, large_dir).collect()
    assert len(quantiles) == 6 * raw.category.nunique(dropna=False)
    for row in quantiles:
        prices = raw.price[
            (
                raw.category.isna()
                if row.category is None
                else raw.category == row.category
            )
        ]
        assert row.n == len(prices)
        assert_near_rank(prices, row.value, row.per_mille / 1000)


def test_outlier_trim(spark, large_dir):
    result = cleaning.approx_outlier_trim(spark, large_dir).toPandas()
    price_per_m2 = result.price / result.area_m2
    bounds = result.iloc[0]
    in_bounds = price_per_m2.between(bounds.ratio_low, bounds.ratio_high)
    assert_near_rank(price_per_m2, bounds.ratio_low, 0.01)
    assert_near_rank(price_per_m2, bounds.ratio_high, 0.99)
    assert_near_rank(result.price[in_bounds], bounds.price_high, 0.995)
    assert (result.kept == (in_bounds & (result.price <= bounds.price_high))).all()


def test_distinct_counts(spark, large_dir):
    raw = read_pandas(large_dir, "raw_listings")
    actual = (
        audit.approx_distinct_counts(spark, large_dir)
        .toPandas()
        .set_index("column_name")
    )
    assert actual.n_present.to_dict() == raw.count().to_dict()
    assert actual.approx_distinct.to_dict() == pytest.approx(
        raw.nunique().to_dict(), rel=0.05, abs=2
    )
