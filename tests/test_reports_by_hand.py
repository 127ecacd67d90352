"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import UTC, date, datetime

import pytest

from flatworth.listings.cleaning import CleaningPolicy
from flatworth.listings.terms import NEW_BUILDING, OLD_BUILDING, OTHER_DISTRICT
from flatworth.plans import audit, cleaning, market, monitoring
from tests.support import (
    APARTMENT,
    NAN,
    append_parquet_file,
    build_arrow_table,
    collect_row_set,
)


def collect_rounded_rows(df):
    return {
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in collect_row_set(df)
    }


def month_start(month):
    return datetime(2025, month, 1, tzinfo=UTC)


def append_rows(data_dir, name, columns, rows, **shared):
    append_parquet_file(
        data_dir,
        name,
        build_arrow_table(
            name,
            [shared | dict(zip(columns.split(), row, strict=True)) for row in rows],
        ),
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("by_hand")
    listings = [
        (1, NEW_BUILDING, "A", 10, 10, "yes", "var"),
        (2, NEW_BUILDING, "A", 10, 12, None, "var"),
        (3, OLD_BUILDING, "B", NAN, 9, None, "yoxdur"),
        (4, "Torpaq", "B", 7, None, None, None),
        (5, None, None, None, NAN, None, None),
    ]
    append_rows(
        path,
        "raw_listings",
        "row_id category location price total_price repair repair_state",
        listings,
    )
    apartments = [
        (1, 0.011, "B", 100),
        (2, 0.019, "A", 300),
        (3, 0.015, "C", 1100),
        (4, -0.001, "C", 700),
    ]
    append_rows(
        path,
        "apartments",
        "row_id lat district price",
        apartments,
        **APARTMENT | {"area_m2": 100, "lng": 0.025}
    )
    estimates = [
        (1, month_start(1), "A", 90, 100),
        (2, month_start(3), "A", 330, 300),
        *[(3, month_start(4), None, 100, 200)] * 2,
        (4, month_start(7), None, 130, 100),
        (5, month_start(7), "A", 200, None),
    ]
    append_rows(
        path,
        "estimate_log",
        "estimate_id served_at district estimate price",
        estimates,
        model_version="v",
    )
    return str(path)


def test_category_scope_share(spark, folder):
    expected = {
        (NEW_BUILDING, 2, 40, True, 60, 1),
        (OLD_BUILDING, 1, 20, True, 60, 2),
        ("Torpaq", 1, 20, False, 60, 3),
    }
    assert collect_rounded_rows(audit.category_scope_share(spark, folder)) == expected


def test_redundant_flag_crosstab(spark, folder):
    assert collect_rounded_rows(
        audit.redundant_flag_crosstab(spark, folder)
        .filter("pair = 'repair'")
        .drop("pair")
    ) == {
        ("yes", "var", 1, True, 80),
        (None, "var", 1, False, 80),
        (None, "yoxdur", 1, True, 80),
        (None, None, 2, True, 80),
    }


def test_price_mismatches(spark, folder):
    result_df = audit.price_mismatches(spark, folder).select(
        "row_id", "difference", "kind"
    )
    assert collect_row_set(result_df) == {
        (2, 2, "different"),
        (3, None, "price_missing"),
        (4, None, "total_missing"),
    }


def test_missing_prices_by_category(spark, folder):
    result_df = (
        audit.missingness_by_category(spark, folder)
        .filter("column_name = 'price'")
        .drop("column_name")
    )
    assert collect_rounded_rows(result_df) == {
        (NEW_BUILDING, 2, 0, 0, False),
        (OLD_BUILDING, 1, 1, 100, True),
        ("Torpaq", 1, 0, 0, False),
        (None, 1, 1, 100, True),
    }


def test_collapses_rare_locations(spark, folder):
    result_df = cleaning.fold_rare_locations(
        spark, folder, CleaningPolicy(min_district_rows=2)
    )
    assert collect_row_set(result_df) == {
        ("A", 2, True, "A", 2, 2),
        ("B", 1, False, OTHER_DISTRICT, 1, 2),
    }


def test_price_map(spark, folder):
    assert collect_rounded_rows(market.price_map_grid(spark, folder)) == {
        (1, 2, 3, 5, 3, 0.6, "A"),
        (-1, 2, 1, 7, 7, 1.4, "C"),
    }


def test_errors_by_district(spark, folder):
    assert collect_rounded_rows(monitoring.error_by_district(spark, folder)) == {
        ("v", "A", 2, 22.3607, 20, 0.95, 10, 100, True, 2),
        ("v", None, 2, 73.8241, 65, -1.18, 40, 0, False, 1),
    }


def test_only_the_first_failing_quarter_raises_an_alert(spark, folder):
    assert collect_rounded_rows(monitoring.retrain_alerts(spark, folder)) == {
        ("v", date(2025, 1, 1), 2, 0.95, 10, 0.9524, False, False),
        ("v", date(2025, 4, 1), 1, None, 50, 2, True, True),
        ("v", date(2025, 7, 1), 1, None, 30, 0.7692, True, False),
    }


def test_price_bands(spark, folder):
    assert collect_rounded_rows(
        monitoring.estimate_price_bands(spark, folder).drop("model_version", "estimate")
    ) == {
        (1, 0.25, 67.5, 112.5, "fair"),
        (2, 0.25, 247.5, 412.5, "fair"),
        (3, 0.25, 75, 125, "high"),
        (4, 0.25, 97.5, 162.5, "fair"),
        (5, 0.25, 150, 250, None),
    }


def test_price_growth_requires_consecutive_quarters(spark, tmp_path):
    # Duplicate the minimum and maximum prices so that outlier trimming keeps every row.
    prices = [
        (1, 1000),
        (2, 1000),
        (3, 1600),
        (4, 1100),
        (6, 1300),
        (10, 2000),
        (12, 2000),
    ]
    base_listing = {
        "category": NEW_BUILDING,
        "area_text": "100 m²",
        "floor_text": "1 / 2",
        "rooms": 2,
        "lat": 0,
        "lng": 0,
    }
    rows = [(month, month_start(month), price) for month, price in prices]
    append_rows(
        tmp_path,
        "raw_listings",
        "row_id scraped_at price",
        rows,
        location="A",
        **base_listing
    )
    assert collect_rounded_rows(
        market.quarterly_price_trend(spark, str(tmp_path)).drop("district")
    ) == {
        (date(2025, 1, 1), 3, 10, None),
        (date(2025, 4, 1), 2, 12, 1.2),
        (date(2025, 10, 1), 2, 20, None),
    }
