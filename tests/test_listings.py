"""Test the listing cleaning, crawl and valuation rules on synthetic data."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from flatworth.listings import crawl
from flatworth.listings.cleaning import POLICY, cleaning
from flatworth.listings.valuation import (
    check_requests,
    create_listings_df,
    with_price_gap,
)
from flatworth.plans.cleaning import CLEANING_LOG, publish_clean_table
from flatworth.plans.refresh import upsert_listing_prices
from flatworth.runtime import create_local_table
from flatworth.sources.tables import SchemaError
from tests.support import APARTMENT, NAN, build_arrow_table, collect_row_set

LISTING = {
    "category": "Yeni tikili",
    "area_text": "100 m²",
    "floor_text": "5 / 12",
    "rooms": 3.0,
    "price": 200_000.0,
    "lat": 40.4,
    "lng": 49.8,
    "location": "Centre",
}


def table(spark, name, rows):
    return spark.createDataFrame(build_arrow_table(name, rows))


def listings(spark, row_overrides):
    return table(
        spark,
        "raw_listings",
        [
            LISTING | {"row_id": i} | overrides
            for i, overrides in enumerate(row_overrides)
        ],
    )


def day(day_of_month):
    return datetime(2025, 1, day_of_month, tzinfo=UTC)


def test_rejected_rows_record_first_violated_rule(spark):
    cases = [
        ({}, None),
        (
            {
                "area_text": "15 m²",
                "price": 30_000.0,
                "rooms": 1.0,
                "floor_text": "12/12",
            },
            None,
        ),
        ({"rooms": 8.0, "location": "Edge"}, None),
        ({"category": None, "price": None}, "out_of_scope"),
        ({"category": "yeni tikili"}, "out_of_scope"),
        ({"lat": NAN, "rooms": 20.0}, "missing"),
        ({"area_text": "1.2.3"}, "missing"),
        ({"floor_text": "12 / 5", "area_text": "1 m²"}, "floor"),
        ({"area_text": "500.1 m²"}, "area"),
        ({"rooms": 0.5}, "rooms"),
        ({"price": 0.0}, "ratio_low"),
        ({"price": 2e9}, "ratio_high"),
        ({"area_text": "500 m²", "price": 1e6}, "price_high"),
    ]
    with cleaning(
        listings(spark, [overrides for overrides, _ in cases]),
        replace(POLICY, min_district_rows=2),
    ) as run:
        rejected = collect_row_set(run.rejected().select("row_id", "reason"))
        assert rejected == {
            (i, reason) for i, (_, reason) in enumerate(cases) if reason
        }
        assert collect_row_set(run.apartments().select("row_id", "district")) == {
            (0, "Centre"),
            (1, "Centre"),
            (2, "Digər"),
        }
        assert [
            step.rows_out for step in run.funnel().orderBy("step_no").collect()
        ] == [11, 9, 6, 4, 3]


def test_cleaning_log_records_row_and_null_counts(spark, store):
    publish_clean_table(
        store, listings(spark, [{}, {"views": 3}, {"category": "Torpaq"}])
    )
    last_step = store.read(CLEANING_LOG).filter("step_no = 5").first()
    assert (
        last_step.raw_rows,
        last_step.rows_out,
        last_step.final_rows,
        last_step.final_columns,
    ) == (3, 2, 2, 17)
    assert {name: n for name, n in last_step.nulls_left.items() if n} == {"views": 1}


def test_cleaning_raises_on_missing_columns(spark, store):
    with pytest.raises(SchemaError, match="floor_text"):
        publish_clean_table(store, listings(spark, [{}]).drop("floor_text"))


def test_crawl_feed_join_uses_latest_records(spark):
    cards = [
        (1, 10, day(2), 5.0),
        (2, 10, day(2), NAN),
        (3, 10, day(1), 7.0),
        (4, 11, day(1), 8.0),
    ]
    pages = [
        (100, 10, day(1)),
        (101, 10, day(3)),
        (102, 12, day(1)),
        (103, None, day(1)),
    ]
    area, rooms = "Sahə", "Otaq sayı"
    attributes = [
        (100, area, "9"),
        (101, rooms, "2"),
        (101, rooms, "10"),
        (101, None, "x"),
        (999, area, "1"),
    ]
    feeds = [
        table(spark, name, [dict(zip(columns, row)) for row in rows])
        for name, columns, rows in (
            ("crawl_cards", ("card_id", "estate_id", "scraped_at", "price"), cards),
            ("crawl_details", ("details_id", "estate_id", "scraped_at"), pages),
            ("crawl_attributes", ("details_id", "attr_name", "attr_value"), attributes),
        )
    ]
    joined_df = crawl.join_crawl_feeds(*feeds).select(
        "estate_id", "card_id", "details_id", "price", "area_text", "rooms"
    )
    assert collect_row_set(joined_df) == {(10, 2, 101, None, None, 2.0)}
    assert collect_row_set(crawl.gaps(*feeds)) == {
        ("listing_without_page", 11, None, 1),
        ("listing_without_card", 12, None, 1),
        ("page_without_listing", None, None, 1),
        ("lines_without_page", None, 999, 1),
    }


def test_crawl_upsert_is_idempotent(spark):
    scrapes = [(10, day(1)), (10, None), (11, day(1)), (11, day(2)), (None, day(1))]
    existing_df = crawl.to_source_rows(
        listings(spark, [{"estate_id": key, "scraped_at": ts} for key, ts in scrapes])
    )
    pages = [(key, key * 10, day(2)) for key in (10, 11, 12)]
    crawled_df = create_local_table(
        spark, pages, "estate_id bigint, details_id bigint, scraped_at timestamp"
    )
    upserted_df = crawl.upsert_listings(existing_df, crawled_df)
    expected = {("crawl", 100), ("crawl", 120), ("raw", 2), ("raw", 3), ("raw", 4)}
    assert collect_row_set(upserted_df.select("source", "source_id")) == expected
    assert collect_row_set(
        crawl.upsert_listings(upserted_df, crawled_df)
    ) == collect_row_set(upserted_df)


def test_price_upsert_is_idempotent(spark, small_dir, store):
    first_df, second_df = (
        upsert_listing_prices(spark, small_dir, store.root) for _ in range(2)
    )
    assert collect_row_set(first_df.drop("action", "old_price")) == collect_row_set(
        second_df.drop("action", "old_price")
    )
    assert collect_row_set(second_df.select("action").distinct()) == {
        ("stale",),
        ("untouched",),
    }


def test_request_validation_reports_missing_and_invalid_fields(spark):
    cases = [
        ({"views": None, "district": "Elsewhere"}, (["views"], [], True, True)),
        (
            {"lat": NAN, "district": None, "total_floors": None},
            (["total_floors", "lat", "district"], [], False, False),
        ),
        (
            {"area_m2": 0, "floor": 13, "is_vip": -1},
            ([], ["area_m2", "floor", "is_vip"], False, False),
        ),
    ]
    requests_df = create_listings_df(
        spark, [APARTMENT | overrides for overrides, _ in cases]
    ).coalesce(1)
    validated_df = check_requests(
        requests_df,
        create_local_table(spark, [(APARTMENT["district"],)], "district string"),
    )
    actual = validated_df.select(
        "missing", "out_of_range", "unknown_district", "valid"
    ).collect()
    assert sorted(actual) == sorted(expected for _, expected in cases)
    with pytest.raises(SchemaError, match="lacks rooms"):
        create_listings_df(spark, [{"area_m2": 50}])


def test_fair_price_margin_is_inclusive(spark):
    rows = [(price, 100.0, 0.25) for price in (74.0, 75.0, 125.0, 126.0)] + [
        (1.0, -5.0, 0.25),
        (2.0, 100.0, None),
    ]
    result_df = with_price_gap(
        create_local_table(spark, rows, "asked double, estimate double, margin double"),
        "asked",
    )
    assert [row.verdict for row in result_df.orderBy("asked").collect()] == [
        None,
        None,
        "low",
        "fair",
        "fair",
        "high",
    ]
