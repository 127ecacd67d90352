"""Tests for the outputs that jobs persist, including after repeated runs."""

from pathlib import Path

import pyarrow.compute as pc
import pytest

from flatworth.functions.missing import nan_to_null
from flatworth.plans import cleaning, refresh, scoring
from flatworth.sources.tables import read_table
from flatworth.streaming import listings
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    read_arrow,
    read_pandas,
    run_sql,
    read_reference_sql,
    collect_row_set,
)


def test_refresh_accumulates_crawls_and_is_idempotent(
    spark, small_dir, tmp_path, store
):
    for parity in (0, 1):
        for table_name in (
            "raw_listings",
            "crawl_cards",
            "crawl_details",
            "crawl_attributes",
        ):
            table = read_arrow(small_dir, table_name)
            input_table = (
                table.filter(pc.bit_wise_and(pc.field("estate_id"), 1) == parity)
                if table_name == "crawl_cards"
                else table
            )
            append_parquet_file(tmp_path / str(parity), table_name, input_table)
    crawl_dirs = (str(tmp_path / parity) for parity in "010")
    initial, combined, replayed = (
        refresh.refresh_clean_table(spark, crawl_dir, store.root).toArrow()
        for crawl_dir in crawl_dirs
    )

    assert (
        0
        < initial["source"].to_pylist().count("crawl")
        < combined["source"].to_pylist().count("crawl")
    )
    assert_same_rows(combined, refresh.refresh_clean_table(spark, small_dir).toArrow())
    assert_same_rows(replayed, combined)
    merged_df = store.read("merged_listings")
    assert (
        merged_df.drop("source", "source_id").dtypes
        == read_table(spark, small_dir, "raw_listings").dtypes
    )
    assert not merged_df.where("source = 'crawl' AND description IS NOT NULL").isEmpty()


def test_upsert_cards_rewrites_only_affected_partitions(spark, small_dir, store):
    cards_df = read_table(spark, small_dir, "crawl_cards")
    seen_ids = set()
    single_listing_filter = f"estate_id = {cards_df.first().estate_id}"
    for batch_df in map(
        cards_df.where,
        ["card_id % 2 = 1", "card_id % 2 = 0", "false", *[single_listing_filter] * 3],
    ):
        listings.upsert_cards(store, batch_df, parts=4)
        seen_ids |= collect_row_set(batch_df.select("estate_id").distinct())
        assert (
            collect_row_set(store.read("latest_cards").select("estate_id")) == seen_ids
        )

    assert_same_rows(
        store.read("latest_cards").toArrow(),
        run_sql(read_reference_sql(listings.stream_latest_cards), small_dir),
    )
    assert len(list(Path(store.path("latest_cards")).glob("part=*"))) == 1
    assert len(list(Path(store.root, "latest_cards").glob("*/part=*"))) == 4 + 1
    assert len(store.superseded("latest_cards")) == 1


def test_stream_raises_when_source_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="crawl_cards"):
        listings.stream_latest_cards(spark, str(tmp_path))


def test_rejected_listings_are_stored_with_all_raw_columns(spark, small_dir, store):
    reasons_df = cleaning.rejected_listings(spark, small_dir, store.root)
    raw_df = nan_to_null(read_table(spark, small_dir, "raw_listings"))
    stored_df = store.read("rejected_listings")
    assert (
        stored_df.count() == reasons_df.count() > 0
        and stored_df.drop("reason").exceptAll(raw_df).isEmpty()
    )


def test_invalid_requests_are_stored(spark, small_dir, store):
    invalid_ids = collect_row_set(
        scoring.validate_requests(spark, small_dir, store.root)
        .where("NOT valid")
        .select("request_id")
    )
    assert (
        invalid_ids
        and collect_row_set(store.read("invalid_requests").select("request_id"))
        == invalid_ids
    )


def test_crawl_gaps_report_listings_missing_detail_page_or_card(
    spark, small_dir, store
):
    refresh.assemble_crawl(spark, small_dir, store.root)
    ids_by_problem = (
        store.read("crawl_gaps").toPandas().groupby("problem").estate_id.agg(set)
    )
    ids_with_card, ids_with_page = (
        set(read_pandas(small_dir, table_name).estate_id.dropna())
        for table_name in ("crawl_cards", "crawl_details")
    )
    assert (
        ids_by_problem["listing_without_page"],
        ids_by_problem["listing_without_card"],
    ) == (ids_with_card - ids_with_page, ids_with_page - ids_with_card)
