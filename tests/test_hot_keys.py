"""Check that adaptive query execution splits skewed joins. A synthetic hot key holds a third of the rows."""

import pytest

from flatworth.listings import crawl
from flatworth.operators.neighbours import nearest_neighbours
from flatworth.operators.ranking import with_count_below
from tests.support import find_plan_lines


@pytest.fixture(autouse=True)
def tiny_thresholds(setting, no_broadcasts):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")


@pytest.fixture
def crowded(spark):
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "xxhash64(id) AS row_id", "IF(id % 3 = 0, 1, id % 200) AS key"
    )


def has_skew_join(df):
    df.toArrow()
    return bool(find_plan_lines(df, "skew=true"))


def test_count_below_uses_skew_join_for_tied_prices(crowded):
    assert has_skew_join(with_count_below(crowded, "n_cheaper", "key"))


def test_nearest_neighbours_uses_skew_join_for_repeated_coordinates(spark, crowded):
    requests_df = crowded.selectExpr(
        "row_id AS request_id",
        "key % 2 AS rooms",
        "key / 100 AS lat",
        "key / 50 AS lng",
    )
    apartments_df = spark.range(12).selectExpr(
        "id", "id % 2 AS rooms", "id / 10 AS lat", "id / 10 AS lng"
    )
    assert has_skew_join(
        nearest_neighbours(requests_df, apartments_df, ["rooms"], "id", k=1)
    )


def test_upsert_uses_skew_join_for_frequently_scraped_listing(spark, crowded):
    existing_df = crawl.to_source_rows(
        crowded.selectExpr("row_id", "key AS estate_id", "timestamp(0) AS scraped_at")
    )
    crawled_df = spark.range(50).selectExpr(
        "id AS details_id", "id AS estate_id", "timestamp(1) AS scraped_at"
    )
    assert has_skew_join(crawl.upsert_listings(existing_df, crawled_df))
