"""Transformations for the three crawl feeds: search result cards, detail pages and page attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatworth.functions.missing import nan_to_null
from flatworth.functions.text import strict_decimal
from flatworth.operators.lookup import build_lookup_table
from flatworth.operators.merging import get_latest_per_key
from flatworth.runtime import checkpoint

# Maps attribute names in a detail page's property table to output columns.
ATTRIBUTES = {
    "Kateqoriya": "category",
    "Sahə": "area_text",
    "Mərtəbə": "floor_text",
    "Otaq sayı": "rooms",
    "Təmir": "repair_state",
    "Çıxarış": "deed_state",
    "İpoteka": "mortgage_state",
    "Torpaq sahəsi": "land_text",
}
CARD_COLUMNS = ("price", "location", "vip", "featured")
PAGE_COLUMNS = ("total_price", "lat", "lng", "views", "owner_title")
CARD_TEXT_COLUMNS = ("estate_rel_url",)
PAGE_TEXT_COLUMNS = ("owner_name", "shop_name", "description")


def join_crawl_feeds(
    cards: DataFrame, pages: DataFrame, attributes: DataFrame, with_texts: bool = False
) -> DataFrame:
    """Join each listing's latest card and page into one wide row, dropping listings that lack either.

    Each feed is reduced to one row per key first, so frequently scraped listings cannot skew
    the joins. Set `with_texts` to include the text columns that cleaning does not use.
    """
    card_cols = CARD_COLUMNS + CARD_TEXT_COLUMNS * with_texts
    page_cols = PAGE_COLUMNS + PAGE_TEXT_COLUMNS * with_texts
    latest_cards = get_latest_per_key(
        cards.select(
            "estate_id", "card_id", F.col("scraped_at").alias("card_at"), *card_cols
        ),
        "estate_id",
        ["card_at", "card_id"],
    )
    latest_pages = get_latest_per_key(
        pages.select(
            "estate_id", "details_id", F.col("scraped_at").alias("page_at"), *page_cols
        ),
        "estate_id",
        ["page_at", "details_id"],
    )
    joined = latest_cards.join(latest_pages, "estate_id").join(
        _pivot_page_attributes(attributes), "details_id", "left"
    )
    scraped_at = F.greatest("card_at", "page_at").alias("scraped_at")
    return nan_to_null(
        joined.select(
            "estate_id",
            "card_id",
            "details_id",
            scraped_at,
            *card_cols,
            *page_cols,
            *ATTRIBUTES.values(),
        )
    )


def gaps(cards: DataFrame, pages: DataFrame, attributes: DataFrame) -> DataFrame:
    """Report the records `join_crawl_feeds` cannot match, as `problem`, `estate_id` or `details_id`, and `n_rows`."""

    def count_rows_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        tagged = left.select(key, F.lit(True).alias("is_left")).union(
            right.select(key, F.lit(False))
        )
        counts = tagged.groupBy(key).agg(
            F.count("*").alias("n_rows"), F.count_if("is_left").alias("n_left")
        )
        return counts.withColumns(
            {
                "left_only": F.col("n_left") == F.col("n_rows"),
                "right_only": F.col("n_left") == 0,
            }
        )

    listing_counts = count_rows_by_key(cards, pages, "estate_id").withColumn(
        "problem",
        F.when(F.col("estate_id").isNull(), "page_without_listing")
        .when(F.col("left_only"), "listing_without_page")
        .when(F.col("right_only"), "listing_without_card"),
    )
    attribute_counts = count_rows_by_key(attributes, pages, "details_id").withColumn(
        "problem", F.when(F.col("left_only"), "lines_without_page")
    )
    return (
        listing_counts.unionByName(attribute_counts, allowMissingColumns=True)
        .filter(F.col("problem").isNotNull())
        .select("problem", "estate_id", "details_id", "n_rows")
    )


def to_source_rows(raw: DataFrame) -> DataFrame:
    """Add the `source` and `source_id` key columns to raw export rows for use in `upsert_listings`."""
    return raw.withColumns({"source": F.lit("raw"), "source_id": F.col("row_id")})


def upsert_listings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert joined crawl rows. Each replaces all existing rows of its listing, but only if it is strictly newer.

    The result has the columns of `existing`, so it can be the target of the next upsert. Inserted
    rows get negative row ids, so existing rows keep their ids and their train/test split assignment.
    """
    estate_id = F.col("estate_id")
    last_seen = existing.groupBy("estate_id").agg(
        F.max("scraped_at").alias("last_seen")
    )
    is_newer = F.col("last_seen").isNull() | (F.col("scraped_at") > F.col("last_seen"))
    updates = checkpoint(incoming.join(last_seen, "estate_id", "left").filter(is_newer))
    # Exclude null join keys: they never match and would all land in one task, skewing the join.
    unchanged = existing.filter(estate_id.isNotNull()).join(
        build_lookup_table(updates.select("estate_id")), "estate_id", "left_anti"
    )
    details_id = F.col("details_id")
    added = updates.withColumns(
        {
            "source": F.lit("crawl"),
            "source_id": details_id,
            "row_id": F.bitwise_not(details_id),
        }
    )
    merged = (
        existing.filter(estate_id.isNull())
        .unionByName(unchanged)
        .unionByName(added, allowMissingColumns=True)
    )
    return merged.select(*existing.columns)


def get_latest_prices(snapshots: DataFrame, tie_breaker: str) -> DataFrame:
    """Return each listing's `price` and `scraped_at` from its latest record that has both."""
    prices = snapshots.select("estate_id", "price", "scraped_at", tie_breaker).dropna()
    return get_latest_per_key(prices, "estate_id", ["scraped_at", tie_breaker]).drop(
        tie_breaker
    )


def _pivot_page_attributes(attributes: DataFrame) -> DataFrame:
    """Pivot to one row per page. Duplicate attributes resolve to the maximum value, so row order does not matter."""
    attr_name = F.col("attr_name")
    agg_exprs = [
        F.max(F.when(attr_name == label, F.col("attr_value"))).alias(c)
        for label, c in ATTRIBUTES.items()
    ]
    pivoted = (
        attributes.filter(attr_name.isin(*ATTRIBUTES))
        .groupBy("details_id")
        .agg(*agg_exprs)
    )
    return pivoted.withColumn("rooms", strict_decimal(F.col("rooms"), signed=False))
