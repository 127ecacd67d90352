"""DuckDB SQL implementations of the `refresh.py` jobs that need no model, used to validate the Spark results."""

from flatworth.plans.cleaning_sql import (
    CLEAN_COLUMNS,
    cleaning_ctes_sql,
    nan_to_null_sql,
)


def latest_per_listing_sql(source: str, tie_breaker: str) -> str:
    """Build a subquery that selects the latest row for each listing in `source`."""
    return f"""(
    SELECT * FROM {source}
    QUALIFY row_number() OVER (PARTITION BY estate_id ORDER BY scraped_at DESC, {tie_breaker} DESC) = 1)
    """


ASSEMBLE_CRAWL = f"""
WITH lines AS (
    SELECT details_id, map(list(attr_name), list(winner)) AS line
    FROM (
        SELECT details_id, attr_name, max(attr_value) AS winner
        FROM crawl_attributes WHERE attr_name IS NOT NULL GROUP BY ALL)
    GROUP BY details_id)
SELECT estate_id, card_id, details_id, greatest(card.scraped_at, page.scraped_at) AS scraped_at,
    {nan_to_null_sql("price")}, location, vip, featured, {nan_to_null_sql("total_price", "lat", "lng")}, views, owner_title,
    line['Kateqoriya'] AS category, line['Sahə'] AS area_text, line['Mərtəbə'] AS floor_text,
    if(regexp_full_match(line['Otaq sayı'], '[0-9]+([.][0-9]+)?'), line['Otaq sayı'], NULL)::DOUBLE AS rooms,
    line['Təmir'] AS repair_state, line['Çıxarış'] AS deed_state, line['İpoteka'] AS mortgage_state,
    line['Torpaq sahəsi'] AS land_text
FROM {latest_per_listing_sql("crawl_cards", "card_id")} card
JOIN {latest_per_listing_sql("crawl_details", "details_id")} page USING (estate_id)
LEFT JOIN lines USING (details_id)
"""

IS_VALID_PRICE_RECORD = (
    "estate_id IS NOT NULL AND scraped_at IS NOT NULL AND NOT isnan(price)"
)

UPSERT_LISTING_PRICES = f"""
SELECT estate_id, if(applies, new_price, old_price) AS price, if(applies, new_time, old_time) AS scraped_at,
    action, old_price
FROM (
    SELECT estate_id, known.price AS old_price, known.scraped_at AS old_time,
        card.price AS new_price, card.scraped_at AS new_time,
        CASE WHEN old_time IS NULL THEN 'inserted' WHEN new_time IS NULL THEN 'untouched'
            WHEN new_time > old_time THEN 'updated' ELSE 'stale' END AS action,
        action IN ('inserted', 'updated') AS applies
    FROM {latest_per_listing_sql(f"raw_listings WHERE {IS_VALID_PRICE_RECORD}", "row_id")} known
    FULL JOIN {latest_per_listing_sql(f"crawl_cards WHERE {IS_VALID_PRICE_RECORD}", "card_id")} card USING (estate_id))
"""

REFRESH_CLEAN_TABLE = f"""
WITH added AS (
    SELECT * FROM ({ASSEMBLE_CRAWL}) crawl
    WHERE NOT EXISTS (
        SELECT 1 FROM raw_listings r WHERE r.estate_id = crawl.estate_id AND r.scraped_at >= crawl.scraped_at)),
merged AS (
    SELECT 'raw' AS source, row_id AS source_id, * FROM raw_listings ANTI JOIN added USING (estate_id)
    UNION ALL BY NAME SELECT 'crawl' AS source, details_id AS source_id, * FROM added),
{cleaning_ctes_sql("merged")}
SELECT source, source_id, {CLEAN_COLUMNS} FROM clean
"""
