"""DuckDB reference queries for validating the final output of the streams in `listings.py`."""

from flatworth.plans.cleaning_sql import CLEAN_COLUMNS, CLEANING_CTES, nan_to_null_sql
from flatworth.plans.ingest_sql import TYPED_RECORDS_CTES

STREAM_INGEST_EXPORT = f"""
WITH {TYPED_RECORDS_CTES}
SELECT file_name, count(*) FILTER (status = 'header') AS n_header, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status = 'bad_number') AS n_bad_number,
    coalesce(sum(price), 0) AS price_sum
FROM typed GROUP BY file_name
"""

STREAM_CLEAN_LISTINGS = f"""
WITH {CLEANING_CTES}
SELECT row_id, {CLEAN_COLUMNS}
FROM (SELECT *, if(location IN (SELECT district FROM apartments), location, 'Digər') AS district FROM checked)
WHERE fault IS NULL
    AND price_per_m2 >= (SELECT min(price / area_m2) FROM apartments)
    AND price_per_m2 <= (SELECT max(price / area_m2) FROM apartments)
    AND price <= (SELECT max(price) FROM apartments)
"""

STREAM_LATEST_CARDS = f"""
SELECT estate_id, card_id, scraped_at, price, location, min(scraped_at) OVER listing AS first_seen,
    min(price) OVER listing AS price_min, max(price) OVER listing AS price_max
FROM (SELECT * REPLACE ({nan_to_null_sql("price")}) FROM crawl_cards)
WINDOW listing AS (PARTITION BY estate_id)
QUALIFY row_number() OVER (listing ORDER BY scraped_at DESC, card_id DESC) = 1
"""
