"""Brute-force DuckDB reference queries for validating the Spark jobs in `market.py` on small tables."""

from flatworth.plans.cleaning_sql import CLEANING_CTES, nan_to_null_sql

PRICE_MAP_GRID = """
WITH placed AS (
    SELECT floor(lat * 100)::BIGINT AS lat_cell, floor(lng * 100)::BIGINT AS lng_cell, district,
        price / area_m2 AS ratio, count(*) OVER (PARTITION BY lat_cell, lng_cell, district) AS district_rows
    FROM apartments)
SELECT lat_cell, lng_cell, count(*) AS n, avg(ratio) AS mean_price_per_m2, median(ratio) AS median_price_per_m2,
    median(ratio) / (SELECT median(ratio) FROM placed) AS price_index,
    first(district ORDER BY district_rows DESC, district) AS main_district
FROM placed GROUP BY lat_cell, lng_cell
"""

QUARTERLY_PRICE_TREND = f"""
WITH {CLEANING_CTES},
medians AS (
    SELECT district, date_trunc('quarter', scraped_at AT TIME ZONE 'UTC')::DATE AS quarter, count(*) AS n,
        median(price_per_m2) AS median_price_per_m2
    FROM clean WHERE scraped_at IS NOT NULL GROUP BY ALL)
SELECT later.*, later.median_price_per_m2 / nullif(earlier.median_price_per_m2, 0) AS growth
FROM medians later
LEFT JOIN medians earlier ON earlier.district = later.district AND earlier.quarter + INTERVAL 3 MONTH = later.quarter
"""

MARKET_PRICE_POSITION = """
SELECT row_id, district, price_per_m2, count(*) OVER market AS market_rows,
    avg(price_per_m2) OVER market AS market_mean, price_per_m2 / market_mean AS price_ratio,
    rank() OVER (market ORDER BY price_per_m2) - 1 AS n_cheaper, 100 * n_cheaper / market_rows AS cheaper_pct
FROM (SELECT row_id, district, price / area_m2 AS price_per_m2 FROM apartments)
WINDOW market AS (PARTITION BY district)
"""

COMPARABLE_LISTINGS = f"""
WITH requests AS (
    SELECT DISTINCT request_id, district, {nan_to_null_sql("rooms", "lat", "lng", "area_m2")} FROM valuation_requests),
measured AS (
    SELECT request_id, row_id, a.price / a.area_m2 AS price_per_m2, r.area_m2 AS asked_area,
        2 * 6371 * asin(sqrt(least(1, greatest(0, pow(sin(radians(a.lat - r.lat) / 2), 2)
            + cos(radians(r.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lng - r.lng) / 2), 2))))) AS distance_km
    FROM requests r JOIN apartments a USING (district, rooms)
    WHERE r.lat IS NOT NULL AND r.lng IS NOT NULL)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY distance_km, row_id))::INT AS rank,
    row_id, distance_km, price_per_m2, if(asked_area > 0, price_per_m2 * asked_area, NULL) AS implied_price
FROM measured QUALIFY rank <= 5
"""
