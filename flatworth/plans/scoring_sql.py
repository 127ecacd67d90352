"""DuckDB SQL implementations of the `scoring.py` jobs that need no model, used to validate the Spark results."""

from flatworth.listings.terms import FEATURES, FLAGS
from flatworth.plans.cleaning_sql import nan_to_null_sql

VALIDATE_REQUESTS = f"""
WITH requests AS (
    SELECT DISTINCT * REPLACE ({nan_to_null_sql("area_m2", "rooms", "lat", "lng")}) FROM valuation_requests),
marked AS (
    SELECT request_id,
        [{", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in FEATURES)}] AS gaps,
        [if(area_m2 < 15 OR area_m2 > 500, 'area_m2', NULL), if(rooms < 1 OR rooms > 8, 'rooms', NULL),
            if(floor > total_floors, 'floor', NULL),
            {", ".join(f"if({name} NOT IN (0, 1), '{name}', NULL)" for name in FLAGS)}] AS excesses,
        district IS NOT NULL AND district NOT IN (SELECT district FROM apartments) AS unknown_district
    FROM requests)
SELECT *, out_of_range = [] AND (missing = [] OR missing = ['views']) AS valid
FROM (
    SELECT request_id, [name FOR name IN gaps IF name IS NOT NULL] AS missing,
        [name FOR name IN excesses IF name IS NOT NULL] AS out_of_range, unknown_district
    FROM marked)
"""
