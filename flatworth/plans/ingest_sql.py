"""Independent DuckDB reference queries for validating the Spark jobs in `ingest.py`."""

from flatworth.plans.cleaning_sql import (
    CLEAN_COLUMNS,
    cleaning_ctes_sql,
    nan_to_null_sql,
)
from flatworth.sources.export import HEADER, parse_header

CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
IS_NUMBER = {
    "bigint": "regexp_full_match(texts[{0}], '-?[0-9]+') AND try_cast(texts[{0}] AS BIGINT) IS NOT NULL",
    "double": "regexp_full_match(texts[{0}], '-?[0-9]+([.][0-9]+)?')",
}
HAS_BAD_NUMBER = " OR ".join(
    f"(texts[{i}] IS NOT NULL AND NOT ({IS_NUMBER[field.type].format(i)}))"
    for i, field in enumerate(parse_header(HEADER), start=1)
    if field.type in IS_NUMBER
)
TYPED_FIELDS = ", ".join(
    f"if(status = 'ok', try_cast(texts[{i}] AS {field.type}), NULL) AS {field.column}"
    for i, field in enumerate(parse_header(HEADER), start=1)
)

TYPED_RECORDS_CTES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(record, '{CSV_FIELD}(?:,{CSV_FIELD}){{16}}') THEN [
        if(text IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, text)
        FOR text IN [
            if(part LIKE '"%', replace(part[2:-2], '""', '"'), part)
            FOR part IN regexp_extract_all(record || ',', '({CSV_FIELD}),', 1)]] END AS texts
    FROM export_records),
classified AS (
    SELECT *, CASE WHEN record = '{HEADER}' THEN 'header' WHEN texts IS NULL THEN 'malformed'
        WHEN {HAS_BAD_NUMBER} THEN 'bad_number' ELSE 'ok' END AS status
    FROM split),
typed AS (SELECT record_id, file_name, status, {TYPED_FIELDS} FROM classified)
"""

INGEST_EXPORT = (
    f"WITH {TYPED_RECORDS_CTES} SELECT * FROM typed WHERE status <> 'header'"
)

CLEAN_EXPORT = f"""
WITH {TYPED_RECORDS_CTES},
good AS (SELECT * FROM typed WHERE status = 'ok')
SELECT record_id AS row_id, {CLEAN_COLUMNS} FROM (WITH {cleaning_ctes_sql("good")} SELECT * FROM clean)
"""

INFER_EXPORT_SCHEMA = f"""
WITH {TYPED_RECORDS_CTES}
SELECT position::INT AS position, string_split('{HEADER}', ',')[position] AS field,
    count(*) - count(text) AS n_missing,
    count(*) FILTER (regexp_full_match(text, '-?[0-9]+')) AS n_integer,
    count(*) FILTER (regexp_full_match(text, '-?[0-9]+[.][0-9]+')) AS n_decimal,
    count(text) - n_integer - n_decimal AS n_text,
    CASE WHEN n_text > 0 OR count(text) = 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
        ELSE 'bigint' END AS inferred_type
FROM (
    SELECT unnest(texts) AS text, generate_subscripts(texts, 1) AS position
    FROM classified WHERE status IN ('ok', 'bad_number'))
GROUP BY position
"""

EXPORT_ROUND_TRIP = f"""
SELECT row_id, estate_id, scraped_at, nullif(category, '') AS category, nullif(area_text, '') AS area_text,
    nullif(floor_text, '') AS floor_text, {nan_to_null_sql("rooms", "price", "lat", "lng")},
    nullif(location, '') AS location, nullif(shop_name, '') AS shop_name, views,
    nullif(description, '') AS description
FROM raw_listings
"""
