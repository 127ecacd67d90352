"""DuckDB reference queries for `cleaning.py`, written independently to validate the Spark jobs."""

from flatworth.listings.terms import FEATURES, FLAGS

CLEAN_COLUMNS = ", ".join((*FEATURES, "price"))
IS_APARTMENT = "category IN ('Yeni tikili', 'Köhnə tikili')"
REQUIRED = (
    "price",
    "area_m2",
    "floor",
    "total_floors",
    "rooms",
    "lat",
    "lng",
    "location",
)


def nan_to_null_sql(*columns: str) -> str:
    """Build a select list that replaces NaN with null. DuckDB's `nullif` can miss NaN in Parquet files."""
    return ", ".join(
        f"if(isnan({column}), NULL, {column}) AS {column}" for column in columns
    )


def cleaning_ctes_sql(source: str) -> str:
    """Build the CTEs `parsed`, `checked`, `ratio_cuts`, `price_cut`, `judged` and `clean`."""
    floor_pattern = r"([0-9]+)[\t-\r\x{85}\p{Z}]*/[\t-\r\x{85}\p{Z}]*([0-9]+)"
    return f"""
    parsed AS (
        SELECT *, price / nullif(area_m2, 0) AS price_per_m2
        FROM (
            SELECT * REPLACE ({nan_to_null_sql("price", "rooms", "lat", "lng")}),
                try_cast(regexp_extract(area_text, '[0-9.]+') AS DOUBLE) AS area_m2,
                try_cast(regexp_extract(floor_text, '{floor_pattern}', 1) AS INT) AS floor,
                try_cast(regexp_extract(floor_text, '{floor_pattern}', 2) AS INT) AS total_floors,
                if(category = 'Yeni tikili', 1, 0) AS is_new_building,
                if(repair_state = 'var', 1, 0) AS has_repair,
                if(deed_state = 'var', 1, 0) AS has_bill_of_sale,
                if(mortgage_state = 'var', 1, 0) AS has_mortgage_option,
                if(owner_title = 'vasitəçi (agent)', 1, 0) AS is_agency,
                if(vip IS NULL, 0, 1) AS is_vip,
                if(featured IS NULL, 0, 1) AS is_featured
            FROM {source})),
    checked AS (
        SELECT *, CASE
            WHEN category IS NULL OR NOT {IS_APARTMENT} THEN 'out_of_scope'
            WHEN {" OR ".join(f"{column} IS NULL" for column in REQUIRED)} THEN 'missing'
            WHEN floor > total_floors THEN 'floor'
            WHEN area_m2 NOT BETWEEN 15 AND 500 THEN 'area'
            WHEN rooms NOT BETWEEN 1 AND 8 THEN 'rooms' END AS fault
        FROM parsed),
    ratio_cuts AS (
        SELECT quantile_cont(price_per_m2, 0.01) AS ratio_low, quantile_cont(price_per_m2, 0.99) AS ratio_high
        FROM checked WHERE fault IS NULL),
    price_cut AS (
        SELECT quantile_cont(price, 0.995) AS price_high
        FROM checked
        WHERE fault IS NULL
            AND price_per_m2 BETWEEN (SELECT ratio_low FROM ratio_cuts) AND (SELECT ratio_high FROM ratio_cuts)),
    judged AS (
        SELECT *, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN price_per_m2 < (SELECT ratio_low FROM ratio_cuts) THEN 'ratio_low'
            WHEN price_per_m2 > (SELECT ratio_high FROM ratio_cuts) THEN 'ratio_high'
            WHEN price > (SELECT price_high FROM price_cut) THEN 'price_high' END AS reason
        FROM checked),
    clean AS (
        SELECT *, if(count(*) OVER (PARTITION BY location) >= 150, location, 'Digər') AS district
        FROM judged WHERE reason IS NULL)
    """


CLEANING_CTES = cleaning_ctes_sql("raw_listings")

SUMMARY_AGGREGATES = """
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
"""

CLEAN_APARTMENTS = f"WITH {CLEANING_CTES} SELECT row_id, {CLEAN_COLUMNS} FROM clean"

CLEANING_FUNNEL = f"""
WITH {CLEANING_CTES},
steps(step_no, step, reasons) AS (VALUES
    (1, 'scope', ['out_of_scope']), (2, 'required', ['missing']), (3, 'sanity', ['floor', 'area', 'rooms']),
    (4, 'ratio_trim', ['ratio_low', 'ratio_high']), (5, 'price_trim', ['price_high'])),
losses AS (
    SELECT *, (SELECT count(*) FROM judged WHERE list_contains(reasons, reason)) AS dropped FROM steps),
remains AS (
    SELECT *, ((SELECT count(*) FROM judged) - sum(dropped) OVER (ORDER BY step_no))::BIGINT AS rows_out
    FROM losses)
SELECT step_no, step, rows_out + dropped AS rows_in, dropped, rows_out,
    CASE step_no WHEN 4 THEN (SELECT ratio_low FROM ratio_cuts) END AS cut_low,
    CASE step_no WHEN 4 THEN (SELECT ratio_high FROM ratio_cuts)
        WHEN 5 THEN (SELECT price_high FROM price_cut) END AS cut_high
FROM remains
"""

REJECTED_LISTINGS = f"WITH {CLEANING_CTES} SELECT row_id, estate_id, reason FROM judged WHERE reason IS NOT NULL"

PARSE_LISTING_FIELDS = f"""
WITH {CLEANING_CTES} SELECT row_id, area_m2, floor, total_floors, price_per_m2, {", ".join(FLAGS)} FROM parsed
"""

PARSED_FIELD_SUMMARY = f"""
WITH {CLEANING_CTES}
SELECT column_name, count(value) AS n, count(*) - count(value) AS n_missing, {SUMMARY_AGGREGATES}
FROM (
    SELECT unnest(['area_m2', 'floor', 'total_floors', 'rooms']) AS column_name,
        unnest([area_m2, floor, total_floors, rooms]) AS value
    FROM parsed WHERE {IS_APARTMENT})
GROUP BY column_name
"""

RULE_VIOLATION_COUNTS = f"""
WITH {CLEANING_CTES},
marked AS (
    SELECT row_id, [{", ".join(f"{column} IS NULL" for column in REQUIRED)},
        floor > total_floors, area_m2 < 15, area_m2 > 500, rooms < 1, rooms > 8] AS marks
    FROM parsed WHERE {IS_APARTMENT})
SELECT rule, count(*) FILTER (broken) AS n_broken, count(*) FILTER (broken AND alone) AS n_only,
    min(row_id) FILTER (broken) AS first_row_id
FROM (
    SELECT row_id, list_sum(marks::INT[]) = 1 AS alone, unnest(marks) AS broken,
        unnest([{", ".join(f"'missing_{column}'" for column in REQUIRED)},
            'floor_above_total', 'area_below_15', 'area_above_500', 'rooms_below_1', 'rooms_above_8']) AS rule
    FROM marked)
GROUP BY rule
"""

FOLD_RARE_LOCATIONS = f"""
SELECT *, (sum(n) OVER (PARTITION BY district))::BIGINT AS district_rows,
    count(DISTINCT district) OVER () AS n_districts
FROM (
    SELECT location, count(*) AS n, n >= 150 AS frequent, if(frequent, location, 'Digər') AS district
    FROM raw_listings WHERE {IS_APARTMENT} AND location IS NOT NULL GROUP BY location)
"""

TRIM_OUTLIERS_BY_DISTRICT = f"""
WITH {CLEANING_CTES},
located AS (
    SELECT row_id, if(count(*) OVER (PARTITION BY location) >= 150, location, 'Digər') AS district, price_per_m2
    FROM parsed
    WHERE {IS_APARTMENT} AND price IS NOT NULL AND location IS NOT NULL AND area_m2 BETWEEN 15 AND 500),
cuts AS (
    SELECT district, quantile_cont(price_per_m2, 0.01) AS cut_low, quantile_cont(price_per_m2, 0.99) AS cut_high
    FROM located GROUP BY district)
SELECT *, price_per_m2 BETWEEN cut_low AND cut_high AS kept FROM located JOIN cuts USING (district)
"""
