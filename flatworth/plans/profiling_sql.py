"""Independent DuckDB SQL implementations of the `profiling.py` jobs, used to validate the Spark results."""

from flatworth.listings.terms import MEASURES, NUMERIC_FEATURES
from flatworth.plans.audit_sql import MISSINGNESS_PROFILE
from flatworth.plans.cleaning_sql import CLEANING_CTES, SUMMARY_AGGREGATES


def unpivot_columns_sql(*columns: str) -> str:
    """Build a query that unpivots clean table columns into `row_id`, `column_name` and `value`."""
    return f"""
    SELECT row_id, unnest({list(columns)}) AS column_name, unnest([{", ".join(columns)}]::DOUBLE[]) AS value
    FROM apartments
    """


def bin_index_sql(value: str, low: str, high: str) -> str:
    """Build an expression for a value's zero-based index among 60 equal-width bins."""
    return f"if({low} = {high}, 0, least(floor(60 * ({value} - {low}) / ({high} - {low})), 59))::INT"


def histogram_sql(source_query: str, group_col: str) -> str:
    """Build a histogram query over the `value` column of `source_query`, grouped by `group_col`."""
    return f"""
    WITH present AS (SELECT * FROM ({source_query}) WHERE value IS NOT NULL),
    ranges AS (SELECT {group_col}, min(value) AS low, max(value) AS high FROM present GROUP BY ALL),
    counts AS (
        SELECT {group_col}, {bin_index_sql("value", "low", "high")} AS bin, count(*) AS n
        FROM present JOIN ranges USING ({group_col}) GROUP BY ALL)
    SELECT {group_col}, bin, low + bin * (high - low) / 60 AS bin_low,
        low + (bin + 1) * (high - low) / 60 AS bin_high, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(60))::INT AS bin FROM ranges) LEFT JOIN counts USING ({group_col}, bin)
    """


def price_box_plot_sql(group_col: str) -> str:
    """Build a query for box plot statistics of price, grouped by `group_col`."""
    return f"""
    WITH boxes AS (
        SELECT {group_col}, quantile_cont(price, 0.25) AS q1, median(price) AS median,
            quantile_cont(price, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM apartments GROUP BY {group_col})
    SELECT {group_col}, count(*) AS n, avg(price) AS mean, q1, median, q3,
        least(min(price) FILTER (price >= low), q1) AS whisker_low,
        greatest(max(price) FILTER (price <= high), q3) AS whisker_high,
        count(*) FILTER (price < low OR price > high) AS n_outliers
    FROM apartments JOIN boxes USING ({group_col}) GROUP BY {group_col}, q1, median, q3
    """


CLIPPED_RAW_PRICES = """
SELECT 'raw' AS stage,
    least(price, (SELECT quantile_cont(price, 0.99) FROM raw_listings WHERE NOT isnan(price))) AS value
FROM raw_listings WHERE NOT isnan(price)
"""

PRICE_BEFORE_AFTER_HISTOGRAM = histogram_sql(
    f"WITH {CLEANING_CTES} {CLIPPED_RAW_PRICES} UNION ALL SELECT 'clean', price FROM clean",
    "stage",
)

FEATURE_HISTOGRAMS = histogram_sql(
    unpivot_columns_sql(*MEASURES, "views", "price"), "column_name"
)

PRICE_AREA_DENSITY = f"""
SELECT area_bin, price_bin, a0 + area_bin * (a1 - a0) / 60 AS area_low,
    p0 + price_bin * (p1 - p0) / 60 AS price_low, count(*) AS n
FROM (
    SELECT *, {bin_index_sql("area_m2", "a0", "a1")} AS area_bin, {bin_index_sql("price", "p0", "p1")} AS price_bin
    FROM (
        SELECT area_m2, price, min(area_m2) OVER () AS a0, max(area_m2) OVER () AS a1,
            min(price) OVER () AS p0, max(price) OVER () AS p1
        FROM apartments))
GROUP BY ALL
"""

PRICE_BOX_BY_ROOMS = f"""
SELECT rooms, (row_number() OVER (ORDER BY rooms))::INT AS position, * EXCLUDE (rooms, mean)
FROM ({price_box_plot_sql("rooms")})
"""

PRICE_BOX_BY_BUILDING_AGE = f"""
SELECT is_new_building, if(is_new_building = 1, 'Yeni tikili', 'Köhnə tikili') AS label,
    * EXCLUDE (is_new_building)
FROM ({price_box_plot_sql("is_new_building")})
"""

CORRELATION_MATRIX = f"""
WITH cells AS (SELECT * FROM ({unpivot_columns_sql(*NUMERIC_FEATURES, "price")}) WHERE value IS NOT NULL)
SELECT *, round_even(corr, 2) AS corr_rounded
FROM (
    SELECT x.column_name AS column_x, y.column_name AS column_y, count(*) AS n,
        nullif(corr(x.value, y.value), 'NaN'::DOUBLE) AS corr
    FROM cells x JOIN cells y USING (row_id) GROUP BY ALL)
"""

TOP_DISTRICT_PRICE_PER_M2 = """
SELECT *, (row_number() OVER (ORDER BY mean_price_per_m2, district))::INT AS position
FROM (
    SELECT district, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, district))::INT AS size_rank,
        avg(price / area_m2) AS mean_price_per_m2
    FROM apartments GROUP BY district)
WHERE size_rank <= 15
"""

DESCRIBE_APARTMENTS = f"""
SELECT column_name, count(value) AS n, {SUMMARY_AGGREGATES} FROM ({unpivot_columns_sql(*NUMERIC_FEATURES, "price")}) GROUP BY ALL
"""

EDA_REPORT = f"""
SELECT 'missing' AS section, column_name AS item, pct AS value FROM ({MISSINGNESS_PROFILE})
UNION ALL SELECT stage || '_price', bin::VARCHAR, n
    FROM ({histogram_sql(f"{CLIPPED_RAW_PRICES} UNION ALL SELECT 'clean', price FROM apartments", "stage")})
UNION ALL SELECT 'rooms', rooms::VARCHAR, median(price) FROM apartments GROUP BY rooms
UNION ALL SELECT 'building', is_new_building::VARCHAR, median(price) FROM apartments GROUP BY is_new_building
UNION ALL SELECT 'correlation', column_x, corr
    FROM ({CORRELATION_MATRIX}) WHERE column_y = 'price' AND column_x <> 'price'
UNION ALL SELECT 'district', district, mean_price_per_m2 FROM ({TOP_DISTRICT_PRICE_PER_M2})
"""
