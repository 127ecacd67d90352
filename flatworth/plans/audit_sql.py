"""DuckDB reference queries for `audit.py`, written independently to validate the Spark jobs."""

from flatworth.plans.cleaning_sql import CLEANING_CTES, IS_APARTMENT, nan_to_null_sql
from flatworth.sources.tables import SCHEMAS


def unpivot_table_sql(table: str) -> str:
    """Build a query that unpivots a table to one row per cell, with values as text and missing values as null."""
    columns = [declaration.split() for declaration in SCHEMAS[table].split(",")]
    values = ", ".join(
        (
            f"if(isnan({name}), NULL, {name} + 0)::VARCHAR"
            if dtype == "double"
            else f"{name}::VARCHAR"
        )
        for name, dtype in columns
    )
    return f"""
    SELECT row_id, unnest({[name for name, _ in columns]}) AS column_name,
        unnest({[dtype for _, dtype in columns]}) AS data_type,
        unnest(generate_series(1, {len(columns)}))::INT AS position, unnest([{values}]) AS value
    FROM {table}
    """


RAW_UNPIVOTED = unpivot_table_sql("raw_listings")

TABLE_OVERVIEW = f"""
SELECT *, (count(*) OVER whole)::INT AS n_columns, (sum(n_missing) OVER whole)::BIGINT AS table_missing
FROM (
    SELECT table_name, column_name, position, data_type, count(*) - count(value) AS n_missing, count(*) AS n_rows
    FROM (
        SELECT 'raw_listings' AS table_name, * FROM ({RAW_UNPIVOTED})
        UNION ALL SELECT 'apartments', * FROM ({unpivot_table_sql("apartments")}))
    GROUP BY ALL)
WINDOW whole AS (PARTITION BY table_name)
"""

MISSINGNESS_PROFILE = f"""
SELECT column_name, n_missing, 100 * n_missing / n_rows AS pct,
    round_even(1000 * n_missing / n_rows, 0) / 10 AS pct_rounded,
    (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS position
FROM (SELECT column_name, count(*) - count(value) AS n_missing, count(*) AS n_rows FROM ({RAW_UNPIVOTED}) GROUP BY ALL)
WHERE n_missing > 0
"""

MISSINGNESS_BY_CATEGORY = f"""
SELECT category, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    100 * n_missing / n_rows AS pct, n_missing = n_rows AS always_missing
FROM ({RAW_UNPIVOTED}) JOIN raw_listings USING (row_id)
WHERE column_name <> 'category'
GROUP BY category, column_name
"""

CATEGORY_SCOPE_SHARE = f"""
SELECT category, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM raw_listings) AS pct,
    {IS_APARTMENT} AS in_scope,
    (SELECT 100 * count(*) FILTER ({IS_APARTMENT}) / count(*) FROM raw_listings) AS scope_pct,
    (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS position
FROM raw_listings WHERE category IS NOT NULL GROUP BY category
"""

COLUMN_EQUIVALENCE = f"""
WITH cells AS ({RAW_UNPIVOTED}),
pairs(column_a, column_b) AS (VALUES
    ('id_x', 'estate_id'), ('price', 'total_price'), ('estate_rel_url_x', 'estate_rel_url_y'),
    ('estate_rel_url_x', 'estate_rel_url'), ('estate_details_id_x', 'estate_details_id_y'),
    ('id_y', 'estate_details_id_x'))
SELECT column_a, column_b,
    count(*) FILTER (a.value = b.value) AS n_equal,
    count(*) FILTER (a.value <> b.value) AS n_different,
    count(*) FILTER ((a.value IS NULL) <> (b.value IS NULL)) AS n_one_missing,
    count(*) FILTER (a.value IS NULL AND b.value IS NULL) AS n_both_missing,
    100 * (n_equal + n_both_missing) / count(*) AS match_pct,
    n_different + n_one_missing = 0 AS identical
FROM pairs
JOIN cells a ON a.column_name = column_a
JOIN cells b ON b.column_name = column_b AND b.row_id = a.row_id
GROUP BY column_a, column_b
"""

DISCOVER_DUPLICATE_COLUMNS = f"""
WITH cells AS ({RAW_UNPIVOTED})
SELECT *, if(match_rate IS NULL, NULL, rank() OVER (ORDER BY match_rate DESC NULLS LAST))::INT AS rank
FROM (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(coalesce(a.value, b.value)) AS n_compared,
        count(*) FILTER (a.value = b.value) AS n_equal, n_equal / nullif(n_compared, 0) AS match_rate
    FROM cells a JOIN cells b USING (row_id, data_type)
    WHERE a.column_name < b.column_name
    GROUP BY column_a, column_b)
"""

REDUNDANT_FLAG_CROSSTAB = """
SELECT *, 100 * sum(if(agrees, n, 0)) OVER same_pair / sum(n) OVER same_pair AS pair_agreement_pct
FROM (
    SELECT pair, badge_value, state_value, count(*) AS n,
        (badge_value IS NULL) = (state_value IS DISTINCT FROM 'var') AS agrees
    FROM (
        SELECT unnest(['repair', 'bill_of_sale', 'mortgage']) AS pair,
            unnest([repair, bill_of_sale, mortgage]) AS badge_value,
            unnest([repair_state, deed_state, mortgage_state]) AS state_value
        FROM raw_listings)
    GROUP BY pair, badge_value, state_value)
WINDOW same_pair AS (PARTITION BY pair)
"""

DISTINCT_VALUE_COUNTS = f"""
SELECT column_name, count(value) AS n_present, count(DISTINCT value) AS n_distinct, n_distinct = count(*) AS is_key
FROM ({RAW_UNPIVOTED}) GROUP BY column_name
"""

PRICE_MISMATCHES = f"""
SELECT *, total_price - price AS difference,
    CASE WHEN price IS NULL THEN 'price_missing' WHEN total_price IS NULL THEN 'total_missing'
        ELSE 'different' END AS kind
FROM (SELECT row_id, estate_id, {nan_to_null_sql("price", "total_price")} FROM raw_listings)
WHERE price IS DISTINCT FROM total_price
"""

RAW_PRICE_QUANTILES = f"""
WITH {CLEANING_CTES}
SELECT measure, unnest([0, 10, 250, 500, 750, 990, 995, 1000]) AS per_mille, n, unnest(quantiles) AS value
FROM (
    SELECT measure, count(x) AS n, quantile_cont(x, [0, 0.01, 0.25, 0.5, 0.75, 0.99, 0.995, 1]) AS quantiles
    FROM (SELECT unnest(['price', 'price_per_m2']) AS measure, unnest([price, price_per_m2]) AS x FROM parsed)
    GROUP BY measure)
"""
