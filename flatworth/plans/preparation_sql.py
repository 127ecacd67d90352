"""Independent DuckDB reference queries for validating the Spark jobs in `preparation.py`."""

from flatworth.listings.terms import NUMERIC_FEATURES
from flatworth.plans.profiling_sql import unpivot_columns_sql

SPLIT_CTE = """
sides AS (
    SELECT row_id, if(('0x' || md5(row_id::VARCHAR)[:8])::BIGINT % 100 < 15, 'test', 'train') AS split,
        ('0x' || md5('42|' || row_id)[:8])::BIGINT AS fold_hash, * EXCLUDE (row_id)
    FROM apartments)
"""
MEAN_AND_SCALE = """
    coalesce(avg(value), 0) AS mean, coalesce(nullif(sqrt(var_pop(value) * count(value) / count(*)), 0), 1) AS scale
"""
STANDARDIZED_CTES = f"""
{SPLIT_CTE},
cells AS (SELECT row_id, split, column_name, value FROM ({unpivot_columns_sql(*NUMERIC_FEATURES)}) JOIN sides USING (row_id)),
scalings AS (SELECT column_name, {MEAN_AND_SCALE} FROM cells WHERE split = 'train' GROUP BY ALL),
standardized AS (
    SELECT row_id, split, {", ".join(f"max(z) FILTER (column_name = '{name}') AS {name}" for name in NUMERIC_FEATURES)}
    FROM (SELECT *, (coalesce(value, mean) - mean) / scale AS z FROM cells JOIN scalings USING (column_name))
    GROUP BY row_id, split)
"""

SPLIT_TRAIN_TEST = f"WITH {SPLIT_CTE} SELECT * EXCLUDE (fold_hash) FROM sides"

ASSIGN_CV_FOLDS = f"""
WITH {SPLIT_CTE}
SELECT row_id, (fold_hash % 5)::INT AS fold5, (fold_hash % 3)::INT AS fold3,
    count(*) OVER (PARTITION BY fold5) AS fold5_rows, count(*) OVER (PARTITION BY fold3) AS fold3_rows
FROM sides WHERE split = 'train'
"""

STANDARDIZE_FEATURES = f"WITH {STANDARDIZED_CTES} SELECT * FROM standardized"

BUILD_FEATURE_MATRIX = f"""
WITH {STANDARDIZED_CTES},
labelled AS (
    SELECT row_id, district, price,
        (SELECT list(DISTINCT district ORDER BY district) FROM sides WHERE split = 'train') AS known
    FROM sides)
SELECT row_id, split, [{", ".join(NUMERIC_FEATURES)}] || [(name = district)::DOUBLE FOR name IN known] AS features,
    price
FROM standardized JOIN labelled USING (row_id)
"""

ONE_HOT_DISTRICTS = """
SELECT request_id, list_position(known, district) - 1 AS district_index,
    [if(name = district, 1, 0) FOR name IN known] AS one_hot
FROM (
    SELECT DISTINCT request_id, district, (SELECT list(DISTINCT district ORDER BY district) FROM apartments) AS known
    FROM valuation_requests)
"""

FOLD_PREPROCESSING_STATS = f"""
WITH {SPLIT_CTE}
SELECT fold, column_name AS feature, count(*) AS n_fit, count(*) - count(value) AS n_null, {MEAN_AND_SCALE},
    count(DISTINCT district)::INT AS n_districts
FROM (SELECT row_id, district, fold_hash, unnest(range(5))::INT AS fold FROM sides WHERE split = 'train')
JOIN ({unpivot_columns_sql(*NUMERIC_FEATURES)}) USING (row_id)
WHERE fold_hash % 5 <> fold
GROUP BY fold, column_name
"""
