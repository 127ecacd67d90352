"""Independent DuckDB reference queries for validating the Spark jobs in `monitoring.py`."""

from flatworth.plans.cleaning_sql import nan_to_null_sql
from flatworth.plans.profiling_sql import bin_index_sql, histogram_sql

DEDUPLICATED_LOG = f"""(
    SELECT * REPLACE ({nan_to_null_sql("estimate", "price")})
    FROM estimate_log QUALIFY row_number() OVER (PARTITION BY estimate_id) = 1)
"""
LABELLED_ESTIMATES = f"(SELECT *, price - estimate AS miss FROM {DEDUPLICATED_LOG} WHERE estimate IS NOT NULL AND price > 0)"

RMSE = "sqrt(avg(miss * miss)) AS rmse"
MAE = "avg(abs(miss)) AS mae"
R2 = "1 - sum(miss * miss) / nullif(var_pop(price) * count(*), 0) AS r2"
MAPE = "avg(100 * abs(miss) / price) AS mape"
BIAS = "avg(miss) AS bias"
MEETS_SUCCESS_CRITERIA = "coalesce(r2 >= 0.85 AND mape <= 15, false)"

REGRESSION_METRICS = f"""
SELECT model_version, count(*) AS n, {RMSE}, {MAE}, {R2}, {MAPE}, {BIAS}
FROM {LABELLED_ESTIMATES} GROUP BY ROLLUP (model_version) HAVING count(*) > 0
"""
VERSION_METRICS = (
    f"(SELECT * FROM ({REGRESSION_METRICS}) WHERE model_version IS NOT NULL)"
)

SUCCESS_GATE = f"""
SELECT model_version, unnest(['r2', 'mape']) AS metric, n, unnest([0.85, 15])::DOUBLE AS target,
    unnest([r2, mape]) AS value, unnest([coalesce(r2 >= 0.85, false), mape <= 15]) AS passed, {MEETS_SUCCESS_CRITERIA} AS accepted
FROM {VERSION_METRICS}
"""

HEADLINE_SUMMARY = f"""
SELECT model_version, printf('%.1f%%', round_even(mape, 1)) AS error_share,
    round_even(100 * r2, 0)::BIGINT || '%' AS fit, replace(printf('%,d', n), ',', ' ') AS tested,
    printf('%,d AZN', round_even(rmse, 0)::BIGINT) AS rmse_text,
    printf('%,d AZN', round_even(mae, 0)::BIGINT) AS mae_text
FROM {VERSION_METRICS}
"""

RESIDUAL_HISTOGRAM = histogram_sql(
    f"SELECT model_version, miss AS value FROM {LABELLED_ESTIMATES}", "model_version"
)

ACTUAL_VS_PREDICTED = f"""
SELECT model_version, {bin_index_sql("price", "0", "axis_limit")} AS actual_bin,
    {bin_index_sql("greatest(estimate, 0)", "0", "axis_limit")} AS predicted_bin, count(*) AS n, axis_limit
FROM (SELECT *, max(greatest(price, estimate)) OVER (PARTITION BY model_version) AS axis_limit FROM {LABELLED_ESTIMATES})
GROUP BY ALL
"""

ERROR_BY_PRICE_LEVEL = f"""
SELECT model_version, decile, count(*) AS n, min(price) AS price_min, max(price) AS price_max,
    {RMSE}, {MAE}, {MAPE}, {BIAS}
FROM (
    SELECT *, (1 + 10 * (rank() OVER (same_model ORDER BY price) - 1) // count(*) OVER same_model)::INT AS decile
    FROM {LABELLED_ESTIMATES} WINDOW same_model AS (PARTITION BY model_version))
GROUP BY model_version, decile
"""

ERROR_BY_DISTRICT = f"""
SELECT *, {MEETS_SUCCESS_CRITERIA} AS passed, (rank() OVER (PARTITION BY model_version ORDER BY mape DESC))::INT AS rank
FROM (
    SELECT model_version, district, count(*) AS n, {RMSE}, {MAE}, {R2}, {MAPE},
        100 * count(*) FILTER (100 * abs(miss) <= 15 * price) / count(*) AS within_15_pct
    FROM {LABELLED_ESTIMATES} GROUP BY model_version, district)
"""

RETRAIN_ALERTS = f"""
SELECT *, retrain AND lag(retrain) OVER (PARTITION BY model_version ORDER BY quarter) IS NOT TRUE AS new_alert
FROM (
    SELECT model_version, date_trunc('quarter', served_at AT TIME ZONE 'UTC')::DATE AS quarter, count(*) AS n,
        {R2}, {MAPE}, sum(price) / nullif(sum(estimate), 0) AS price_level, NOT {MEETS_SUCCESS_CRITERIA} AS retrain
    FROM {LABELLED_ESTIMATES} GROUP BY model_version, quarter)
"""

ESTIMATE_PRICE_BANDS = f"""
SELECT estimate_id, model_version, estimate, margin, estimate * (1 - margin) AS band_low,
    estimate * (1 + margin) AS band_high,
    CASE WHEN margin IS NULL OR price IS NULL OR price <= 0 THEN NULL WHEN price > band_high THEN 'high'
        WHEN price < band_low THEN 'low' ELSE 'fair' END AS verdict
FROM {DEDUPLICATED_LOG}
LEFT JOIN (SELECT model_version, avg(abs(miss) / price) AS margin FROM {LABELLED_ESTIMATES} GROUP BY ALL) USING (model_version)
WHERE estimate > 0
"""
