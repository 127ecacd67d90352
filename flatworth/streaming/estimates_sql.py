"""DuckDB reference query for validating the final output of the error monitor in `estimates.py`."""

from flatworth.plans.monitoring_sql import LABELLED_ESTIMATES, MAE, MAPE, RMSE

STREAM_ERROR_MONITOR = f"""
SELECT model_version, (served_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, {RMSE}, {MAE}, {MAPE},
    mape > 15 AS alert
FROM {LABELLED_ESTIMATES} GROUP BY model_version, day
"""
