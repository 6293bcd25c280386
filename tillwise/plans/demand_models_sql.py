"""DuckDB reference queries for the holdout errors of the two baselines."""

from tillwise.plans.shared_sql import FEATURES

BASELINE_ERRORS = f"""{FEATURES},
errors AS (
    SELECT *, (SELECT last_day FROM period) - sale_date AS days_ago,
           unnest(['Lag 7 Baseline', 'Rolling 7 Baseline']) AS model,
           unnest([lag_7_qty, rolling_7_avg]) - quantity AS error
    FROM features
)"""

METRICS = "avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse"

HOLDOUT_BASELINES = f"""WITH {BASELINE_ERRORS}
SELECT model, min(sale_date) AS testing_start, max(sale_date) AS testing_end,
       (SELECT count(*) FROM features) - count(*) AS training_rows, count(*) AS testing_rows,
       {METRICS}, row_number() OVER (ORDER BY sum(round(7 * abs(error))), model) = 1 AS is_best
FROM errors WHERE days_ago < 90 GROUP BY model
"""
