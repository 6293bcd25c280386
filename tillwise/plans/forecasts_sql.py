"""DuckDB reference queries for the baseline forecasts and their backtests."""

from tillwise.plans.shared_sql import ALL_SALES, PANEL, rolling_forecast_sql

_ID_COLUMNS = "as_of_date, forecast_date, horizon_day, store_id, product_id, product_name, category"

ROLLING7_FORECAST = f"""WITH RECURSIVE {PANEL}, {rolling_forecast_sql("0")}
SELECT {_ID_COLUMNS}, round(rolling, 3) AS forecast_quantity, 'Recursive Rolling-7' AS model
FROM paths
"""

NAIVE_FORECASTS = f"""WITH RECURSIVE {PANEL}, {rolling_forecast_sql("0")}
SELECT {_ID_COLUMNS}, unnest([seasonal, 0]) AS forecast_quantity,
       unnest(['Seasonal Naive-7', 'Zero Forecast']) AS model
FROM paths
"""

_BACKTEST = f"""WITH RECURSIVE {PANEL}, {rolling_forecast_sql("180, 150, 120")},
scored AS (
    SELECT fold, as_of_date, horizon_day, quantity, unnest([rolling, seasonal, 0]) AS forecast,
           unnest(['Recursive Rolling-7', 'Seasonal Naive-7', 'Zero Forecast']) AS method
    FROM paths JOIN panel USING (store_id, product_id) WHERE sale_date = forecast_date
),
results AS (
    SELECT fold, as_of_date AS cutoff_date, method, horizon_days, count(*) AS observations,
           avg(abs(forecast - quantity)) AS mae, sqrt(avg((forecast - quantity) ** 2)) AS rmse,
           avg(forecast - quantity) AS bias,
           sum(forecast) / nullif(sum(quantity), 0) AS volume_ratio
    FROM scored JOIN unnest([7, 14]) h(horizon_days) ON horizon_day <= horizon_days GROUP BY ALL
)"""

ROLLING7_BACKTEST = f"""{_BACKTEST}
SELECT * EXCLUDE (method, volume_ratio) FROM results WHERE method = 'Recursive Rolling-7'
"""

MULTISTEP_BASELINE_COMPARISON = (
    f"{_BACKTEST} SELECT * EXCLUDE (cutoff_date) FROM results"
)

FORECAST_ACCURACY_TRACKING = f"""WITH
sold AS (SELECT DISTINCT * FROM {ALL_SALES} WHERE quantity > 0),
demand AS (
    SELECT sale_date AS forecast_date, store_id, product_id, sum(quantity) AS units
    FROM sold GROUP BY ALL
),
once AS (
    FROM demand_plans
    QUALIFY count(*) OVER (PARTITION BY model, as_of_date, store_id, product_id, horizon_day) = 1
),
scored AS (
    SELECT *, forecast_quantity - coalesce(units, 0) AS error
    FROM once LEFT JOIN demand USING (forecast_date, store_id, product_id)
    WHERE forecast_quantity >= 0 AND isfinite(forecast_quantity)
      AND forecast_date = as_of_date + horizon_day
      AND forecast_date <= (SELECT max(sale_date) FROM sold)
)
SELECT model, as_of_date, horizon_days, count(*) AS observations, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
       sum(forecast_quantity) / sum(units) AS volume_ratio
FROM scored JOIN unnest([7, 14]) h(horizon_days) ON horizon_day BETWEEN 1 AND horizon_days
GROUP BY ALL
"""
