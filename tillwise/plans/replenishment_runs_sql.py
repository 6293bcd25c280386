"""DuckDB reference query for the replenishment plan based on the seven-day forecast."""

from tillwise.plans.forecasts_sql import ROLLING7_FORECAST
from tillwise.plans.shared_sql import replenishment_plan_sql

SALES_TO_REPLENISHMENT = f"""WITH expected AS (
    SELECT store_id, product_id, snapshot_date, stock_on_hand, reorder_level,
           sum(forecast_quantity::DECIMAL(20, 3))::DECIMAL(20, 3) AS expected_demand
    FROM (SELECT DISTINCT * FROM inventory) JOIN ({ROLLING7_FORECAST}) USING (store_id, product_id)
    WHERE snapshot_date = as_of_date AND stock_on_hand >= 0 AND reorder_level >= 0 GROUP BY ALL
),
{replenishment_plan_sql("expected")}
SELECT * EXCLUDE (snapshot_date) FROM plan
"""
