"""DuckDB reference queries for each streaming job's output once all input has been processed."""

from tillwise.plans.features_sql import DAILY_DEMAND
from tillwise.plans.shared_sql import SALES_LINES, RFM, STOCK_STATUS

STREAM_DAILY_DEMAND = DAILY_DEMAND

STREAM_MONTHLY_SALES = f"""WITH {SALES_LINES}
SELECT date_trunc('month', sale_date)::DATE AS month_start, region, category,
       count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
       sum(revenue)::DECIMAL(24, 2) AS revenue, sum(cost)::DECIMAL(24, 2) AS cost,
       sum(profit)::DECIMAL(24, 2) AS profit
FROM lines GROUP BY ALL
"""

STREAM_CUSTOMER_RFM = f"WITH {RFM} SELECT * FROM rfm"

STREAM_REORDER_ALERTS = f"""WITH latest AS (
    SELECT *, {STOCK_STATUS} AS stock_status FROM stock_counts
    WHERE stock_on_hand >= 0 AND reorder_level >= 0
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id ORDER BY snapshot_date DESC, count_id DESC
    ) = 1
)
SELECT store_id, product_id, store_name, product_name, count_id, snapshot_date, stock_on_hand,
       latest.reorder_level, stock_status
FROM latest JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE stock_status <> 'OK'
"""
