"""DuckDB reference queries for the publishing jobs."""

from tillwise.plans.loading_sql import STAGING_LOAD
from tillwise.plans.reordering_sql import DECISIONS
from tillwise.plans.shared_sql import SALES_LINES
from tillwise.plans.warehouse_sql import WAREHOUSE_REFRESH

ANALYTICS_PUBLISH = f"""WITH {DECISIONS}
SELECT store_id, store_name, region, product_id, product_name, category, snapshot_date,
       stock_on_hand, reorder_level, units_last_30_days, avg_daily_demand_30d, estimated_days_cover,
       forecast_14d_demand, safety_stock, demand_based_target, policy_target_stock, target_stock,
       recommended_reorder_qty, inventory_action, recommendation_reason
FROM decisions
"""

DATABASE_BOOTSTRAP = f"""WITH {SALES_LINES}
SELECT 'staging' AS layer, table_name AS object_name, row_count FROM ({STAGING_LOAD})
UNION ALL SELECT 'warehouse', table_name, row_count FROM ({WAREHOUSE_REFRESH})
UNION ALL
SELECT 'analytics', unnest(['customer_segments', 'vw_customer_segments']),
       count(DISTINCT customer_id)
FROM pos_sales WHERE quantity > 0
UNION ALL
SELECT 'analytics', unnest(['reorder_recommendations', 'vw_inventory_decisions']),
       count(DISTINCT (store_id, product_id))
FROM inventory WHERE stock_on_hand >= 0 AND reorder_level >= 0
UNION ALL SELECT 'analytics', 'vw_sales_detail', count(*) FROM lines
UNION ALL
SELECT 'analytics', 'vw_monthly_sales', count(DISTINCT date_trunc('month', sale_date)) FROM lines
"""
