"""DuckDB reference queries for the reordering jobs and reports."""

from tillwise.operators.reorder import ReorderPolicy
from tillwise.plans.shared_sql import (
    STOCK_COVER,
    STOCK_STATUS,
    case_lookup_sql,
    expand_slices_sql,
)

_ACTIONS = "['URGENT', 'REORDER', 'REVIEW', 'WATCH', 'OK']"

DECISIONS = f"""{STOCK_COVER},
decided AS (
    SELECT *, units_last_30_days AS u, CASE
        WHEN u > 0 AND estimated_days_cover <= 7 THEN 'URGENT'
        WHEN u > 0 AND (stock_on_hand <= reorder_level OR estimated_days_cover <= 14) THEN 'REORDER'
        WHEN u > 0 AND stock_on_hand <= 1.25 * reorder_level THEN 'WATCH'
        WHEN u = 0 AND stock_on_hand <= reorder_level THEN 'REVIEW'
        ELSE 'OK' END AS inventory_action,
        greatest(21 * u, 30 * reorder_level::BIGINT + 7 * u) / 30 AS target
    FROM cover WHERE stock_on_hand >= 0 AND reorder_level >= 0
),
decisions AS (
    SELECT decided.*, store_name, region, product_name, category,
           round(u / 30, 2) AS avg_daily_demand_30d, round(14 * u / 30, 2) AS forecast_14d_demand,
           round(7 * u / 30, 2) AS safety_stock, round(21 * u / 30, 2) AS demand_based_target,
           round(decided.reorder_level + 7 * u / 30, 2) AS policy_target_stock,
           round(target, 2) AS target_stock,
           if(inventory_action = 'REVIEW', 0, greatest(ceil(target) - stock_on_hand, 0))::BIGINT
               AS recommended_reorder_qty,
           {case_lookup_sql("inventory_action", ReorderPolicy().reasons())} AS recommendation_reason
    FROM decided LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
)"""

_POSITION = f"""row_number() OVER (
    ORDER BY list_position({_ACTIONS}, inventory_action), recommended_reorder_qty DESC,
             store_id, product_id
)"""

REORDER_RECOMMENDATIONS = f"""WITH {DECISIONS}
SELECT store_id, product_id, snapshot_date, stock_on_hand, reorder_level, units_last_30_days,
       estimated_days_cover, forecast_14d_demand, safety_stock, target_stock,
       recommended_reorder_qty, inventory_action, recommendation_reason
FROM decisions
"""

TOP_REORDERS = f"""WITH {DECISIONS}
SELECT ({_POSITION})::INT AS position, store_id, product_id, store_name, product_name,
       stock_on_hand, reorder_level, avg_daily_demand_30d, estimated_days_cover,
       recommended_reorder_qty, inventory_action
FROM decisions QUALIFY position <= 15
"""

REORDER_WORKLIST = f"""WITH {DECISIONS}
SELECT {_POSITION} AS position, store_id, product_id, store_name, product_name, inventory_action,
       stock_on_hand, reorder_level, estimated_days_cover, recommended_reorder_qty,
       recommendation_reason
FROM decisions WHERE inventory_action IN ('URGENT', 'REORDER')
"""

REORDER_UNITS_BY_STORE = f"""WITH {DECISIONS}
SELECT store_name, sum(recommended_reorder_qty)::BIGINT AS recommended_reorder_qty
FROM decisions WHERE inventory_action IN ('URGENT', 'REORDER') AND store_name IS NOT NULL
GROUP BY ALL
"""

INVENTORY_ACTION_COUNTS = f"""WITH {DECISIONS}
SELECT region, category, action AS inventory_action,
       count(*) FILTER (d.inventory_action = action) AS records, count(*) AS total_records,
       100 * records / total_records AS share_pct,
       (SELECT max(snapshot_date) FROM decisions) AS latest_snapshot_date
FROM {expand_slices_sql("decisions", "region", "category")} d, unnest({_ACTIONS}) a(action)
GROUP BY region, category, action
"""

STOCK_FILTER_VALUES = f"""WITH {DECISIONS}
SELECT DISTINCT filter_name, filter_value,
       (dense_rank() OVER (PARTITION BY filter_name ORDER BY filter_value))::INT AS position
FROM decisions UNPIVOT (filter_value FOR filter_name IN (region, category, inventory_action))
"""

REORDER_ALERTS = f"""
SELECT row_number() OVER (
           ORDER BY list_position(['REORDER', 'LOW STOCK', 'OK'], stock_status), stock_on_hand,
                    store_id, product_id
       ) AS position,
       store_id, product_id, store_name, product_name, category, stock_on_hand, i.reorder_level,
       stock_status
FROM (SELECT DISTINCT *, {STOCK_STATUS} AS stock_status FROM inventory) i
JOIN stores USING (store_id) JOIN products USING (product_id)
"""

INVENTORY_UPSERT = """
SELECT store_id, product_id, snapshot_date, stock_on_hand, reorder_level, count_id,
       CASE WHEN count_id IS NULL THEN 'kept'
            WHEN bool_or(count_id IS NULL) OVER pair THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (
    SELECT * FROM inventory
    UNION ALL BY NAME SELECT * FROM stock_counts WHERE stock_on_hand >= 0 AND reorder_level >= 0
)
WINDOW pair AS (PARTITION BY store_id, product_id)
QUALIFY row_number() OVER (pair ORDER BY snapshot_date DESC, count_id DESC NULLS LAST) = 1
"""
