"""DuckDB reference queries for the inventory risk and planning jobs."""

from tillwise.operators.replenishment import ACTIONS
from tillwise.plans.shared_sql import (
    case_lookup_sql,
    replenishment_plan_sql,
    expand_slices_sql,
)

_SIGNALS = "['EXPECTED DEMAND GAP', 'REORDER LEVEL RISK', 'ADEQUATE BY POLICY']"
_ACTIONS = "['URGENT REVIEW', 'MANUAL REVIEW', 'PLAN REPLENISHMENT', 'MONITOR', 'All']"
_IS_VALID_FORECAST = (
    "coalesce(isfinite(forecast_quantity) AND forecast_quantity >= 0, false)"
)
_UNITS = "try_cast(forecast_quantity::VARCHAR AS DECIMAL(20, 3))"
_REASON = case_lookup_sql("planning_action", ACTIONS)

_RISK = f"""
horizons AS (SELECT unnest([7, 14]) AS horizon_days, max(snapshot_date) AS latest FROM inventory),
stock AS (SELECT DISTINCT * FROM inventory, horizons),
planned AS (
    SELECT store_id, product_id, horizon_days, bool_or(as_of_date <> latest) AS stale,
           bool_and({_IS_VALID_FORECAST}) AS valid,
           bool_or(forecast_date - as_of_date <> horizon_day) AS misdated,
           count(*) AS given, count(DISTINCT horizon_day) AS days,
           sum({_UNITS})::DECIMAL(20, 3) AS expected_demand
    FROM demand_plans JOIN horizons ON horizon_day BETWEEN 1 AND horizon_days
    WHERE model = 'Buyer Plan' GROUP BY ALL
),
matched AS (
    SELECT *, CASE
        WHEN stale OR snapshot_date <> latest THEN 'snapshot_date'
        WHEN NOT valid OR snapshot_date IS NOT NULL
            AND NOT coalesce(stock_on_hand >= 0 AND reorder_level >= 0, false)
            THEN 'invalid_quantity'
        WHEN misdated THEN 'date_mismatch'
        WHEN given > days THEN 'repeated_day'
        WHEN days < horizon_days THEN 'incomplete_horizon'
        WHEN days IS NULL THEN 'no_forecast'
        WHEN snapshot_date IS NULL THEN 'no_stock' END AS reason
    FROM stock FULL JOIN planned USING (store_id, product_id, horizon_days)
),
risk AS (
    SELECT store_id, product_id, horizon_days, snapshot_date, stock_on_hand, reorder_level,
           expected_demand,
           (stock_on_hand - expected_demand)::DECIMAL(20, 3) AS projected_net_stock,
           greatest(ceil(-projected_net_stock), 0)::BIGINT AS expected_coverage_gap_units,
           CASE WHEN projected_net_stock < 0 THEN 'EXPECTED DEMAND GAP'
                WHEN projected_net_stock <= reorder_level THEN 'REORDER LEVEL RISK'
                ELSE 'ADEQUATE BY POLICY' END AS stock_signal
    FROM matched WHERE reason IS NULL
)"""

_PLAN = f"{_RISK}, {replenishment_plan_sql('risk WHERE horizon_days = 14')}"

_MASTER_JOINS = """LEFT JOIN stores USING (store_id)
LEFT JOIN (SELECT product_id, product_name, category FROM products) USING (product_id)"""

INVENTORY_RISK = f"WITH {_RISK} SELECT * FROM risk"

RISK_INPUT_REJECTS = f"""WITH {_RISK}
SELECT store_id, product_id, horizon_days, reason FROM matched WHERE reason IS NOT NULL
"""

RISK_SUMMARY = f"""WITH {_RISK}
SELECT horizon_days, store_id, category, count(*) AS records,
       sum(expected_demand)::DECIMAL(20, 3) AS expected_demand,
       sum(expected_coverage_gap_units)::BIGINT AS gap_units,
       count(*) FILTER (stock_signal = 'EXPECTED DEMAND GAP') AS gap_records,
       count(*) FILTER (stock_signal = 'REORDER LEVEL RISK') AS reorder_risk_records,
       count(*) FILTER (stock_signal = 'ADEQUATE BY POLICY') AS adequate_records
FROM {expand_slices_sql(f"(SELECT * FROM risk {_MASTER_JOINS})", "store_id", "category")} GROUP BY ALL
"""

RISK_WORKLIST = f"""WITH {_RISK}
SELECT horizon_days,
       row_number() OVER (
           PARTITION BY horizon_days
           ORDER BY list_position({_SIGNALS}, stock_signal), expected_coverage_gap_units DESC,
                    expected_demand DESC, store_id, product_id
       ) AS position,
       store_id, product_id, coalesce(store_name, store_id) AS store_name, product_name,
       stock_on_hand, reorder_level, expected_demand, projected_net_stock,
       expected_coverage_gap_units, stock_signal
FROM risk {_MASTER_JOINS}
"""

REPLENISHMENT_PLAN = f"""WITH {_PLAN}
SELECT * EXCLUDE (snapshot_date), {_REASON} AS planning_reason, snapshot_date FROM plan
"""

PLAN_SUMMARY = f"""WITH {_PLAN}
SELECT store_id, action AS planning_action,
       count(*) FILTER (action IN (p.planning_action, 'All')) AS records,
       sum(if(action IN (p.planning_action, 'All'), scenario_order_units, 0))::BIGINT AS order_units
FROM {expand_slices_sql("plan", "store_id")} p, unnest({_ACTIONS}) a(action) GROUP BY store_id, action
"""

PLAN_WORKLIST = f"""WITH {_PLAN}
SELECT row_number() OVER (
           ORDER BY list_position({_ACTIONS}, planning_action), scenario_order_units DESC,
                    store_id, product_id
       ) AS position,
       store_id, product_id, coalesce(store_name, store_id) AS store_name, product_name,
       stock_on_hand, reorder_level, expected_demand, planning_target_units, scenario_order_units,
       planning_action, {_REASON} AS planning_reason
FROM plan {_MASTER_JOINS}
"""

FORECAST_COMPARISON = f"""WITH sound AS (
    SELECT *, {_UNITS} AS units FROM demand_plans
    WHERE model IN ('Buyer Plan', 'Supplier Plan') AND horizon_day BETWEEN 1 AND 14
      AND as_of_date = (SELECT max(as_of_date) FROM demand_plans)
    QUALIFY count(*) OVER (PARTITION BY model, store_id, product_id, horizon_day) = 1
        AND {_IS_VALID_FORECAST} AND forecast_date - as_of_date = horizon_day
),
daily AS (
    SELECT store_id, product_id, day::INT AS horizon_day, as_of_date + day::INT AS forecast_date,
           sum(if(model = 'Buyer Plan' AND s.horizon_day = day, units, 0))::DECIMAL(20, 3)
               AS buyer_quantity,
           sum(if(model = 'Supplier Plan' AND s.horizon_day = day, units, 0))::DECIMAL(20, 3)
               AS supplier_quantity
    FROM sound s, range(1, 15) r(day) GROUP BY store_id, product_id, as_of_date, day
)
SELECT *, (sum(buyer_quantity) OVER w)::DECIMAL(20, 3) AS buyer_total,
       (sum(supplier_quantity) OVER w)::DECIMAL(20, 3) AS supplier_total,
       (buyer_total - supplier_total)::DECIMAL(20, 3) AS total_difference
FROM daily WINDOW w AS (PARTITION BY store_id, product_id ORDER BY horizon_day)
"""
