"""Common table expressions for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each job's expected output and favour clarity over performance.
Jobs never run them; the tests compare every job's result against them.
"""

SALES_LINES = """
lines AS (
    SELECT s.* REPLACE (s.promotion = 1 AS promotion),
           p.product_name, p.category, t.store_name, t.region, c.customer_name, c.customer_type
    FROM (SELECT DISTINCT * FROM pos_sales) s
    JOIN products p USING (product_id)
    JOIN stores t USING (store_id)
    JOIN retail_customers c USING (customer_id)
)"""

PURCHASES = """
purchases AS (SELECT DISTINCT * FROM pos_sales WHERE quantity > 0),
period AS (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM purchases)"""

RFM = f"""{PURCHASES},
rfm AS (
    SELECT customer_id, max(sale_date) AS last_purchase,
           count(DISTINCT transaction_id) AS frequency,
           coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS monetary,
           ((SELECT last_day FROM period) - max(sale_date) + 1)::INT AS recency
    FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

PANEL = f"""{PURCHASES},
days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS sale_date
    FROM period
),
panel AS (
    SELECT sale_date, store_id, product_id, product_name, category,
           coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
           coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
           coalesce(avg(discount_pct), 0)::DOUBLE AS avg_discount,
           coalesce(avg(promotion), 0)::DOUBLE AS promotion_rate
    FROM (
        SELECT sale_date, store_id, product_id, product_name, category FROM days, stores, products
    )
    LEFT JOIN purchases USING (sale_date, store_id, product_id)
    GROUP BY ALL
)"""

FEATURES = f"""{PANEL},
features AS (
    SELECT *, (isodow(sale_date) - 1)::INT AS day_of_week, month(sale_date)::INT AS month,
           quarter(sale_date)::INT AS quarter, year(sale_date)::INT AS year,
           (isodow(sale_date) >= 6)::INT AS is_weekend,
           (lag(quantity, 1) OVER w)::DOUBLE AS lag_1_qty,
           (lag(quantity, 7) OVER w)::DOUBLE AS lag_7_qty,
           (lag(quantity, 14) OVER w)::DOUBLE AS lag_14_qty,
           avg(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7_avg,
           avg(quantity) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_28_avg
    FROM panel
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)
    QUALIFY lag_14_qty IS NOT NULL
)"""

STOCK_STATUS = """CASE WHEN stock_on_hand <= reorder_level THEN 'REORDER'
    WHEN stock_on_hand <= 1.25 * reorder_level THEN 'LOW STOCK' ELSE 'OK' END"""

STOCK_COVER = f"""{PURCHASES},
recent AS (
    SELECT store_id, product_id, sum(quantity) AS units FROM purchases
    WHERE sale_date >= (SELECT last_day - 29 FROM period) GROUP BY ALL
),
cover AS (
    SELECT i.*, coalesce(units, 0)::BIGINT AS units_last_30_days,
           round_even(300 * stock_on_hand::DOUBLE / units, 0) / 10 AS estimated_days_cover
    FROM (SELECT DISTINCT * FROM inventory) i LEFT JOIN recent USING (store_id, product_id)
)"""

SALES_AGGREGATES = """sum(quantity)::BIGINT AS units_sold, sum(revenue)::DECIMAL(24, 2) AS revenue,
    sum(profit)::DECIMAL(24, 2) AS profit"""


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage, rounded half away from zero to two decimal places.

    Rounding uses integer arithmetic.
    """
    num = f"(({numerator}) * 10000)::HUGEINT"
    denom = f"nullif((({denominator}) * 10000)::HUGEINT, 0)"
    hundredths = f"(20000 * abs({num}) + abs({denom})) // (2 * abs({denom}))"
    return f"(sign({num}) * sign({denom}) * ({hundredths}))::DOUBLE / 100"


def expand_slices_sql(source: str, *filter_columns: str) -> str:
    """Return SQL that repeats each row for every combination of its filter values and 'All'."""
    for column in filter_columns:
        slice_values = f"list_distinct([{column}::VARCHAR, 'All'])"
        source = (
            f"(SELECT * REPLACE (unnest({slice_values}) AS {column}) FROM {source})"
        )
    return source


def rolling_forecast_sql(cutoffs_days_ago: str) -> str:
    """Return CTEs for a recursive seven-day moving average forecast, 14 days from each cutoff.

    The CTEs must follow ``PANEL``. The result is in ``paths``.
    """
    return f"""
cutoffs AS (
    SELECT (row_number() OVER (ORDER BY ago DESC))::INT AS fold, last_day - ago AS as_of_date
    FROM period, unnest([{cutoffs_days_ago}]) t(ago)
),
steps AS (
    SELECT fold, as_of_date, store_id, product_id, product_name, category, 0 AS horizon_day,
           list(quantity::DOUBLE ORDER BY sale_date) AS history
    FROM panel JOIN cutoffs ON sale_date BETWEEN as_of_date - 6 AND as_of_date GROUP BY ALL
    UNION ALL
    SELECT * REPLACE (
        horizon_day + 1 AS horizon_day, list_append(history, list_sum(history[-7:]) / 7) AS history
    )
    FROM steps WHERE horizon_day < 14
),
paths AS (
    SELECT *, as_of_date + horizon_day AS forecast_date, history[-1] AS rolling,
           history[(horizon_day - 1) % 7 + 1] AS seasonal
    FROM steps WHERE horizon_day > 0
)"""


def replenishment_plan_sql(demand_relation: str) -> str:
    """Return the ``plan`` CTE, which applies replenishment rules to stock and expected demand."""
    return f"""
plan AS (
    SELECT store_id, product_id, stock_on_hand, reorder_level, expected_demand,
           ceil(expected_demand + reorder_level)::BIGINT AS planning_target_units,
           CASE WHEN expected_demand = 0 AND stock_on_hand < reorder_level THEN 0
                ELSE greatest(planning_target_units - stock_on_hand, 0) END AS scenario_order_units,
           greatest(ceil(expected_demand - stock_on_hand), 0)::BIGINT AS forecast_gap_units,
           CASE WHEN expected_demand = 0 AND stock_on_hand < reorder_level THEN 'MANUAL REVIEW'
                WHEN forecast_gap_units > 0 THEN 'URGENT REVIEW'
                WHEN scenario_order_units > 0 THEN 'PLAN REPLENISHMENT'
                ELSE 'MONITOR' END AS planning_action,
           snapshot_date
    FROM {demand_relation}
)"""


def case_lookup_sql(column: str, mapping: dict[str, str]) -> str:
    """Return a CASE expression that looks up the column's value in ``mapping``."""
    when_clauses = " ".join(
        f"WHEN '{key}' THEN '{value}'" for key, value in mapping.items()
    )
    return f"CASE {column} {when_clauses} END"


ALL_SALES = """(
    FROM pos_sales UNION ALL FROM delivery_sales ANTI JOIN pos_sales USING (transaction_id)
)"""
