"""DuckDB reference queries for the sales reports."""

from tillwise.plans.reordering_sql import REORDER_ALERTS
from tillwise.plans.shared_sql import (
    SALES_LINES,
    STOCK_STATUS,
    SALES_AGGREGATES,
    rounded_percent_sql,
)

_MARGIN_PCT = rounded_percent_sql("sum(profit)", "sum(revenue)")

OVERALL_KPIS = f"""WITH {SALES_LINES}
SELECT count(DISTINCT transaction_id) AS total_transactions,
       sum(quantity)::BIGINT AS total_units_sold, sum(revenue)::DECIMAL(24, 2) AS total_revenue,
       sum(cost)::DECIMAL(24, 2) AS total_cost, sum(profit)::DECIMAL(24, 2) AS total_profit,
       {_MARGIN_PCT} AS profit_margin_pct
FROM lines
"""

MONTHLY_SALES_VIEW = f"""WITH {SALES_LINES}
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       monthname(sale_date) AS month_name, sum(revenue)::DECIMAL(24, 2) AS revenue,
       sum(cost)::DECIMAL(24, 2) AS cost, sum(profit)::DECIMAL(24, 2) AS profit,
       sum(quantity)::BIGINT AS units_sold, count(DISTINCT transaction_id) AS transactions
FROM lines GROUP BY ALL
"""

MONTH_OVER_MONTH_GROWTH = f"""WITH {SALES_LINES},
months AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start,
           sum(revenue)::DECIMAL(24, 2) AS revenue
    FROM lines GROUP BY ALL
)
SELECT *, {rounded_percent_sql("revenue - previous_month_revenue", "previous_month_revenue")}
       AS mom_growth_pct
FROM (SELECT *, lag(revenue) OVER (ORDER BY month_start) AS previous_month_revenue FROM months)
"""

TOP_PRODUCTS = f"""WITH {SALES_LINES}
SELECT (row_number() OVER (ORDER BY revenue DESC, product_name, category))::INT AS position, *
FROM (SELECT product_name, category, {SALES_AGGREGATES}, {_MARGIN_PCT} AS profit_margin_pct FROM lines GROUP BY ALL)
QUALIFY position <= 10
"""

CATEGORY_PERFORMANCE = f"""WITH {SALES_LINES}
SELECT (row_number() OVER (ORDER BY revenue DESC, category))::INT AS position, *
FROM (SELECT category, {SALES_AGGREGATES}, {_MARGIN_PCT} AS profit_margin_pct FROM lines GROUP BY ALL)
"""

CATEGORY_LEADERS = f"""WITH {SALES_LINES}
SELECT * EXCLUDE (units_sold) FROM (SELECT category, product_name, {SALES_AGGREGATES} FROM lines GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_name) = 1
"""

STORE_RANKING = f"""WITH {SALES_LINES}
SELECT *, (dense_rank() OVER (ORDER BY revenue DESC))::INT AS revenue_rank
FROM (
    SELECT store_name, region, count(DISTINCT transaction_id) AS transactions, {SALES_AGGREGATES}
    FROM lines GROUP BY ALL
)
"""

TOP_CUSTOMERS = f"""WITH {SALES_LINES}
SELECT (row_number() OVER (ORDER BY lifetime_revenue DESC, customer_id))::INT AS position, *
FROM (
    SELECT customer_id, customer_name, customer_type,
           count(DISTINCT transaction_id) AS transactions, sum(quantity)::BIGINT AS units_purchased,
           sum(revenue)::DECIMAL(24, 2) AS lifetime_revenue,
           sum(profit)::DECIMAL(24, 2) AS lifetime_profit
    FROM lines GROUP BY ALL
)
QUALIFY position <= 20
"""

PROMOTION_PERFORMANCE = f"""WITH {SALES_LINES}
SELECT promotion, if(promotion, 'Promotion', 'No Promotion') AS promotion_type,
       count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
       {rounded_percent_sql("sum(discount_pct)", "count(discount_pct)")} AS avg_discount_pct,
       sum(revenue)::DECIMAL(24, 2) AS revenue, sum(profit)::DECIMAL(24, 2) AS profit,
       {_MARGIN_PCT} AS margin_pct
FROM lines GROUP BY promotion
"""

WEEKDAY_WEEKEND_SALES = f"""WITH {SALES_LINES}
SELECT if(isodow(sale_date) >= 6, 'Weekend', 'Weekday') AS day_type,
       count(DISTINCT transaction_id) AS transactions, {SALES_AGGREGATES}
FROM lines GROUP BY ALL
"""

WAREHOUSE_RFM_REPORT = f"""WITH {SALES_LINES}
SELECT row_number() OVER (ORDER BY monetary_value DESC, customer_id) AS position, *
FROM (
    SELECT customer_id,
           ((SELECT max(sale_date) FROM pos_sales) - max(sale_date) + 1)::INT AS recency_days,
           count(DISTINCT transaction_id) AS frequency,
           sum(revenue)::DECIMAL(24, 2) AS monetary_value
    FROM lines GROUP BY customer_id
)
"""

_SECTION = (
    f"count(*) AS records, {SALES_AGGREGATES}, {_MARGIN_PCT} AS margin_pct FROM lines"
)

INSIGHT_SUMMARY = f"""WITH {SALES_LINES}
SELECT 'overall' AS section, NULL::VARCHAR AS label, NULL::VARCHAR AS detail, {_SECTION}
UNION ALL (
    SELECT 'top_products', product_name, category, {_SECTION}
    GROUP BY ALL ORDER BY revenue DESC, product_name, category LIMIT 5
)
UNION ALL (
    SELECT 'top_categories', category, NULL, {_SECTION}
    GROUP BY ALL ORDER BY revenue DESC, category LIMIT 5
)
UNION ALL SELECT 'stores', store_name, region, {_SECTION} GROUP BY ALL
UNION ALL
SELECT 'promotions', if(promotion, 'Promotion', 'No Promotion'),
       if(promotion IS NULL, 'unknown', NULL), {_SECTION} GROUP BY promotion
UNION ALL
SELECT 'stock_status', {STOCK_STATUS}, NULL, count(*), NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT * FROM inventory)
SEMI JOIN stores USING (store_id) SEMI JOIN products USING (product_id) GROUP BY ALL
"""

# Report name -> (query, select list for label, detail, amount and position).
_REPORT_PACK = {
    "overall_kpis": (OVERALL_KPIS, "NULL, NULL, total_revenue, NULL"),
    "monthly_sales_view": (MONTHLY_SALES_VIEW, "year, month, revenue, NULL"),
    "month_over_month_growth": (
        MONTH_OVER_MONTH_GROWTH,
        "month_start, NULL, revenue, NULL",
    ),
    "top_products": (TOP_PRODUCTS, "product_name, category, revenue, position"),
    "category_performance": (CATEGORY_PERFORMANCE, "category, NULL, revenue, position"),
    "store_ranking": (STORE_RANKING, "store_name, region, revenue, revenue_rank"),
    "top_customers": (TOP_CUSTOMERS, "customer_id, NULL, lifetime_revenue, position"),
    "promotion_performance": (PROMOTION_PERFORMANCE, "promotion, NULL, revenue, NULL"),
    "reorder_alerts": (REORDER_ALERTS, "store_id, product_id, stock_on_hand, position"),
    "warehouse_rfm_report": (
        WAREHOUSE_RFM_REPORT,
        "customer_id, NULL, monetary_value, position",
    ),
    "weekday_weekend_sales": (WEEKDAY_WEEKEND_SALES, "day_type, NULL, revenue, NULL"),
    "category_leaders": (CATEGORY_LEADERS, "category, product_name, revenue, NULL"),
}

WAREHOUSE_REPORT_PACK = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, a::VARCHAR AS label, b::VARCHAR AS detail,
               c::DECIMAL(24, 2) AS amount, d::BIGINT AS position
        FROM (SELECT {columns} FROM ({query})) picked(a, b, c, d)"""
    for name, (query, columns) in _REPORT_PACK.items()
)
