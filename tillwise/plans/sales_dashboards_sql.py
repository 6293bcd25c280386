"""DuckDB reference queries for the sales dashboard tables."""

from tillwise.plans.shared_sql import SALES_LINES, expand_slices_sql

_LINES_WITH_YEAR = "(SELECT *, year(sale_date) AS year FROM lines)"
_SLICES = f"{SALES_LINES}, slices AS {expand_slices_sql(_LINES_WITH_YEAR, 'year', 'region', 'category')}"
_REVENUE_PROFIT_AGGREGATES = """coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
    coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit"""
_MARGIN_PCT = "100 * coalesce(sum(profit), 0)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE"

SALES_FILTER_VALUES = f"""WITH {SALES_LINES}
SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY filter_value))::INT AS position
FROM (
    SELECT 'year' AS filter_name, year(sale_date)::VARCHAR AS filter_value FROM lines
    UNION SELECT 'region', region FROM lines
    UNION SELECT 'category', category FROM lines
)
WHERE filter_value IS NOT NULL
"""

SALES_KPIS_BY_SLICE = f"""WITH {_SLICES}
SELECT year, region, category, {_REVENUE_PROFIT_AGGREGATES}, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT product_name) AS product_names,
       coalesce({_MARGIN_PCT}, 0) AS margin_pct,
       coalesce(sum(revenue)::DOUBLE / count(DISTINCT transaction_id), 0) AS avg_order_value,
       coalesce(100 * sum(if(promotion, revenue, 0))::DOUBLE / nullif(sum(revenue), 0)::DOUBLE, 0)
           AS promotion_share_pct
FROM slices GROUP BY year, region, category
"""

MONTHLY_GROWTH_BY_SLICE = f"""WITH {_SLICES},
sold AS (
    SELECT year, region, category, date_trunc('month', sale_date)::DATE AS month_start, {_REVENUE_PROFIT_AGGREGATES}
    FROM slices GROUP BY ALL
),
spine AS (
    SELECT year, region, category,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM sold GROUP BY year, region, category
),
months AS (
    SELECT spine.*, coalesce(revenue, 0)::DECIMAL(24, 2) AS revenue
    FROM spine LEFT JOIN sold USING (year, region, category, month_start)
)
SELECT *, 100 * (revenue - lag(revenue) OVER w)::DOUBLE / nullif(lag(revenue) OVER w, 0)::DOUBLE
       AS growth_pct
FROM months WINDOW w AS (PARTITION BY year, region, category ORDER BY month_start)
"""

CATEGORY_MARGINS_BY_SLICE = f"""WITH {SALES_LINES}
SELECT *, row_number() OVER (PARTITION BY year, region ORDER BY revenue DESC, category) <= 8
       AS in_top_eight
FROM (
    SELECT year, region, category, {_REVENUE_PROFIT_AGGREGATES}, {_MARGIN_PCT} AS margin_pct
    FROM {expand_slices_sql(_LINES_WITH_YEAR, "year", "region")} GROUP BY ALL
)
"""

STORE_TOTALS_BY_SLICE = f"""WITH {_SLICES}
SELECT *, (row_number() OVER w)::INT AS position
FROM (SELECT year, region, category, store_name, {_REVENUE_PROFIT_AGGREGATES} FROM slices GROUP BY ALL)
WHERE store_name IS NOT NULL
WINDOW w AS (PARTITION BY year, region, category ORDER BY revenue DESC, store_name)
"""

TOP_PROFIT_PRODUCTS_BY_SLICE = f"""WITH {_SLICES}
SELECT *, (row_number() OVER w)::INT AS position
FROM (SELECT year, region, category, product_name, {_REVENUE_PROFIT_AGGREGATES} FROM slices GROUP BY ALL)
WINDOW w AS (PARTITION BY year, region, category ORDER BY profit DESC, product_name)
QUALIFY position <= 10
"""

PROMOTION_MARGINS_BY_SLICE = f"""WITH {_SLICES}
SELECT year, region, category, if(promotion, 'Promotion', 'No Promotion') AS promotion_status,
       {_REVENUE_PROFIT_AGGREGATES}, {_MARGIN_PCT} AS margin_pct
FROM slices GROUP BY ALL
"""

EXACT_SLICE_COUNTS = f"""WITH {_SLICES}
SELECT year, region, category, count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT customer_id) AS customers
FROM slices GROUP BY ALL
"""
