"""DuckDB reference queries for baseline errors on the rolling cross-validation folds."""

from tillwise.plans.demand_models_sql import BASELINE_ERRORS, METRICS

BASELINE_CROSS_VALIDATION = f"""WITH {BASELINE_ERRORS}
SELECT (6 - days_ago // 30)::INT AS fold, model, min(sale_date) AS validation_start,
       max(sale_date) AS validation_end, count(*) AS validation_rows, {METRICS}
FROM errors WHERE days_ago BETWEEN 90 AND 179 GROUP BY ALL
"""

HARDEST_PRODUCTS = f"""WITH {BASELINE_ERRORS}
SELECT (row_number() OVER (ORDER BY sum(round(7 * abs(error))) DESC, product_id))::INT AS position,
       product_id, product_name, category, count(*) AS observations, {METRICS}, avg(error) AS bias
FROM errors WHERE days_ago BETWEEN 90 AND 179 AND model = 'Rolling 7 Baseline'
GROUP BY product_id, product_name, category
QUALIFY position <= 10
"""
