"""DuckDB reference queries for the warehouse jobs."""

from tillwise.plans.shared_sql import SALES_LINES

_MEASURES = (
    "quantity, unit_price, unit_cost, discount_pct, revenue, cost, profit, promotion"
)

WAREHOUSE_REFRESH = f"""WITH {SALES_LINES},
stock AS (SELECT DISTINCT * FROM inventory)
SELECT 'dim_product' AS table_name, count(*) AS row_count, 0::BIGINT AS left_out FROM products
UNION ALL SELECT 'dim_store', count(*), 0 FROM stores
UNION ALL SELECT 'dim_customer', count(*), 0 FROM retail_customers
UNION ALL SELECT 'dim_date', count(DISTINCT sale_date), 0 FROM pos_sales
UNION ALL
SELECT 'fact_sales', count(*), (SELECT count(DISTINCT transaction_id) FROM pos_sales) - count(*)
FROM lines
UNION ALL
SELECT 'fact_inventory', count(*), (SELECT count(*) FROM stock) - count(*)
FROM stock SEMI JOIN stores USING (store_id) SEMI JOIN products USING (product_id)
"""

DIM_DATE = """
SELECT DISTINCT strftime(sale_date, '%Y%m%d')::INT AS date_key, sale_date AS full_date,
       day(sale_date)::INT AS day, month(sale_date)::INT AS month,
       monthname(sale_date) AS month_name, quarter(sale_date)::INT AS quarter,
       year(sale_date)::INT AS year, isodow(sale_date)::INT AS day_of_week,
       dayname(sale_date) AS day_name, isodow(sale_date) >= 6 AS is_weekend
FROM pos_sales
"""

FACT_SALES_WITHOUT_KEYS = f"""WITH {SALES_LINES}
SELECT transaction_id, strftime(sale_date, '%Y%m%d')::INT AS date_key,
       product_id, customer_id, store_id, {_MEASURES}
FROM lines
"""

FACT_INVENTORY_WITHOUT_KEYS = """
SELECT DISTINCT * FROM inventory
SEMI JOIN stores USING (store_id) SEMI JOIN products USING (product_id)
"""

SALES_DETAIL_VIEW = f"""WITH {SALES_LINES}
SELECT transaction_id, full_date, year, month, month_name, quarter, day_name, is_weekend,
       product_id, product_name, category, customer_id, customer_name, customer_type,
       store_id, store_name, region, {_MEASURES}
FROM lines JOIN ({DIM_DATE}) ON full_date = sale_date
"""

_MASTERS = {"product": "products", "store": "stores", "customer": "retail_customers"}


def _dimension_merge_sql(entity: str) -> str:
    return f"""
    SELECT 'dim_{entity}', {entity}_id,
           CASE WHEN o.{entity}_id IS NULL THEN 'inserted' WHEN n.{entity}_id IS NULL THEN 'absent'
                WHEN o IS DISTINCT FROM n THEN 'updated' ELSE 'unchanged' END,
           if(n.{entity}_id IS NULL, o.{entity}_name, n.{entity}_name),
           coalesce(sales, 0), coalesce(revenue, 0)::DECIMAL(24, 2)
    FROM {_MASTERS[entity]} o FULL JOIN delivery_{entity}s n USING ({entity}_id)
    LEFT JOIN (
        SELECT {entity}_id, count(*) AS sales, sum(revenue) AS revenue FROM fact GROUP BY ALL
    ) USING ({entity}_id)"""


_HAS_KNOWN_IDS = " AND ".join(
    f"{entity}_id IN (SELECT {entity}_id FROM (FROM {table} UNION FROM delivery_{entity}s))"
    for entity, table in _MASTERS.items()
)

MERGE_OUTCOMES_WITHOUT_KEYS = f"""WITH {SALES_LINES},
fact AS (
    SELECT transaction_id, product_id, store_id, customer_id, revenue, 'unchanged' AS outcome
    FROM lines
    UNION
    SELECT transaction_id, product_id, store_id, customer_id, revenue, 'inserted'
    FROM delivery_sales ANTI JOIN lines USING (transaction_id) WHERE {_HAS_KNOWN_IDS}
)
SELECT 'fact_sales' AS table_name, transaction_id AS business_id, outcome, NULL::VARCHAR AS name,
       1::BIGINT AS transactions, coalesce(revenue, 0)::DECIMAL(24, 2) AS revenue
FROM fact
UNION ALL {" UNION ALL ".join(map(_dimension_merge_sql, _MASTERS))}
"""
