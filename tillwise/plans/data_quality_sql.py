"""DuckDB reference queries for the data quality reports."""


def _count_sql(table: str, condition: str) -> str:
    return f"SELECT count(*) FROM {table} WHERE {condition}"


def _orphan_count_sql(table: str, column: str, master: str) -> str:
    return _count_sql(
        table,
        f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {master})",
    )


def _duplicate_count_sql(table: str, key: str) -> str:
    return f"SELECT count(*) - count(DISTINCT {key}) FROM {table}"


_TABLES = ("pos_sales", "products", "stores", "retail_customers", "inventory")
_CHECKS = {
    "sales_repeated_key": _duplicate_count_sql("pos_sales", "transaction_id"),
    "sales_null_customer": _count_sql("pos_sales", "customer_id IS NULL"),
    "sales_unknown_store": _orphan_count_sql("pos_sales", "store_id", "stores"),
    "sales_unknown_product": _orphan_count_sql("pos_sales", "product_id", "products"),
    "sales_unknown_customer": _orphan_count_sql(
        "pos_sales", "customer_id", "retail_customers"
    ),
    "sales_quantity": _count_sql("pos_sales", "quantity <= 0"),
    "sales_negative_amount": _count_sql("pos_sales", "revenue < 0 OR cost < 0"),
    "sales_promotion": _count_sql(
        "pos_sales", "promotion IS NULL OR promotion NOT IN (0, 1)"
    ),
    "sales_discount": _count_sql(
        "pos_sales", "discount_pct IS NULL OR discount_pct NOT BETWEEN 0 AND 1"
    ),
    "sales_unpromoted_discount": _count_sql(
        "pos_sales", "promotion = 0 AND discount_pct <> 0"
    ),
    "sales_date": _count_sql(
        "pos_sales", "sale_date NOT BETWEEN '2025-01-01' AND '2026-09-30'"
    ),
    "inventory_repeated_key": _duplicate_count_sql(
        "inventory", "(store_id, product_id)"
    ),
    "inventory_unknown_store": _orphan_count_sql("inventory", "store_id", "stores"),
    "inventory_unknown_product": _orphan_count_sql(
        "inventory", "product_id", "products"
    ),
    "inventory_stock": _count_sql(
        "inventory", "stock_on_hand IS NULL OR stock_on_hand < 0"
    ),
    "inventory_level": _count_sql(
        "inventory", "reorder_level IS NULL OR reorder_level < 0"
    ),
    "products_key": _duplicate_count_sql("products", "product_id"),
    "stores_key": _duplicate_count_sql("stores", "store_id"),
    "customers_key": _duplicate_count_sql("retail_customers", "customer_id"),
    "empty_tables": " + ".join(
        f"(SELECT (count(*) = 0)::BIGINT FROM {t})" for t in _TABLES
    ),
}

_RESULTS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, ({query}) AS violations"
    for name, query in _CHECKS.items()
)

RAW_DATA_QUALITY = f"SELECT *, violations = 0 AS passed FROM ({_RESULTS})"

ORPHAN_IDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS id_column, {column} AS id_value,
               count(*) AS row_count
        FROM (SELECT DISTINCT * FROM {table}) ANTI JOIN {master} USING ({column}) GROUP BY ALL"""
    for table, column, master in [
        ("pos_sales", "store_id", "stores"),
        ("pos_sales", "product_id", "products"),
        ("pos_sales", "customer_id", "retail_customers"),
        ("inventory", "store_id", "stores"),
        ("inventory", "product_id", "products"),
    ]
)

_PRICED = """priced AS (
    SELECT DISTINCT *, unit_price::DECIMAL(24, 2) * quantity * (1 - discount_pct) AS due_revenue,
           unit_cost::DECIMAL(24, 2) * quantity AS due_cost
    FROM pos_sales
)"""

SALES_ARITHMETIC_AUDIT = f"""WITH {_PRICED},
amounts AS (
    SELECT transaction_id, 'revenue' AS measure, revenue AS booked,
           due_revenue::DECIMAL(30, 6) AS exact FROM priced
    UNION ALL SELECT transaction_id, 'cost', cost, due_cost::DECIMAL(30, 6) FROM priced
    UNION ALL SELECT transaction_id, 'profit', profit, (revenue - cost)::DECIMAL(30, 6) FROM priced
)
SELECT transaction_id, measure, if(booked - exact IS NULL, 'missing', 'mismatch') AS problem,
       booked, round(exact, 2)::DECIMAL(24, 2) AS expected
FROM amounts WHERE coalesce(abs(booked - exact) > 0.011 + 0.00001 * abs(exact), true)
"""

REPRICED_SALES = f"""WITH {_PRICED}
SELECT transaction_id, quantity, unit_price, unit_cost, discount_pct,
       round(due_revenue, 2)::DECIMAL(14, 2) AS revenue, due_cost::DECIMAL(14, 2) AS cost,
       round(due_revenue - due_cost, 2)::DECIMAL(14, 2) AS profit
FROM priced
"""

FORECAST_SNAPSHOT_CHECKS = """WITH counts AS (
    SELECT model, count(*) AS rows_checked,
           count(*) - count(*) FILTER (isfinite(forecast_quantity) AND forecast_quantity >= 0)
               AS invalid_quantity,
           count(*) - count(DISTINCT (forecast_date, store_id, product_id)) AS repeated_day,
           count(*) FILTER (as_of_date <> (SELECT max(as_of_date) FROM demand_plans))
               AS other_cutoff,
           count(*) FILTER (forecast_date - as_of_date <> horizon_day) AS date_mismatch
    FROM demand_plans GROUP BY model
)
SELECT model, check_name, rows_checked, violations, violations = 0 AS passed
FROM counts
UNPIVOT (violations FOR check_name IN (invalid_quantity, repeated_day, other_cutoff, date_mismatch))
"""
