"""DuckDB reference queries for the processed tables."""

from tillwise.plans.shared_sql import (
    STOCK_COVER,
    FEATURES,
    PANEL,
    PURCHASES,
    RFM,
    STOCK_STATUS,
)

ENRICHED_SALES = f"""WITH {PURCHASES}
SELECT s.* EXCLUDE (posted_at), product_name, category, store_name, region, customer_type,
       year(sale_date)::INT AS year, month(sale_date)::INT AS month,
       (isodow(sale_date) - 1)::INT AS day_of_week, (isodow(sale_date) >= 6)::INT AS is_weekend
FROM purchases s
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN retail_customers USING (customer_id)
"""

DAILY_DEMAND = f"""WITH {PURCHASES}
SELECT sale_date, store_id, product_id, sum(quantity)::BIGINT AS quantity,
       coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue,
       coalesce(sum(profit), 0)::DECIMAL(24, 2) AS profit,
       coalesce(avg(discount_pct), 0)::DOUBLE AS avg_discount,
       coalesce(avg(promotion), 0)::DOUBLE AS promotion_rate
FROM purchases GROUP BY ALL
"""

DENSE_DEMAND_PANEL = f"WITH {PANEL} SELECT * FROM panel"

DEMAND_FEATURES = f"WITH {FEATURES} SELECT * FROM features"


def _z_score_sql(expr: str) -> str:
    return f"coalesce(({expr} - avg({expr}) OVER ()) / nullif(stddev_pop({expr}) OVER (), 0), 0)"


CUSTOMER_RFM = f"""WITH {RFM}
SELECT *, {_z_score_sql("recency")} AS recency_z,
       {_z_score_sql("ln(1 + frequency)")} AS frequency_z,
       {_z_score_sql("ln(1 + greatest(monetary, 0))")} AS monetary_z
FROM rfm
"""

INVENTORY_COVER = f"""WITH {STOCK_COVER}
SELECT store_id, product_id, snapshot_date, stock_on_hand, reorder_level,
       product_name, category, store_name, region, units_last_30_days,
       units_last_30_days / 30 AS avg_daily_demand_30d, estimated_days_cover,
       {STOCK_STATUS} AS stock_status
FROM cover
LEFT JOIN stores USING (store_id)
LEFT JOIN (SELECT product_id, product_name, category FROM products) USING (product_id)
"""

FEATURE_BUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, sum({control_col})::BIGINT AS control_total
        FROM ({query})"""
    for name, control_col, query in [
        ("enriched_sales", "quantity", ENRICHED_SALES),
        ("demand_features", "quantity", DEMAND_FEATURES),
        ("customer_rfm", "frequency", CUSTOMER_RFM),
        ("inventory_cover", "units_last_30_days", INVENTORY_COVER),
    ]
)
