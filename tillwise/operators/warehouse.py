"""The star schema: four dimensions, two fact tables and the reporting views over them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillwise.functions.arithmetic import zero_if_null
from tillwise.functions.calendar import calendar_attributes, date_key
from tillwise.functions.frames import alias_columns
from tillwise.operators.sales import SALE_ID_COLUMNS, SalesByCustomer, promotion_flag
from tillwise.operators.stock import positions
from tillwise.sources.schemas import INVENTORY, STORE_PRODUCT_KEY, TOTAL

# Each entity has a table dim_<entity>, a business key <entity>_id and a surrogate key <entity>_key.
ENTITIES = ("product", "customer", "store")
SALE_MEASURES = (
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_pct",
    "revenue",
    "cost",
    "profit",
)

# Views are defined in SQL so that a catalog can store them. Placeholders name the input relations.
# Join customers first: that join may shuffle the sales, while the others only add columns.
# Every key matches exactly one customer. Using a left join on distinct keys lets Spark eliminate
# the join when a query selects no customer columns.
SALES_DETAIL_VIEW = """
    SELECT f.transaction_id,
           d.full_date, d.year, d.month, d.month_name, d.quarter, d.day_name, d.is_weekend,
           p.product_id, p.product_name, p.category,
           c.customer_id, c.customer_name, c.customer_type,
           s.store_id, s.store_name, s.region,
           f.quantity, f.unit_price, f.unit_cost, f.discount_pct,
           f.revenue, f.cost, f.profit, f.promotion
    FROM {fact_sales} f
    LEFT JOIN (
        SELECT customer_key, any_value(customer_id) AS customer_id,
               any_value(customer_name) AS customer_name, any_value(customer_type) AS customer_type
        FROM {dim_customer}
        GROUP BY customer_key
    ) c USING (customer_key)
    JOIN {dim_date} d USING (date_key)
    JOIN {dim_product} p USING (product_key)
    JOIN {dim_store} s USING (store_key)
"""

# ``dated_sales`` has one row per transaction, so count(*) is the transaction count.
MONTHLY_SALES_VIEW = """
    SELECT year, month, month_name,
           sum(revenue) AS revenue, sum(cost) AS cost, sum(profit) AS profit,
           sum(quantity) AS units_sold, count(*) AS transactions
    FROM {dated_sales}
    GROUP BY year, month, month_name
"""

CUSTOMER_SEGMENTS_VIEW = """
    SELECT customer_id, c.customer_name, c.customer_type, c.join_date,
           s.recency, s.frequency, s.monetary, s.cluster, s.segment
    FROM {customer_segments} s
    LEFT JOIN {dim_customer} c USING (customer_id)
"""

INVENTORY_DECISIONS_VIEW = """
    SELECT store_id, s.store_name, s.region, product_id, p.product_name, p.category,
           r.* EXCEPT (store_id, product_id)
    FROM {reorder_recommendations} r
    LEFT JOIN {dim_store} s USING (store_id)
    LEFT JOIN {dim_product} p USING (product_id)
"""


def with_surrogate_key(df: DataFrame, key_col: str, key_offset: int = 0) -> DataFrame:
    """Prepend a unique, non-consecutive surrogate key above ``key_offset``, without a shuffle.

    The keys depend on how rows are partitioned, so write or checkpoint the result before any
    other table references them.
    """
    return df.select(
        (monotonically_increasing_id() + (key_offset + 1)).alias(key_col), "*"
    )


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the largest surrogate key in use, or 0 if the DataFrame is empty."""
    return df.agg(zero_if_null(F.max(key_col))).first()[0]


def build_dimension(
    master: DataFrame, entity: str, existing: DataFrame | None = None
) -> DataFrame:
    """Build a dimension by assigning a surrogate key to every master row.

    If an ``existing`` dimension is given, upsert into it (SCD Type 1), preserving surrogate keys.
    Rows no longer in the master table are retained because loaded facts reference them.
    """
    key_col, id_col = f"{entity}_key", f"{entity}_id"
    if existing is None:
        return with_surrogate_key(master, key_col)
    retired = existing.join(master, id_col, "left_anti")
    matched = existing.select(key_col, id_col).join(master, id_col)
    inserted = with_surrogate_key(
        master.join(existing, id_col, "left_anti"),
        key_col,
        get_max_key(existing, key_col),
    )
    return inserted.unionByName(matched).unionByName(retired)


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct sale date."""
    full_date = col("full_date")
    dates = sales.select(col("sale_date").alias("full_date")).distinct()
    return dates.select(
        date_key(full_date).alias("date_key"),
        full_date,
        *alias_columns(calendar_attributes(full_date)),
    )


def _resolve_surrogate_keys(
    df: DataFrame, dimensions: Mapping[str, DataFrame], *entities: str
) -> DataFrame:
    for entity in entities:
        key_lookup = dimensions[f"dim_{entity}"].select(f"{entity}_id", f"{entity}_key")
        df = df.join(key_lookup, f"{entity}_id")
    return df


def build_keyed_sales(
    sales: DataFrame, dimensions: Mapping[str, DataFrame], key_offset: int = 0
) -> DataFrame:
    """Return transactions that match all three dimensions, with surrogate and business keys.

    ``sales_key`` is greater than ``key_offset``. Sorting each partition by date keeps the keys
    deterministic across task retries, and lets readers of the fact table skip row groups by date.
    """
    customers = dimensions["dim_customer"].select("customer_id", "customer_key")
    lines = SalesByCustomer(sales, *SALE_ID_COLUMNS).join(customers)
    resolved = _resolve_surrogate_keys(lines, dimensions, "product", "store").select(
        "transaction_id",
        date_key(col("sale_date")).alias("date_key"),
        *[f"{entity}_key" for entity in ENTITIES],
        *[f"{entity}_id" for entity in ENTITIES],
        *SALE_MEASURES,
        promotion_flag().alias("promotion"),
    )
    sorted_sales = resolved.sortWithinPartitions("date_key", "transaction_id")
    keyed_sales = with_surrogate_key(sorted_sales, "sales_key", key_offset)
    return keyed_sales.select("transaction_id", "sales_key", *resolved.columns[1:])


def build_sales_fact(
    sales: DataFrame, dimensions: Mapping[str, DataFrame], key_offset: int = 0
) -> DataFrame:
    """Build the sales fact table: ``build_keyed_sales`` without the business keys."""
    return build_keyed_sales(sales, dimensions, key_offset).drop(*SALE_ID_COLUMNS)


def build_keyed_inventory(
    inventory: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return stock positions that match both dimensions, with surrogate and business keys."""
    resolved = _resolve_surrogate_keys(
        positions(inventory), dimensions, "product", "store"
    ).select("product_key", "store_key", *INVENTORY.names)
    return with_surrogate_key(
        resolved.sortWithinPartitions(STORE_PRODUCT_KEY), "inventory_key"
    )


def build_inventory_fact(
    inventory: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the inventory fact table: ``build_keyed_inventory`` without the business keys."""
    return build_keyed_inventory(inventory, dimensions).drop(*STORE_PRODUCT_KEY)


def get_dimension_merge_outcomes(
    entity: str, before: DataFrame, after: DataFrame, master: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return each dimension row's outcome from merging ``master``, with its sales totals."""
    key_col, id_col = f"{entity}_key", f"{entity}_id"
    attributes = struct(*master.columns)
    previous = before.select(
        id_col, col(key_col).alias("key_before"), attributes.alias("earlier")
    )
    source_ids = master.select(id_col, lit(True).alias("delivered"))
    sales_totals = fact.groupBy(key_col).agg(
        count("*").alias("rows"), F.sum("revenue").alias("revenue")
    )
    outcome = (
        when(isnull("key_before"), "inserted")
        .when(isnull("delivered"), "absent")
        .when(attributes == col("earlier"), "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(previous, id_col, "left")
        .join(source_ids, id_col, "left")
        .join(sales_totals, key_col, "left")
        .select(
            lit(f"dim_{entity}").alias("table_name"),
            col(id_col).alias("business_id"),
            outcome.alias("outcome"),
            col(f"{entity}_name").alias("name"),
            zero_if_null("rows").alias("transactions"),
            zero_if_null("revenue").cast(TOTAL).alias("revenue"),
            "key_before",
            col(key_col).alias("key_after"),
        )
    )


def get_sales_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return sales merge outcomes in the ``get_dimension_merge_outcomes`` schema, minus ``name``."""
    previous = before.select("transaction_id", col("sales_key").alias("key_before"))
    return after.join(previous, "transaction_id", "left").select(
        lit("fact_sales").alias("table_name"),
        col("transaction_id").alias("business_id"),
        when(isnull("key_before"), "inserted").otherwise("unchanged").alias("outcome"),
        lit(1).cast("bigint").alias("transactions"),
        zero_if_null("revenue").cast(TOTAL).alias("revenue"),
        "key_before",
        col("sales_key").alias("key_after"),
    )


def build_sales_lines_from_star(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows of the sales detail view, for reports that select a subset of its columns.

    Every key matches exactly one dimension row. Using left joins on distinct keys lets Spark
    eliminate the join to any dimension that a report does not use.
    """
    lines = star_tables["fact_sales"]
    for entity in ("date", *ENTITIES):
        join_key = f"{entity}_key"
        attributes = (
            star_tables[f"dim_{entity}"].drop(*SALE_MEASURES).dropDuplicates([join_key])
        )
        lines = lines.join(attributes, join_key, "left")
    return lines


def apply_view(view_sql: str, **relations: DataFrame) -> DataFrame:
    """Run one of the view queries above against the given DataFrames."""
    spark = next(iter(relations.values())).sparkSession
    return spark.sql(view_sql, **relations)


def register_view(name: str, view_sql: str, **relations: DataFrame) -> DataFrame:
    """Register a temporary view over the given DataFrames and return it as a DataFrame."""
    view = apply_view(view_sql, **relations)
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)
