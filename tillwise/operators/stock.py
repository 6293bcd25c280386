"""Stock positions: status classification, days of cover and upserts from stock counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, every, lit, struct, when

from tillwise.functions.arithmetic import is_valid_amount, zero_if_null, round_ratio
from tillwise.functions.labels import STOCK_STATUSES, label_sort_key, stock_status
from tillwise.operators.ordering import add_row_number
from tillwise.operators.sales import last_purchase_day, purchases
from tillwise.sources.schemas import INVENTORY, STORE_PRODUCT_KEY

RECENT_DAYS = 30
NAME_COLUMNS = ["product_name", "category", "store_name", "region"]
POSITION_COLUMNS = [*INVENTORY.names, "count_id"]


def positions(inventory: DataFrame) -> DataFrame:
    """Deduplicate the inventory snapshot by store and product."""
    return inventory.dropDuplicates(STORE_PRODUCT_KEY)


def has_valid_stock() -> Column:
    """Return true where stock and reorder level are both non-null and non-negative; never null."""
    return is_valid_amount(col("stock_on_hand")) & is_valid_amount(col("reorder_level"))


def with_store_product_attributes(
    df: DataFrame, stores: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add store and product attributes. Unmatched rows get nulls, or are dropped if ``how='inner'``."""
    return (
        df.join(stores.select("store_id", "store_name", "region"), "store_id", how)
        .join(
            products.select("product_id", "product_name", "category"), "product_id", how
        )
        .select(*df.columns, *NAME_COLUMNS)
    )


def classify_stock_status(
    stock: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join stock to store and product attributes and add ``stock_status``."""
    return with_store_product_attributes(stock, stores, products, "inner").withColumn(
        "stock_status", stock_status()
    )


def count_statuses(statuses: DataFrame) -> DataFrame:
    """Count stock positions by status. Statuses with no rows are omitted."""
    return statuses.groupBy("stock_status").agg(count("*").alias("records"))


def reorder_alerts(statuses: DataFrame) -> DataFrame:
    """Rank all stock positions by severity, then by ascending stock on hand."""
    alerts = statuses.select(
        *STORE_PRODUCT_KEY,
        *["store_name", "product_name", "category"],
        *["stock_on_hand", "reorder_level", "stock_status"],
    )
    severity = label_sort_key("stock_status", STOCK_STATUSES)
    return add_row_number(
        alerts, [severity, asc_nulls_last("stock_on_hand"), *STORE_PRODUCT_KEY]
    )


def compute_recent_demand(sales: DataFrame) -> DataFrame:
    """Sum units sold per store and product in the 30 days up to the latest purchase chain-wide."""
    recent_sales = sales.filter(
        col("sale_date") > last_purchase_day(sales, RECENT_DAYS)
    )
    return (
        purchases(recent_sales, *STORE_PRODUCT_KEY)
        .groupBy(STORE_PRODUCT_KEY)
        .agg(F.sum("quantity").alias("units_last_30_days"))
    )


def with_days_of_cover(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Add recent demand and estimated days of cover to each stock position."""
    units = zero_if_null("units_last_30_days")
    scaled_stock = col("stock_on_hand").cast("bigint") * RECENT_DAYS
    return stock.join(
        compute_recent_demand(sales), STORE_PRODUCT_KEY, "left"
    ).withColumns(
        {
            "units_last_30_days": units,
            "avg_daily_demand_30d": units / RECENT_DAYS,
            "estimated_days_cover": round_ratio(scaled_stock, units, 1, half_even=True),
        }
    )


def inventory_cover(
    inventory: DataFrame, sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return all stock positions with master attributes, recent demand, days of cover and status."""
    stock_cover = with_days_of_cover(positions(inventory), sales).withColumn(
        "stock_status", stock_status()
    )
    derived_cols = [
        name for name in stock_cover.columns if name not in inventory.columns
    ]
    return with_store_product_attributes(stock_cover, stores, products).select(
        *inventory.columns, *NAME_COLUMNS, *derived_cols
    )


def latest_position() -> Column:
    """Return an aggregate that selects the latest record by ``snapshot_date``, then ``count_id``.

    Snapshot rows have a null ``count_id``, so a same-day stock count takes precedence. Using
    ``max`` makes the result independent of duplicates, row order and batch boundaries.
    """
    return F.max(struct("snapshot_date", "count_id", "stock_on_hand", "reorder_level"))


def build_opening_positions(inventory: DataFrame) -> DataFrame:
    """Convert the inventory snapshot to the schema used by ``upsert_stock_counts``."""
    return positions(inventory).select(
        *INVENTORY.names,
        lit(None).cast("bigint").alias("count_id"),
        lit("kept").alias("outcome"),
    )


def upsert_stock_counts(stored_df: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Upsert stock counts into the stored positions.

    ``outcome`` is relative to the opening snapshot for each key: 'kept', 'updated' or 'inserted'.
    """
    combined = stored_df.unionByName(
        stock_counts.select(*POSITION_COLUMNS, lit("inserted").alias("outcome"))
    )
    merged = combined.groupBy(STORE_PRODUCT_KEY).agg(
        latest_position().alias("latest"),
        every(col("outcome") == "inserted").alias("is_new"),
    )
    outcome = (
        when(col("is_new"), "inserted")
        .when(col("count_id").isNull(), "kept")
        .otherwise("updated")
    )
    return merged.select("*", "latest.*").select(
        *POSITION_COLUMNS, outcome.alias("outcome")
    )
