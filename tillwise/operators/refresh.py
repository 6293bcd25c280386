"""Change detection for incrementally refreshing demand features from new and late-arriving sales."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, date_add, isnull, struct, when, xxhash64

from tillwise.functions.calendar import DateRange
from tillwise.operators.demand import DAY_KEY, LOOKBACK_DAYS, Demand
from tillwise.operators.sales import is_purchase
from tillwise.sources.schemas import STORE_PRODUCT_KEY
from tillwise.sources.workspace import materialise_to_parquet


def compute_grid_signature(demand: Demand) -> str:
    """Fingerprint the start date, stores and products. Changing any also affects historical rows."""
    store_hashes = demand.stores.select(xxhash64("store_id").alias("hash"))
    product_hashes = demand.products.select(
        xxhash64("product_id", "product_name", "category")
    )
    return f"{demand.period.first}:{store_hashes.union(product_hashes).agg(bit_xor('hash')).first()[0]}"


def find_changed_rows(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return ``new_df`` rows that differ from ``stored_df``, with ``change_type`` 'new' or 'changed'."""
    values = struct([name for name in new_df.columns if name not in DAY_KEY])
    joined = new_df.join(
        stored_df.select(*DAY_KEY, values.alias("old")), DAY_KEY, "left"
    )
    change_type = when(isnull("old"), "new").when(col("old") != values, "changed")
    return joined.select(*new_df.columns, change_type.alias("change_type")).dropna(
        subset="change_type"
    )


def find_delivery_changes(
    demand: Demand, stored_df: DataFrame, stored_period: DateRange, batch_df: DataFrame
) -> DataFrame:
    """Find feature rows added or changed by ``batch_df``. The grid signature must be unchanged.

    Only potentially affected rows are compared: new dates and the four weeks from a late sale.
    """
    late_sales = batch_df.filter(is_purchase() & stored_period.covers("sale_date"))
    affected_ranges = materialise_to_parquet(
        late_sales.groupBy(STORE_PRODUCT_KEY).agg(
            F.min("sale_date").alias("reach_start"),
            date_add(F.max("sale_date"), LOOKBACK_DAYS).alias("reach_end"),
        )
    )
    start_date = affected_ranges.agg(F.min("reach_start")).first()[
        0
    ] or stored_period.last + timedelta(1)
    refresh_period = DateRange(
        max(start_date, demand.feature_days.first), demand.period.last
    )
    sale_date = col("sale_date")
    is_affected = (sale_date > stored_period.last) | sale_date.between(
        col("reach_start"), col("reach_end")
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df.join(affected_ranges, STORE_PRODUCT_KEY, "left")
            .filter(is_affected)
            .select(df.columns)
        )

    recent_df = stored_df.filter(refresh_period.covers("sale_date"))
    return find_changed_rows(
        filter_affected(demand.features(refresh_period)), filter_affected(recent_df)
    )
