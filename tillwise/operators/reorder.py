"""Reorder recommendations based on recent demand, and purchasing worklists."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, when

from tillwise.functions.arithmetic import clip_at_zero, ceil_ratio, percent
from tillwise.functions.labels import (
    LOW_STOCK_FACTOR,
    at_reorder_level,
    near_reorder_level,
    label_sort_key,
    translate,
)
from tillwise.operators.ordering import add_row_number, get_top_n
from tillwise.operators.slices import totals_by_slice
from tillwise.operators.stock import RECENT_DAYS
from tillwise.sources.schemas import STORE_PRODUCT_KEY

# Inventory actions, highest priority first.
ACTIONS = ("URGENT", "REORDER", "REVIEW", "WATCH", "OK")


@dataclass(frozen=True)
class ReorderPolicy:
    """Reorder settings: forecast horizon, days of safety stock and the WATCH threshold.

    Output column names, including ``forecast_14d_demand``, do not change with the policy.
    """

    forecast_days: int = 14
    safety_days: int = 7
    watch_factor: float = LOW_STOCK_FACTOR

    def reasons(self) -> dict[str, str]:
        """Return the user-facing explanation for each action."""
        return {
            "URGENT": f"At the recent rate of sale, stock lasts {self.safety_days} days or less.",
            "REORDER": f"Stock is at the reorder level or lasts {self.forecast_days} days or less.",
            "REVIEW": "Stock is low but nothing sold lately; review it by hand before ordering.",
            "WATCH": "The product is selling and its stock is close to the reorder level.",
            "OK": "Stock is sufficient for recent demand.",
        }


def needs_order() -> Column:
    """Return true for actions that require an immediate order."""
    return col("inventory_action").isin("URGENT", "REORDER")


def recommend_reorders(
    stock_cover: DataFrame, policy: ReorderPolicy = ReorderPolicy()
) -> DataFrame:
    """Add target stock, order quantity, action and reason to ``stock.with_days_of_cover`` output.

    The target is the greater of forecast demand and the reorder level, plus safety stock.
    Quantities are scaled by 30 to use integer arithmetic; floating-point error would otherwise
    round some orders up by one unit.
    """
    units = col("units_last_30_days")
    days_cover = col("estimated_days_cover")
    scaled_forecast = units * policy.forecast_days
    scaled_safety = units * policy.safety_days
    scaled_level = col("reorder_level").cast("bigint") * RECENT_DAYS
    scaled_quantities = {
        "avg_daily_demand_30d": units,
        "forecast_14d_demand": scaled_forecast,
        "safety_stock": scaled_safety,
        "demand_based_target": scaled_forecast + scaled_safety,
        "policy_target_stock": scaled_level + scaled_safety,
        "target_stock": greatest(scaled_forecast, scaled_level) + scaled_safety,
    }
    shortfall = ceil_ratio(scaled_quantities["target_stock"], RECENT_DAYS) - col(
        "stock_on_hand"
    )
    needs_review = (units == 0) & at_reorder_level()
    action = (
        when(needs_review, "REVIEW")
        .when(units == 0, "OK")
        .when(days_cover <= policy.safety_days, "URGENT")
        .when(at_reorder_level() | (days_cover <= policy.forecast_days), "REORDER")
        .when(near_reorder_level(policy.watch_factor), "WATCH")
        .otherwise("OK")
    )
    quantity_cols = {
        name: F.round(x / RECENT_DAYS, 2) for name, x in scaled_quantities.items()
    }
    recommendation_cols = {
        "recommended_reorder_qty": when(needs_review, 0).otherwise(
            clip_at_zero(shortfall)
        ),
        "inventory_action": action,
    }
    return stock_cover.withColumns(quantity_cols | recommendation_cols).withColumn(
        "recommendation_reason", translate("inventory_action", policy.reasons())
    )


def _priority_sort_order() -> list[Column | str]:
    return [
        label_sort_key("inventory_action", ACTIONS),
        desc("recommended_reorder_qty"),
        *STORE_PRODUCT_KEY,
    ]


def get_top_reorders(recommendations: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` recommendations by priority. Requires store and product name columns."""
    display_df = recommendations.select(
        *STORE_PRODUCT_KEY,
        *[
            "store_name",
            "product_name",
            "stock_on_hand",
            "reorder_level",
            "avg_daily_demand_30d",
        ],
        *["estimated_days_cover", "recommended_reorder_qty", "inventory_action"],
    )
    return get_top_n(display_df, _priority_sort_order(), n)


def build_worklist(recommendations: DataFrame) -> DataFrame:
    """Rank the stock positions that need an order by urgency, then by descending order quantity."""
    reorders = recommendations.filter(needs_order()).select(
        *STORE_PRODUCT_KEY,
        *[
            "store_name",
            "product_name",
            "inventory_action",
            "stock_on_hand",
            "reorder_level",
        ],
        *["estimated_days_cover", "recommended_reorder_qty", "recommendation_reason"],
    )
    return add_row_number(reorders, _priority_sort_order())


def sum_reorder_units_by_store(recommendations: DataFrame) -> DataFrame:
    """Sum the recommended quantities of immediate orders by store name."""
    reorders = recommendations.filter(needs_order() & col("store_name").isNotNull())
    return reorders.groupBy("store_name").agg(
        F.sum("recommended_reorder_qty").alias("recommended_reorder_qty")
    )


def count_actions(recommendations: DataFrame, latest_snapshot: Column) -> DataFrame:
    """Count stock positions per action for each region and category slice, including zero counts."""
    filter_cols = ["region", "category"]
    counts = {action: count_if(col("inventory_action") == action) for action in ACTIONS}
    slices = totals_by_slice(
        recommendations, filter_cols, [], counts | {"total_records": count("*")}
    )
    unpivoted = slices.unpivot(
        [*filter_cols, "total_records"], list(ACTIONS), "inventory_action", "records"
    )
    return unpivoted.select(
        *filter_cols,
        *["inventory_action", "records", "total_records"],
        percent(col("records"), col("total_records")).alias("share_pct"),
        latest_snapshot.alias("latest_snapshot_date"),
    )
