"""Pre-aggregated sales dashboard metrics for every filter combination.

Dashboards query these small tables with ``slices.select_slice`` instead of scanning the sales
table on each interaction. Unlike in the management reports, null amounts are treated as 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    sequence,
    when,
    xxhash64,
)

from tillwise.functions.arithmetic import zero_if_null, percent, ratio
from tillwise.functions.calendar import month_start
from tillwise.functions.labels import promotion_label
from tillwise.operators.ordering import add_row_number_small, add_row_number_by_group
from tillwise.operators.slices import into_slices, totals_by_slice
from tillwise.sources.schemas import TOTAL

FILTER_COLUMNS = ["year", "region", "category"]

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14
SKETCHED_IDS = {"transactions": "transaction_id", "customers": "customer_id"}


def _revenue_profit_aggregates() -> dict[str, Column]:
    return {"revenue": F.sum("revenue"), "profit": F.sum("profit")}


def _margin_pct() -> Column:
    return percent(col("profit"), col("revenue"))


def compute_kpis(lines: DataFrame) -> DataFrame:
    """Compute KPIs per slice. Ratios are 0 when the denominator is 0."""
    aggregates = _revenue_profit_aggregates() | {
        "units_sold": F.sum("quantity"),
        "transactions": count("*"),
        "promoted": F.sum(when(col("promotion"), col("revenue"))),
    }
    product_totals = totals_by_slice(
        lines, FILTER_COLUMNS, ["product_name"], aggregates
    )
    slice_totals = product_totals.groupBy(FILTER_COLUMNS).agg(
        *[
            F.sum(name).cast(product_totals.schema[name].dataType).alias(name)
            for name in aggregates
        ],
        count("product_name").alias("product_names"),
    )
    ratios = {
        "margin_pct": zero_if_null(_margin_pct()),
        "avg_order_value": zero_if_null(ratio(col("revenue"), col("transactions"))),
        "promotion_share_pct": zero_if_null(percent(col("promoted"), col("revenue"))),
    }
    return slice_totals.withColumns(ratios).drop("promoted")


def compute_monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue and growth per slice, zero-filling gaps between months with sales."""
    with_month = lines.withColumn("sold_month", month_start("full_date"))
    monthly_revenue = totals_by_slice(
        with_month, FILTER_COLUMNS, ["sold_month"], {"revenue": F.sum("revenue")}
    )
    slice_window = Window.partitionBy(FILTER_COLUMNS)
    next_sales_month = lead("sold_month").over(slice_window.orderBy("sold_month"))
    month_ranges = monthly_revenue.withColumn(
        "until", coalesce(add_months(next_sales_month, -1), "sold_month")
    )
    months = month_ranges.withColumn(
        "month_start",
        explode(sequence("sold_month", "until", expr("INTERVAL 1 MONTH"))),
    )
    revenue = when(col("month_start") == col("sold_month"), col("revenue")).otherwise(0)
    filled = months.select(
        *FILTER_COLUMNS, "month_start", revenue.cast(TOTAL).alias("revenue")
    )
    prev_revenue = lag("revenue").over(slice_window.orderBy("month_start"))
    return filled.withColumn(
        "growth_pct", percent(col("revenue") - prev_revenue, prev_revenue)
    )


def compute_category_margins(lines: DataFrame) -> DataFrame:
    """Compute category margins per year and region slice, flagging the top eight by revenue."""
    filter_cols = ["year", "region"]
    categories = totals_by_slice(
        lines, filter_cols, ["category"], _revenue_profit_aggregates()
    )
    ranked = add_row_number_small(
        categories, [desc("revenue"), "category"], within=filter_cols
    )
    derived_cols = {"margin_pct": _margin_pct(), "in_top_eight": col("position") <= 8}
    return ranked.withColumns(derived_cols).drop("position")


def compute_store_totals(lines: DataFrame) -> DataFrame:
    """Compute revenue and profit per slice and store name, ranked by revenue."""
    stores = totals_by_slice(
        lines.dropna(subset="store_name"),
        FILTER_COLUMNS,
        ["store_name"],
        _revenue_profit_aggregates(),
    )
    ranked = add_row_number_by_group(
        stores, FILTER_COLUMNS, [desc("revenue"), "store_name"]
    )
    return ranked.select(*stores.columns, col("position").cast("int"))


def get_top_profit_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` product names by profit in each slice."""
    products = totals_by_slice(
        lines, FILTER_COLUMNS, ["product_name"], _revenue_profit_aggregates()
    )
    ranked = add_row_number_small(
        products, [desc("profit"), "product_name"], within=FILTER_COLUMNS
    )
    return ranked.filter(col("position") <= n).select(*products.columns, "position")


def compute_promotion_margins(lines: DataFrame) -> DataFrame:
    """Compute margins for promoted and non-promoted sales per slice."""
    labelled = lines.withColumn("promotion_status", promotion_label(col("promotion")))
    totals = totals_by_slice(
        labelled, FILTER_COLUMNS, ["promotion_status"], _revenue_profit_aggregates()
    )
    return totals.withColumn("margin_pct", _margin_pct())


def build_hll_sketches(lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of transactions and customers per year, region and category.

    Sketches ignore duplicates, so ``lines`` need not be deduplicated. Ids are hashed first
    because the sketch would otherwise ignore empty strings.
    """
    return lines.groupBy(FILTER_COLUMNS).agg(
        *[
            hll_sketch_agg(xxhash64(column), SKETCH_BITS).alias(name)
            for name, column in SKETCHED_IDS.items()
        ]
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``build_hll_sketches`` outputs to estimate distinct transactions and customers per slice."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in SKETCHED_IDS
    ]
    return into_slices(sketches, FILTER_COLUMNS).groupBy(FILTER_COLUMNS).agg(*estimates)
