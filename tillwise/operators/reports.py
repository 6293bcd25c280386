"""Management reports over sales lines.

``lines`` is the output of ``sales.build_sales_lines`` or the warehouse's sales detail view. Both
have one row per transaction, so row counts equal distinct transaction counts. Sums ignore nulls,
and ratios with a zero or null denominator are null. Products and stores are grouped by name, so
those sharing a name are aggregated together.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, desc, lag, lit, when

from tillwise.functions.arithmetic import rounded_percent
from tillwise.functions.calendar import month_start
from tillwise.functions.frames import union_by_name
from tillwise.functions.labels import promotion_label
from tillwise.operators.ordering import (
    dense_rank_descending,
    add_row_number_small,
    add_row_number,
    get_top_n,
)
from tillwise.sources.schemas import TOTAL
from tillwise.sources.workspace import checkpoint

SUMMARY_COLUMNS = [
    "section",
    "label",
    "detail",
    "records",
    "units_sold",
    "revenue",
    "profit",
]


def _transaction_count() -> Column:
    return count("*").alias("transactions")


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    ]


def _margin_pct() -> Column:
    return rounded_percent(col("profit"), col("revenue"))


def _revenue_sort_order(*tiebreakers: str) -> list[Column | str]:
    return [desc("revenue"), *tiebreakers]


def overall_kpis(lines: DataFrame) -> DataFrame:
    """Return a single row of chain-wide totals and profit margin."""
    return lines.agg(
        _transaction_count(), *_sales_aggregates(), F.sum("cost").alias("cost")
    ).select(
        *[
            col(name).alias(f"total_{name}")
            for name in ("transactions", "units_sold", "revenue", "cost", "profit")
        ],
        _margin_pct().alias("profit_margin_pct"),
    )


def month_over_month_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue growth relative to the most recent prior month with sales."""
    monthly_revenue = lines.groupBy(month_start("full_date").alias("month_start")).agg(
        F.sum("revenue").alias("revenue")
    )
    prev_revenue = col("previous_month_revenue")
    return monthly_revenue.withColumn(
        "previous_month_revenue", lag("revenue").over(Window.orderBy("month_start"))
    ).withColumn(
        "mom_growth_pct", rounded_percent(col("revenue") - prev_revenue, prev_revenue)
    )


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue."""
    products = lines.groupBy("product_name", "category").agg(*_sales_aggregates())
    top_df = get_top_n(products, _revenue_sort_order("product_name", "category"), n)
    return top_df.withColumn("profit_margin_pct", _margin_pct())


def category_performance(lines: DataFrame) -> DataFrame:
    """Return totals and margin per category, ranked by revenue."""
    categories = lines.groupBy("category").agg(*_sales_aggregates())
    ranked = add_row_number_small(categories, _revenue_sort_order("category"))
    return ranked.withColumn("profit_margin_pct", _margin_pct())


def category_leaders(lines: DataFrame) -> DataFrame:
    """Return the product with the highest revenue in each category."""
    products = lines.groupBy("category", "product_name").agg(*_sales_aggregates())
    ranked = add_row_number_small(
        products, _revenue_sort_order("product_name"), within=["category"]
    )
    return ranked.filter(col("position") == 1).drop("position", "units_sold")


def store_ranking(lines: DataFrame) -> DataFrame:
    """Return totals per store with a dense rank by revenue."""
    stores = lines.groupBy("store_name", "region").agg(
        _transaction_count(), *_sales_aggregates()
    )
    return dense_rank_descending(stores, "revenue", "revenue_rank")


def top_customers(lines: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by lifetime revenue. Names are joined after the limit."""
    totals = lines.groupBy("customer_id").agg(
        _transaction_count(), *_sales_aggregates()
    )
    top_df = get_top_n(totals, _revenue_sort_order("customer_id"), n)
    enriched = top_df.join(customers, "customer_id").orderBy("position")
    return enriched.select(
        *["position", "customer_id", "customer_name", "customer_type", "transactions"],
        col("units_sold").alias("units_purchased"),
        col("revenue").alias("lifetime_revenue"),
        col("profit").alias("lifetime_profit"),
    )


def promotion_performance(lines: DataFrame) -> DataFrame:
    """Compute volume, unweighted mean discount and margin by promotion flag, including null."""
    avg_discount = rounded_percent(F.sum("discount_pct"), count("discount_pct"))
    totals = lines.groupBy("promotion").agg(
        _transaction_count(),
        *_sales_aggregates(),
        avg_discount.alias("avg_discount_pct"),
    )
    return totals.select(
        "promotion",
        promotion_label(col("promotion")).alias("promotion_type"),
        *["transactions", "units_sold", "avg_discount_pct", "revenue", "profit"],
        _margin_pct().alias("margin_pct"),
    )


def weekday_weekend_sales(lines: DataFrame) -> DataFrame:
    """Return sales totals for weekdays and weekends."""
    day_type = when(col("is_weekend"), "Weekend").otherwise("Weekday")
    return lines.groupBy(day_type.alias("day_type")).agg(
        _transaction_count(), *_sales_aggregates()
    )


def rank_customers_by_net_spend(lines: DataFrame, as_of_date: Column) -> DataFrame:
    """Compute RFM metrics per customer at ``as_of_date``, ranked by spend net of refunds."""
    customers = lines.groupBy("customer_id").agg(
        F.max("full_date").alias("last_line"),
        count("*").alias("frequency"),
        F.sum("revenue").alias("monetary_value"),
    )
    recency = (datediff(as_of_date, "last_line") + 1).alias("recency_days")
    return add_row_number(customers, [desc("monetary_value"), "customer_id"]).select(
        "position", "customer_id", recency, "frequency", "monetary_value"
    )


def insight_summary(
    lines: DataFrame, status_counts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Combine totals, top products, stores, promotions, stock status and top categories in one table.

    Sales are scanned once; sales sections roll up from totals by store, product and promotion.
    ``status_counts`` is the output of ``stock.count_statuses``.
    """
    grouped = lines.groupBy(
        "store_name", "region", "product_name", "category", "promotion"
    )
    totals = checkpoint(grouped.agg(count("*").alias("records"), *_sales_aggregates()))

    def build_section(name: str, **group_cols: Column) -> DataFrame:
        return (
            totals.groupBy(
                [column.alias(alias) for alias, column in group_cols.items()]
            )
            .agg(
                coalesce(F.sum("records"), lit(0)).alias("records"),
                F.sum("units_sold").alias("units_sold"),
                F.sum("revenue").cast(TOTAL).alias("revenue"),
                F.sum("profit").cast(TOTAL).alias("profit"),
            )
            .withColumn("section", lit(name))
        )

    is_promoted = col("promotion")
    products = build_section(
        "top_products", label=col("product_name"), detail=col("category")
    )
    categories = build_section("top_categories", label=col("category"))
    sections = [
        build_section("overall"),
        products.orderBy(_revenue_sort_order("label", "detail")).limit(top_n),
        build_section("stores", label=col("store_name"), detail=col("region")),
        build_section(
            "promotions",
            label=promotion_label(is_promoted),
            detail=when(is_promoted.isNull(), "unknown"),
        ),
        status_counts.select(
            lit("stock_status").alias("section"),
            col("stock_status").alias("label"),
            "records",
        ),
        categories.orderBy(_revenue_sort_order("label")).limit(top_n),
    ]
    return union_by_name(sections).select(
        *SUMMARY_COLUMNS, _margin_pct().alias("margin_pct")
    )
