"""Management reports on sales with a matching store, product and customer.

Each job accepts a directory of raw tables or an output directory containing a saved warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillwise.functions.frames import union_by_name
from tillwise.operators import reports, stock, warehouse
from tillwise.plans.books import (
    ReportSource,
    WarehouseSource,
    resolve_report_source,
    find_warehouse_release,
)
from tillwise.plans.job import Job
from tillwise.plans.warehouse import warehouse_refresh
from tillwise.session import map_concurrently
from tillwise.sources.schemas import TOTAL

# Report name -> (builder function, key columns, primary metric column).
REPORT_PACK: dict[str, tuple[Callable[[ReportSource], DataFrame], list[str], str]] = {
    "overall_kpis": (
        lambda source: reports.overall_kpis(source.lines),
        [],
        "total_revenue",
    ),
    "monthly_sales_view": (
        lambda source: warehouse.apply_view(
            warehouse.MONTHLY_SALES_VIEW, dated_sales=source.lines
        ),
        ["year", "month"],
        "revenue",
    ),
    "month_over_month_growth": (
        lambda source: reports.month_over_month_growth(source.lines),
        ["month_start"],
        "revenue",
    ),
    "top_products": (
        lambda source: reports.top_products(source.lines),
        ["product_name", "category"],
        "revenue",
    ),
    "category_performance": (
        lambda source: reports.category_performance(source.lines),
        ["category"],
        "revenue",
    ),
    "store_ranking": (
        lambda source: reports.store_ranking(source.lines),
        ["store_name", "region"],
        "revenue",
    ),
    "top_customers": (
        lambda source: reports.top_customers(source.lines, source.customers),
        ["customer_id"],
        "lifetime_revenue",
    ),
    "promotion_performance": (
        lambda source: reports.promotion_performance(source.lines),
        ["promotion"],
        "revenue",
    ),
    "reorder_alerts": (
        lambda source: stock.reorder_alerts(source.statuses),
        ["store_id", "product_id"],
        "stock_on_hand",
    ),
    "warehouse_rfm_report": (
        lambda source: reports.rank_customers_by_net_spend(
            source.lines, source.last_day
        ),
        ["customer_id"],
        "monetary_value",
    ),
    "weekday_weekend_sales": (
        lambda source: reports.weekday_weekend_sales(source.lines),
        ["day_type"],
        "revenue",
    ),
    "category_leaders": (
        lambda source: reports.category_leaders(source.lines),
        ["category", "product_name"],
        "revenue",
    ),
}


def _read_sales_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return resolve_report_source(spark, input_dir).lines


def overall_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute total transactions, units, revenue, cost, profit and margin."""
    return reports.overall_kpis(_read_sales_lines(spark, input_dir))


def monthly_sales_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register ``vw_monthly_sales``: revenue, cost, profit, units and transactions by month."""
    sales_lines = _read_sales_lines(spark, input_dir)
    return warehouse.register_view(
        "vw_monthly_sales", warehouse.MONTHLY_SALES_VIEW, dated_sales=sales_lines
    )


def month_over_month_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly revenue and its growth over the previous month with sales."""
    return reports.month_over_month_growth(_read_sales_lines(spark, input_dir))


def top_products(spark: SparkSession, input_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue."""
    return reports.top_products(_read_sales_lines(spark, input_dir), count)


def category_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute units, revenue, profit and margin per category, ranked by revenue."""
    return reports.category_performance(_read_sales_lines(spark, input_dir))


def category_leaders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top product by revenue in each category."""
    return reports.category_leaders(_read_sales_lines(spark, input_dir))


def store_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank stores by revenue."""
    return reports.store_ranking(_read_sales_lines(spark, input_dir))


def top_customers(spark: SparkSession, input_dir: str, *, count: int = 20) -> DataFrame:
    """Return the top ``count`` customers by lifetime revenue."""
    source = resolve_report_source(spark, input_dir)
    return reports.top_customers(source.lines, source.customers, count)


def promotion_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare promotional and non-promotional sales by volume, discount and margin."""
    return reports.promotion_performance(_read_sales_lines(spark, input_dir))


def weekday_weekend_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare weekday and weekend sales."""
    return reports.weekday_weekend_sales(_read_sales_lines(spark, input_dir))


def warehouse_rfm_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute recency, frequency and net spend (RFM) for known customers, highest spend first."""
    source = resolve_report_source(spark, input_dir)
    return reports.rank_customers_by_net_spend(source.lines, source.last_day)


def insight_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise totals, top products, stores, promotions, stock status and top categories."""
    source = resolve_report_source(spark, input_dir)
    return reports.insight_summary(source.lines, stock.count_statuses(source.statuses))


def warehouse_report_pack(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all twelve business reports together from a single warehouse release.

    Reads the saved warehouse in ``input_dir``, or builds one first if given raw tables. Returns an
    index of the published rows with each row's keys, primary metric and rank.
    """
    job = Job(spark, input_dir, output_dir)
    release = find_warehouse_release(spark, input_dir) or job.result_of(
        warehouse_refresh
    )
    source = WarehouseSource(release)
    with job.publish(
        "warehouse_report_pack", warehouse_release=release.number
    ) as draft:
        saved_reports = map_concurrently(
            spark,
            lambda name: draft.write(name, REPORT_PACK[name][0](source)),
            REPORT_PACK,
        )
    return union_by_name(
        _to_report_pack_rows(name, df) for name, df in saved_reports.items()
    )


def _to_report_pack_rows(report_name: str, rows: DataFrame) -> DataFrame:
    _, key_columns, metric_column = REPORT_PACK[report_name]
    label, detail, *_ = *map(col, key_columns), lit(None), lit(None)
    rank_columns = [
        col(name) for name in ("position", "revenue_rank") if name in rows.columns
    ]
    return rows.select(
        lit(report_name).alias("report"),
        label.cast("string").alias("label"),
        detail.cast("string").alias("detail"),
        col(metric_column).cast(TOTAL).alias("amount"),
        coalesce(*rank_columns, lit(None)).cast("bigint").alias("position"),
    )
