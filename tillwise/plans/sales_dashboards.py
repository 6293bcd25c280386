"""Sales dashboard tables, pre-aggregated for each combination of year, region and category filters.

Each job accepts a directory of raw tables or an output directory containing a saved warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sales_dashboard
from tillwise.operators.slices import filter_values
from tillwise.plans.books import resolve_report_source
from tillwise.plans.job import Job


def sales_filter_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the year, region and category filter values for the sales dashboards."""
    sales_lines = resolve_report_source(spark, input_dir).lines_with_resends
    return filter_values(sales_lines, sales_dashboard.FILTER_COLUMNS)


def sales_kpis_by_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute sales KPIs for each filter combination."""
    return sales_dashboard.compute_kpis(resolve_report_source(spark, input_dir).lines)


def monthly_growth_by_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute gap-filled monthly revenue and growth for each filter combination."""
    return sales_dashboard.compute_monthly_growth(
        resolve_report_source(spark, input_dir).lines
    )


def category_margins_by_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute category margins per year and region filter, flagging the top eight by revenue."""
    return sales_dashboard.compute_category_margins(
        resolve_report_source(spark, input_dir).lines
    )


def store_totals_by_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute revenue and profit per store for each filter combination."""
    return sales_dashboard.compute_store_totals(
        resolve_report_source(spark, input_dir).lines
    )


def promotion_margins_by_slice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute promotional and non-promotional sales margins for each filter combination."""
    return sales_dashboard.compute_promotion_margins(
        resolve_report_source(spark, input_dir).lines
    )


def top_profit_products_by_slice(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 10
) -> DataFrame:
    """Export the top ``count`` products by profit for each filter combination to CSV."""
    job = Job(spark, input_dir, output_dir)
    top_products = sales_dashboard.get_top_profit_products(
        resolve_report_source(spark, input_dir).lines, count
    )
    return job.save("top_profit_products_by_slice", top_products, "csv", count=count)


def approx_slice_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save mergeable HLL sketches and use them to estimate distinct transactions and customers."""
    job = Job(spark, input_dir, output_dir)
    sales_lines = resolve_report_source(spark, input_dir).lines_with_resends
    with job.publish("approx_slice_counts") as draft:
        sketches = draft.write(
            "sketches", sales_dashboard.build_hll_sketches(sales_lines)
        )
    return sales_dashboard.estimate_distinct_counts(sketches)
