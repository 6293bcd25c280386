"""Streaming aggregations of POS transactions. Late data is included and duplicates are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from tillwise.functions.calendar import month_start
from tillwise.functions.frames import alias_columns
from tillwise.operators import customers, demand
from tillwise.operators.sales import enrich_matched_sales, is_purchase
from tillwise.plans.job import Job
from tillwise.session import repartition_by_keys
from tillwise.sources.releases import HASH_BUCKETS
from tillwise.streaming.sinks import RunningTotals, run_stream


def _maintain_running_totals(
    job: Job,
    dataset_name: str,
    sales_df: DataFrame,
    totals: RunningTotals,
    interval: str | None,
) -> DataFrame:
    dataset = job.dataset(dataset_name)
    run_stream(sales_df, dataset, totals.merge, interval)
    return dataset.latest().read("totals")


def _compute_daily_totals(purchased: DataFrame) -> DataFrame:
    return demand.daily_totals(repartition_by_keys(purchased, *demand.DAY_KEY))


def stream_daily_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate demand by day, store and product."""
    job = Job(spark, input_dir, output_dir)
    measures = ["quantity", "revenue", "profit", "discount_pct", "promotion"]
    purchases_df = job.tables.stream("pos_sales", files_per_batch).filter(is_purchase())
    totals_df = _maintain_running_totals(
        job,
        "stream_daily_demand",
        purchases_df.select("transaction_id", *demand.DAY_KEY, *measures),
        RunningTotals(
            demand.DAY_KEY, _compute_daily_totals, lambda _: month_start("sale_date")
        ),
        interval,
    )
    return totals_df.select(*demand.DAY_KEY, *alias_columns(demand.demand_measures()))


def _compute_monthly_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        month_start("sale_date").alias("month_start"), "region", "category"
    ).agg(
        count("*").alias("transactions"),
        F.sum("quantity").alias("units_sold"),
        *[F.sum(name).alias(name) for name in ("revenue", "cost", "profit")],
    )


def stream_monthly_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate monthly sales by region and category, excluding unmatched IDs."""
    job = Job(spark, input_dir, output_dir)
    tables = job.tables
    sales_df = tables.stream("pos_sales", files_per_batch)
    enriched_df = enrich_matched_sales(
        sales_df, tables.products, tables.stores, tables.customers
    ).select(
        "transaction_id",
        col("full_date").alias("sale_date"),
        *["region", "category", "quantity", "revenue", "cost", "profit"],
    )
    group_keys = ["month_start", "region", "category"]
    totals = RunningTotals(
        group_keys, _compute_monthly_totals, lambda _: year("month_start")
    )
    return _maintain_running_totals(
        job, "stream_monthly_sales", enriched_df, totals, interval
    )


def stream_customer_rfm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Keep every buyer's last purchase, frequency and spend current.

    Recency changes for everyone each day, so it is worked out on reading and not stored. Sales
    without a customer share one stored row, because they too can set the latest day.
    """
    job = Job(spark, input_dir, output_dir)
    purchases_df = job.tables.stream("pos_sales", files_per_batch).filter(is_purchase())
    totals = RunningTotals(
        ["customer_id"],
        customers.customer_totals,
        lambda draft: draft.hash_partition(["customer_id"], buckets),
        ["last_purchase"],
    )
    totals_df = _maintain_running_totals(
        job,
        "stream_customer_rfm",
        purchases_df.select("transaction_id", "sale_date", "customer_id", "revenue"),
        totals,
        interval,
    )
    return customers.with_recency(
        totals_df, totals_df.agg(F.max("last_purchase")).scalar()
    )
