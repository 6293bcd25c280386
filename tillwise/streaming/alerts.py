"""Raise and clear low-stock alerts from a stream of stock counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import stock
from tillwise.plans.job import Job
from tillwise.sources.releases import HASH_BUCKETS, Draft, collect_partition_values
from tillwise.sources.schemas import STORE_PRODUCT_KEY
from tillwise.sources.tables import RetailTables
from tillwise.sources.workspace import checkpoint
from tillwise.streaming.sinks import run_stream

ALERT_COLUMNS = [
    *STORE_PRODUCT_KEY,
    *["store_name", "product_name", "count_id", "snapshot_date"],
    *["stock_on_hand", "reorder_level", "stock_status"],
]


def _update_alerts(
    tables: RetailTables, buckets: int, draft: Draft, current_counts: DataFrame
) -> None:
    """Idempotently upsert or delete the alert for each store-product key in the micro-batch."""
    current_counts = checkpoint(current_counts)
    status_df = stock.classify_stock_status(
        current_counts, tables.stores, tables.products
    )
    alerts_df = status_df.filter(col("stock_status") != "OK").select(ALERT_COLUMNS)
    affected_partitions = set()
    partition_expr = draft.hash_partition(STORE_PRODUCT_KEY, buckets)
    if draft.tables:
        affected_partitions = collect_partition_values(current_counts, partition_expr)
        unchanged_df = draft.read("alerts", affected_partitions).join(
            current_counts, STORE_PRODUCT_KEY, "left_anti"
        )
        alerts_df = alerts_df.unionByName(unchanged_df)
    draft.write_partitions(
        "alerts", alerts_df, partition_expr, replacing=affected_partitions
    )


def stream_reorder_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Maintain alerts for store-product pairs whose latest count is at or near the reorder level.

    Streaming state holds the latest count per pair, so late data cannot overwrite a newer count.
    """
    job = Job(spark, input_dir, output_dir)
    counts_df = job.tables.stream("stock_counts", files_per_batch).filter(
        stock.has_valid_stock()
    )
    latest_counts_df = (
        counts_df.groupBy(STORE_PRODUCT_KEY)
        .agg(stock.latest_position().alias("now"))
        .select(*STORE_PRODUCT_KEY, "now.*")
    )
    dataset = job.dataset("stream_reorder_alerts")
    run_stream(
        latest_counts_df,
        dataset,
        partial(_update_alerts, job.tables, buckets),
        interval,
    )
    return dataset.latest().read("alerts")
