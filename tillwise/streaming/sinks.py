"""Idempotent streaming sinks that make micro-batches safe to replay."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import month_start
from tillwise.operators.sales import find_new_transactions
from tillwise.session import repartition_by_keys
from tillwise.sources.releases import Dataset, Draft, collect_partition_values
from tillwise.sources.workspace import materialise_to_parquet


def run_stream(
    stream_df: DataFrame,
    dataset: Dataset,
    merge_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
) -> None:
    """Apply ``merge_batch`` to each micro-batch and publish the result as an incremental release.

    Without a trigger ``interval`` such as '1 minute', the query stops after processing all
    available data. In both modes, the next run resumes from a checkpoint under the dataset root.
    """

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with dataset.publish(incremental=True) as draft:
            merge_batch(draft, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", str(dataset.root / "stream-progress"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if dataset.latest() is None:
        publish_batch(stream_df.sparkSession.createDataFrame([], stream_df.schema), 0)


@dataclass(frozen=True)
class RunningTotals:
    """An incrementally updated aggregate table that counts each transaction exactly once.

    Duplicates can arrive arbitrarily late, so no watermark can safely expire a transaction ID.
    IDs are therefore stored in a ledger table partitioned by sale month instead of the state
    store, and each micro-batch reads only the partitions for its own months. The ledger and totals
    are published together, so a batch replayed after a crash is deduplicated against the ledger
    and leaves the totals unchanged.
    """

    keys: Sequence[str]
    summarise: Callable[[DataFrame], DataFrame]
    partition: Callable[[Draft], Column]
    maxima: Sequence[str] = ()

    def merge(self, draft: Draft, batch_df: DataFrame) -> None:
        """Merge new sales into the totals, using max for ``maxima`` and sum for other measures."""
        sale_month = month_start("sale_date")
        new_sales_df = repartition_by_keys(batch_df, "transaction_id").distinct()
        partition_expr = self.partition(draft)
        if draft.tables:
            staged_df = materialise_to_parquet(new_sales_df)
            new_sales_df = find_new_transactions(
                staged_df,
                draft.read("ledger", collect_partition_values(staged_df, sale_month)),
            )
        totals_df = self.summarise(
            draft.write_partitions("ledger", new_sales_df, sale_month)
        )
        affected_partitions = set()
        if "totals" in draft.tables:
            affected_partitions = collect_partition_values(totals_df, partition_expr)
            totals_df = self._add(draft.read("totals", affected_partitions), totals_df)
        draft.write_partitions(
            "totals", totals_df, partition_expr, replacing=affected_partitions
        )

    def _add(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        agg_exprs = []
        for field in new_df.drop(*self.keys).schema:
            agg_func = F.max if field.name in self.maxima else F.sum
            agg_exprs.append(
                agg_func(field.name).cast(field.dataType).alias(field.name)
            )
        return existing_df.unionByName(new_df).groupBy(*self.keys).agg(*agg_exprs)
