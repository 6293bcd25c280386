"""Spark session defaults and helpers for partitioning and running actions concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# The library uses no broadcast hints: Spark broadcasts a join side only when its size is under the
# threshold. Larger joins are shuffled, and adaptive query execution splits skewed partitions.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8
ROWS_PER_TASK = 4_000_000
# For stages that hold nearly every row of a task in a hash table.
GROUPED_ROWS_PER_TASK = 250_000

K = TypeVar("K")
T = TypeVar("T")


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillwise")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def estimate_num_partitions(
    spark: SparkSession, rows: int, per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate a partition count from ``rows`` when shuffle size understates a stage's cost."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / per_task))


def repartition_by_keys(
    frame: DataFrame, *keys: Column | str, rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before a high-cardinality aggregation. Counts ``rows`` if not given.

    By default, Spark aggregates each input split and then each shuffle partition. Both are sized
    by compressed bytes, which can put millions of narrow rows in a single hash table.
    """
    rows = frame.count() if rows is None else rows
    return frame.repartition(
        estimate_num_partitions(frame.sparkSession, rows, GROUPED_ROWS_PER_TASK), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that a small table does not leave the cluster idle.

    Threads inherit the caller's job group and tags. Results follow the order of ``actions``.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[K], T], keys: Iterable[K]
) -> dict[K, T]:
    """Run ``action`` concurrently for each key and return the results by key."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )
