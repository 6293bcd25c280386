"""Helpers for converting Arrow batches to NumPy in tasks and summing per-partition results."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.workspace import ship_package

Batches = Iterator[pa.RecordBatch]


def to_matrix(batch: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert the given columns to a float64 matrix with one row per input row."""
    return np.column_stack(
        [np.asarray(batch[name], dtype=np.float64) for name in columns]
    )


def sum_over_partitions(
    df: DataFrame, partition_func: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length vectors that ``partition_func`` computes from each partition's batches.

    Spark does the aggregation, so the driver collects one vector regardless of the partition count.
    """

    def emit_partial_sums(batches: Batches) -> Batches:
        partial_sums = partition_func(batches)
        yield pa.record_batch(
            {"slot": np.arange(len(partial_sums)), "term": partial_sums}
        )

    ship_package(df.sparkSession)
    partial_sums_df = df.mapInArrow(emit_partial_sums, "slot bigint, term double")
    totals = partial_sums_df.groupBy("slot").agg(F.sum("term").alias("total")).toArrow()
    return np.asarray(totals.sort_by("slot")["total"])
