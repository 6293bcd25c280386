"""Helpers for running NumPy and Python code in Spark tasks on size-bounded chunks of text."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.ragged import batch_slices, run_offsets
from tillwise.sources.workspace import ship_package

# Intermediate arrays use tens of bytes per byte of text, so Spark's batches are split to this size.
CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD = 64

Batches = Iterator[pa.RecordBatch]
Columns = Sequence


def map_tasks(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each task's chunks. It must yield lists of columns in ``schema`` order."""
    spark = df.sparkSession
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(_split_into_chunks(batches)):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    ship_package(spark)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_tasks``, but apply a stateless ``func`` to each chunk independently."""
    return map_tasks(df, lambda chunks: map(func, chunks), schema)


def align_chunks_to_groups(chunks: Batches, *keys: str) -> Batches:
    """Realign chunks sorted by ``keys`` so that no group spans a chunk boundary."""
    pending = None
    for chunk in chunks:
        batch = chunk if pending is None else pa.concat_batches([pending, chunk])
        last_group_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def _split_into_chunks(batches: Batches) -> Batches:
    for batch in batches:
        row_sizes = pa.repeat(_ROW_OVERHEAD, len(batch))
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes = pc.add(
                    row_sizes, pc.multiply(column.value_lengths().fill_null(0), 4)
                )
            elif not pa.types.is_primitive(column.type) and not pa.types.is_nested(
                column.type
            ):
                row_sizes = pc.add(row_sizes, pc.binary_length(column).fill_null(0))
        for row_slice in batch_slices(row_sizes.to_numpy(), CHUNK_BYTES):
            yield batch[row_slice]
