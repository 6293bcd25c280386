"""Row numbering and ranking without shuffling an entire table or group to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tillwise.sources.workspace import checkpoint, materialise_to_parquet

SortOrder = Sequence[Column | str]

# monotonically_increasing_id puts the row offset in the lower 33 bits and the partition id above.
_ROW_BITS = 33


def get_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``position``. Each task emits at most ``n`` rows."""
    return add_row_number_small(df.orderBy(*order_by).limit(n), order_by)


def add_row_number_small(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a ``position`` column using a window. For small inputs, e.g. models or categories."""
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.select(position.alias("position"), "*")


def add_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort a DataFrame of any size and prepend a consecutive, 1-based ``position`` column.

    Rows are numbered within range partitions; only the partition sizes are collected. The
    sorted rows are checkpointed because recomputation could sample different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    first_position = expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    position = first_position + col("_id") % 2**_ROW_BITS
    return sorted_df.select(position.alias("position"), *df.columns)


def add_row_number_by_group(
    df: DataFrame, group_cols: list[str], order_by: SortOrder
) -> DataFrame:
    """Like ``add_row_number``, but restart at 1 in each group. Group keys must not be null."""
    numbered = add_row_number(df, [*group_cols, *order_by])
    offsets = materialise_to_parquet(
        numbered.groupBy(group_cols).agg(F.min("position").alias("_start"))
    )
    position = col("position") - col("_start") + 1
    return numbered.join(offsets, group_cols).select(
        position.alias("position"), *df.columns
    )


def dense_rank_descending(df: DataFrame, column: str, rank_col: str) -> DataFrame:
    """Add a dense rank by ``column`` in descending order, with nulls last."""
    df = checkpoint(df)
    distinct_values = df.select(col(column).alias("_value")).distinct()
    ranks = add_row_number(distinct_values, [desc("_value")])
    return df.join(ranks, col(column).eqNullSafe(col("_value"))).select(
        *df.columns, col("position").cast("int").alias(rank_col)
    )
