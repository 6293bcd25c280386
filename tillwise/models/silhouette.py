"""Approximate Euclidean silhouette scores without computing all pairwise distances.

MLlib's evaluator uses squared distances, which give a different score. Euclidean distance has no
equivalent closed form, so each group is summarised as a bounded set of grid cells and distances are
computed from points to cells. The cost is linear in the number of points, and a group's score is
typically within 0.001 of the exact value. Cells are broadcast one block of groups at a time, and
each point tracks the running minimum of its mean distance to other groups.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillwise.errors import DataError
from tillwise.functions.arithmetic import zero_if_null
from tillwise.models.batches import Batches, to_matrix
from tillwise.models.cells import finest_grid, summarise
from tillwise.operators.ordering import add_row_number
from tillwise.sources.workspace import materialise_to_parquet, ship_package

GROUPS_PER_BLOCK = 64
DISTANCE_BATCH_SIZE = 60_000
ROUNDING_TOLERANCE = 1e-5


def silhouette_by_group(
    points_df: DataFrame, coordinates: tuple[str, ...], group_col: str
) -> DataFrame:
    """Return the ``customers`` count and mean ``silhouette_score`` per non-null ``group_col`` value.

    Single-point groups score 0. Raises ``DataError`` if there are fewer than two groups.
    """
    spark = points_df.sparkSession
    points_df = points_df.dropna(subset=group_col).select(group_col, *coordinates)
    group_stats_df = points_df.groupBy(group_col).agg(
        count("*").alias("customers"),
        array([avg(name) for name in coordinates]).alias("centre"),
        sqrt(sum(var_pop(name) for name in coordinates) / len(coordinates)).alias(
            "radius"
        ),
    )
    group_stats_df = materialise_to_parquet(add_row_number(group_stats_df, [group_col]))
    if (num_groups := group_stats_df.count()) < 2:
        raise DataError("a silhouette needs at least two groups")
    indexed_df = points_df.join(group_stats_df, group_col)
    cells_df = _summarise_cells(indexed_df, coordinates)

    ship_package(spark)
    initial_distances = lit(0.0).alias("own_total"), lit(np.inf).alias("between")
    distances_df = indexed_df.select(
        "position", "customers", *coordinates, *initial_distances
    )
    for start in range(1, num_groups + 1, GROUPS_PER_BLOCK):
        block_df = cells_df.filter(
            col("position").between(start, start + GROUPS_PER_BLOCK - 1)
        )
        summary = spark.sparkContext.broadcast(block_df.toArrow().sort_by("position"))
        update_fn = partial(_update_distances, summary, coordinates)
        distances_df = materialise_to_parquet(
            distances_df.mapInArrow(update_fn, distances_df.schema)
        )
        summary.destroy()

    intra_distance = try_divide("own_total", col("customers") - 1)
    denominator = greatest(intra_distance, "between")
    score = zero_if_null(
        when(
            denominator > ROUNDING_TOLERANCE,
            (col("between") - intra_distance) / denominator,
        )
    )
    scores_df = distances_df.groupBy("position").agg(
        avg(score).alias("silhouette_score")
    )
    return group_stats_df.join(scores_df, "position").select(
        group_col, "customers", "silhouette_score"
    )


def _summarise_cells(indexed_df: DataFrame, coordinates: tuple[str, ...]) -> DataFrame:
    """Fit a grid to each group and return the weight, variance and centroid of each cell."""
    standardised = [
        zero_if_null(try_divide(col(name) - col("centre")[axis], "radius"))
        for axis, name in enumerate(coordinates)
    ]
    grids_df = materialise_to_parquet(
        indexed_df.groupBy("position").agg(finest_grid(standardised).alias("grid"))
    )
    gridded_df = indexed_df.join(grids_df, "position")
    return materialise_to_parquet(
        summarise(gridded_df, coordinates, standardised, col("grid"), ["position"])
    )


def _update_distances(
    summary: Broadcast, coordinates: tuple[str, ...], batches: Batches
) -> Batches:
    """Update each point's total intra-group distance and mean distance to the nearest other group."""
    cells = summary.value
    group_ids, group_offsets = np.unique(cells["position"], return_index=True)
    group_sizes = np.add.reduceat(np.asarray(cells["weight"]), group_offsets)
    for batch in batches:
        totals = _total_distances(
            to_matrix(batch, coordinates), cells, coordinates, group_offsets
        )
        is_own_group = np.asarray(batch["position"])[:, None] == group_ids
        nearest_distance = np.where(is_own_group, np.inf, totals / group_sizes).min(
            axis=1
        )
        own_total = np.asarray(batch["own_total"]) + (totals * is_own_group).sum(axis=1)
        columns = [
            *batch.columns[:-2],
            own_total,
            np.minimum(batch["between"], nearest_distance),
        ]
        yield pa.record_batch(columns, schema=batch.schema)


def _total_distances(
    points: np.ndarray,
    cells: pa.Table,
    coordinates: tuple[str, ...],
    group_offsets: np.ndarray,
) -> np.ndarray:
    """Estimate each point's total distance to each group, whose cells start at ``group_offsets``."""
    centroids = to_matrix(cells, coordinates)
    weights = np.asarray(cells["weight"], float)
    # Only variance orthogonal to the point-centroid direction increases the mean distance to a cell.
    orthogonal_var = np.asarray(cells["variance"]) * (1 - 1 / points.shape[1])
    # One matrix product gives |p|^2 - 2 p . c + |c|^2 + orthogonal_var for all points p and centroids c.
    left = np.column_stack(
        [np.square(points).sum(axis=1), -2 * points, np.ones(len(points))]
    )
    right = np.vstack(
        [
            np.ones(len(cells)),
            centroids.T,
            np.square(centroids).sum(axis=1) + orthogonal_var,
        ]
    )
    totals = np.empty((len(points), len(group_offsets)))
    chunk_size = max(1, DISTANCE_BATCH_SIZE // len(cells))
    for start in range(0, len(points), chunk_size):
        distances = left[start : start + chunk_size] @ right
        np.sqrt(np.abs(distances, out=distances), out=distances)
        distances *= weights
        totals[start : start + chunk_size] = np.add.reduceat(
            distances, group_offsets, axis=1
        )
    return totals
