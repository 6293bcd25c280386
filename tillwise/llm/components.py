"""Distributed connected components, tolerant of skew from a giant component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, pmod, when

from tillwise.sources.workspace import materialise_to_parquet

SALT_BUCKETS = 4096


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *salt_cols: str
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to ``lookup_df``, which has one row per join key.

    The salt is a hash of ``salt_cols``. Each lookup row is replicated only for the salts that
    occur with its key.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(*salt_cols), lit(SALT_BUCKETS)))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], "left").drop("salt")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    The columns of ``edges_df`` are the two endpoints of each edge. Large-star and small-star steps
    alternate until the graph is a star forest (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). This takes about log(n) iterations and never increases the edge count. Each
    iteration is materialised to the shared directory.
    """
    endpoints = greatest(*edges_df.columns).alias("node"), least(
        *edges_df.columns
    ).alias("root")
    edges_df = materialise_to_parquet(
        edges_df.select(*endpoints).filter("node > root").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialise_to_parquet(_small_star(_large_star(edges_df)))
    return edges_df


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find over the edges ``left, right`` within a task.

    Updates ``roots`` in place so that each node points to the smallest node in its component.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = salted_left_join(edges_df, min_neighbours_df, "root", "node")
    return joined_df.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    return joined_df.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether each node has at most one root and no root points to another node."""
    nodes_df = edges_df.select("node").union(edges_df.select("root").distinct())
    return nodes_df.groupBy("node").count().filter(col("count") > 1).count() == 0
