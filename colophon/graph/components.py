"""Connected components by iterative graph contraction.

The edges are partitioned, and each task contracts every component in its partition to one root.
A node that appears in multiple partitions connects their roots. These connections form a much
smaller graph, which is contracted in turn until the remaining edges fit in a single partition.
"""

from collections.abc import Sequence
from itertools import count
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.graph.kernels import find_roots
from colophon.scaling.joins import null_safe_join
from colophon.storage.scratch import (
    materialize,
    materialize_and_count,
    drop_materialized,
)

# This many edges take a few hundred megabytes of memory per task.
EDGES_PER_TASK = 500_000

# Below this fraction of a full partition, the overhead of another task outweighs its benefit.
_MIN_PARTITION_FRACTION = 1 / 20


def build_star_edges(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build edges ``a, b`` that connect each node to the minimum node with the same ``keys``.

    A key shared by n nodes produces n - 1 edges rather than one edge per pair.
    """
    centers = df.groupBy(*keys).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("highest")
    )
    spokes = df.select(*keys, F.col(node_col).alias("b"))
    edges = null_safe_join(spokes, centers.where(F.col("a") != F.col("highest")), keys)
    return edges.where(F.col("a") != F.col("b")).select("a", "b").distinct()


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column with the representative node of each row's connected component."""
    levels, stale_dfs = [], []
    for seed in count():
        edges, n_edges = materialize_and_count(edges)
        n_partitions = _choose_partition_count(df.sparkSession, n_edges, edges_per_task)
        roots = materialize(_find_roots_by_partition(edges, n_partitions, seed))
        drop_materialized(edges, *stale_dfs)
        stale_dfs = [roots]
        if n_partitions == 1:
            break
        first_root = F.min_by("root", F.xxhash64("root", F.lit(seed))).alias("a")
        levels.append(materialize(roots.groupBy("node").agg(first_root)))
        root_links = null_safe_join(roots, levels[-1], ["node"]).where(
            F.col("a") != F.col("root")
        )
        edges = root_links.select("a", F.col("root").alias("b")).distinct()
    for level in reversed(levels):
        previous_roots = roots
        roots = materialize(_map_to_roots(level, "a", roots, "root").drop("a"))
        drop_materialized(previous_roots, level)
    return _map_to_roots(df, node_col, roots, "component")


def _choose_partition_count(
    spark: SparkSession, n_edges: int, edges_per_task: int
) -> int:
    """Choose enough partitions to respect ``edges_per_task`` and, if worthwhile, use all cores."""
    full_partitions = n_edges / edges_per_task
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(full_partitions / _MIN_PARTITION_FRACTION),
    )
    return max(ceil(full_partitions), parallelism, 1)


def _find_roots_by_partition(
    edges: DataFrame, n_partitions: int, seed: int
) -> DataFrame:
    """Find each partition's roots, ranked by a per-iteration hash to avoid worst-case node orders."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranks = {f"rank_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    partitioned = (
        edges.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    return partitioned.withColumns(ranks).mapInArrow(
        find_roots, f"node {node_type}, root {node_type}"
    )


def _map_to_roots(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    joined_df = null_safe_join(df, roots.toDF(node_col, "_root"), [node_col], "left")
    return joined_df.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")
