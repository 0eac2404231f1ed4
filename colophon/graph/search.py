"""Multi-source breadth-first search over papers connected by shared authors."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.scaling.joins import null_safe_join, union_by_name
from colophon.storage.scratch import (
    materialize,
    materialize_and_count,
    drop_materialized,
)

_AUTHOR_KEY = ["conf_id", "address"]


def find_nearest_sources(edges: DataFrame) -> DataFrame:
    """Return ``paper_key, hops, via`` for every non-source paper reachable from a source.

    ``edges`` has ``conf_id, paper_key, address`` and a ``via`` label that is set only for sources.
    Each paper gets the minimum label among its nearest sources.

    The edges are materialized once, and each hop writes only newly reached papers. A level's
    neighbors are all in the previous, same or next level, so no growing visited set is needed.
    """
    non_source_edges = materialize(edges.where(F.isnull("via")).drop("via"))
    frontier = edges.where(F.isnotnull("via"))
    levels = []
    min_label = F.min("via").alias("via")
    for hops in count(1):
        neighbors = null_safe_join(
            non_source_edges, frontier.groupBy(_AUTHOR_KEY).agg(min_label), _AUTHOR_KEY
        )
        by_paper = union_by_name(
            [neighbors.withColumn("hops", F.lit(hops)), *levels[-2:]]
        ).groupBy("paper_key")
        level, n_reached = materialize_and_count(
            by_paper.agg(F.min("hops").alias("hops"), min_label).where(
                F.col("hops") == hops
            )
        )
        levels.append(level)
        if not n_reached:
            break
        frontier = non_source_edges.join(level, "paper_key")
    drop_materialized(non_source_edges)
    return union_by_name(levels)
