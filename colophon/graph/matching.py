"""Maximum bipartite matching between papers and authors.

A matching is maximum if and only if it has no augmenting path: a path from an unmatched paper to
an unmatched author that alternates between unmatched and matched edges.

Every DataFrame here grows with the graph and is joined again in each iteration. Broadcasting those
that look small on disk would repeatedly send the graph through the driver, so all joins shuffle.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.scaling.joins import union_by_name, unmatched
from colophon.storage.scratch import (
    materialize,
    materialize_and_count,
    drop_materialized,
)

_AUTHOR_KEY = ["conf_id", "address"]
_EDGE_KEY = [*_AUTHOR_KEY, "paper_key"]


def find_maximum_matching(edges: DataFrame) -> DataFrame:
    """Return a maximum matching of materialized, distinct ``conf_id, address, paper_key`` edges.

    Forced edges are matched in bulk, iteratively, until every remaining paper and author has more
    than one edge. The rest of the graph is matched using augmenting paths.
    """
    edges, matchings = edges.select(_EDGE_KEY), []
    while True:
        forced, n_forced = materialize_and_count(_find_forced_edges(edges))
        matchings.append(forced)
        if not n_forced:
            matchings.append(_match_by_augmenting_paths(edges))
            break
        remaining = _merge_anti_join(
            _merge_anti_join(edges, forced, ["paper_key"]), forced, _AUTHOR_KEY
        )
        previous_edges, (edges, n_remaining) = edges, materialize_and_count(remaining)
        drop_materialized(previous_edges)
        if not n_remaining:
            break
    drop_materialized(edges)
    return union_by_name(matchings)


def _merge_anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return unmatched(left.hint("merge"), right, keys)


def _find_forced_edges(edges: DataFrame) -> DataFrame:
    """Return vertex-disjoint edges that belong to some maximum matching.

    An author or paper of degree one can always be matched to its only neighbor.
    """

    def select_leaf_edges(leaf_key: list[str], neighbor_key: list[str]) -> DataFrame:
        min_edge = F.min(F.struct(*_EDGE_KEY)).alias("link")
        degrees = edges.groupBy(leaf_key).agg(min_edge, F.count("*").alias("n_links"))
        leaf_edges = degrees.where(F.col("n_links") == 1).select("link.*")
        return leaf_edges.groupBy(neighbor_key).agg(min_edge).select("link.*")

    return (
        select_leaf_edges(_AUTHOR_KEY, ["paper_key"])
        .union(select_leaf_edges(["paper_key"], _AUTHOR_KEY))
        .distinct()
    )


def _match_by_augmenting_paths(edges: DataFrame) -> DataFrame:
    matching = edges.limit(0)
    for seed in count():
        new_edges, n_new_edges = _find_augmenting_paths(edges, matching, seed)
        if not n_new_edges:
            break
        previous_matching = matching
        matching = materialize(
            union_by_name(
                [_merge_anti_join(matching, new_edges, ["paper_key"]), new_edges]
            )
        )
        drop_materialized(previous_matching, new_edges)
    return matching


def _find_augmenting_paths(
    edges: DataFrame, matching: DataFrame, seed: int
) -> tuple[DataFrame, int]:
    """Return the new edges of a set of disjoint augmenting paths, and the number of those edges.

    The result is empty only if no augmenting path exists. A search tree grows from each unmatched
    paper, one level per iteration, until it reaches an unmatched author. Each author is assigned
    to a single tree by hash, so paths from different trees cannot overlap.
    """

    def pick_by_hash(*columns: str) -> Column:
        return F.min_by(
            F.struct(*columns), F.xxhash64("tree", "address", F.lit(seed))
        ).alias("it")

    path_type = "ARRAY<STRUCT<address STRING, paper_key BIGINT>>"
    candidates = _merge_anti_join(edges, matching, ["paper_key"]).withColumns(
        {"tree": F.col("paper_key"), "path": F.array().cast(path_type)}
    )
    levels = []
    while True:
        extended = candidates.withColumn(
            "path", F.array_append("path", F.struct("address", "paper_key"))
        )
        assignments = (
            extended.groupBy(_AUTHOR_KEY)
            .agg(pick_by_hash("tree", "path"))
            .select(*_AUTHOR_KEY, "it.*")
        )
        level, n_matched = materialize_and_count(
            assignments.join(matching.hint("merge"), _AUTHOR_KEY, "left"),
            F.isnotnull("paper_key"),
        )
        levels.append(level)
        visited = union_by_name(levels)
        path_ends = visited.where(F.isnull("paper_key"))
        if not n_matched:
            break
        frontier = _merge_anti_join(level, path_ends, ["tree"]).select(
            "paper_key", "tree", "path"
        )
        candidates = _merge_anti_join(
            edges.join(frontier.hint("merge"), "paper_key"), visited, _AUTHOR_KEY
        )
    path_per_tree = path_ends.groupBy("conf_id", "tree").agg(pick_by_hash("path"))
    edges_and_count = materialize_and_count(
        path_per_tree.select("conf_id", F.inline("it.path"))
    )
    drop_materialized(*levels)
    return edges_and_count
