"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an *equivalence class*, which one of them represents
   in all later steps.
2. Classes that share a PartEnum signature form a *candidate group*, and overlapping groups are
   merged into the one with the lower id. This keeps each class in few groups, however many
   signatures it shares.
3. The members of a group are compared exactly, in *tiles* of bounded size. A group that needs
   several tiles is first pruned of members that share only boilerplate with the others.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.graph.components import build_star_edges, with_connected_components
from colophon.llm.arrays import RaggedArray, is_duplicated, mix64, hash_to_bucket
from colophon.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Columns,
    semi_join_docs,
    join_null_safe,
    chunks,
    batch_to_columns,
    select_keyed_texts,
    map_chunks,
    choose_task_count,
    without,
)
from colophon.llm.exchange import exchange, coalesce_batches
from colophon.llm.partenum import SimilarityConfig
from colophon.scaling.joins import null_safe_join, matched, unmatched
from colophon.storage.scratch import (
    materialize,
    materialize_and_count,
    drop_materialized,
)

# Approximate limits on the bytes and members per block. A tile is one or two blocks of a group.
BLOCK_BYTES = 2 << 20
BLOCK_MEMBERS = 1 << 10

_SHINGLES_PER_SHARD = 2_000_000
_MATRIX_ENTRIES = 1 << 22
_EDGE_SCHEMA = "a long, b long, n_shared long, n_either long"


class JaccardJoinResult(NamedTuple):
    """All similar pairs, stored per equivalence class to avoid enumerating pairs of duplicates."""

    members: DataFrame
    """``doc_id, n_shingles, class_id``, where ``class_id`` is the lowest id with the same set."""

    links: DataFrame
    """``class_a, class_b, similarity`` for each pair of similar classes, the lower id first."""


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all similar pairs. A text without words forms a singleton class with no links."""
    doc_digests, classes = _build_equivalence_classes(docs, similarity)
    members, texts = _build_candidate_groups(docs, classes, similarity)
    candidates = _prune_dissimilar_members(members, texts, similarity)
    tiles = _build_block_pair_tiles(candidates.withColumn("settled", F.lit(False)))
    links = materialize(_compare_tiles(tiles, texts, similarity, np.nonzero).distinct())
    drop_materialized(members, candidates, texts)
    for side in "ab":
        links = null_safe_join(
            links, classes.select("node", "doc_id").toDF(side, f"id_{side}"), [side]
        )
    class_ids = classes.select("digest", F.col("doc_id").alias("class_id"))
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    return JaccardJoinResult(
        null_safe_join(doc_digests, class_ids, ["digest"], "left").select(
            "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
        ),
        links.select(
            sorted_ids[0], sorted_ids[1], F.col("n_shared") / F.col("n_either")
        ).toDF("class_a", "class_b", "similarity"),
    )


def find_similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, text_key, n_shingles, component_id, is_first`` for each document.

    ``component_id`` is the lowest id in the document's connected component of the similarity graph,
    and ``is_first`` marks the component's representative. A text without words has no edges. A row
    with a null id is linked like any other, but is the representative only if no member has an id.

    Only enough edges to connect each component are kept, so the cost of a large cluster of similar
    texts is linear in its size rather than quadratic.
    """
    doc_digests, classes = _build_equivalence_classes(docs, similarity)
    members, texts = _build_candidate_groups(docs, classes, similarity)
    find_edges = partial(
        _compare_tiles, texts=texts, similarity=similarity, choose=_spanning_pairs
    )
    edges = materialize(
        find_edges(_build_overlapping_tiles(members)).select("a", "b").distinct()
    )
    large_groups = members.where(F.col("n_blocks") > 1)
    if not large_groups.isEmpty():
        candidates = _prune_dissimilar_members(large_groups, texts, similarity)
        marked = materialize(_mark_largest_component(candidates, edges))
        edges = edges.union(
            find_edges(_build_block_pair_tiles(marked)).select("a", "b")
        ).distinct()
    components = materialize(with_connected_components(classes, "node", edges))
    drop_materialized(members, texts, classes)
    min_keys = components.groupBy("component").agg(_min_doc_key().alias("first"))
    representatives = null_safe_join(components, min_keys, ["component"]).select(
        "digest", "first"
    )
    first_key = F.coalesce("first", F.struct(*DOC_KEY))
    return null_safe_join(doc_digests, representatives, ["digest"], "left").select(
        *DOC_KEY,
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        (first_key == F.struct(*DOC_KEY)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for each component's representative document, preserving all columns."""
    key_counts = materialize(
        find_similarity_components(docs, similarity)
        .groupBy(*DOC_KEY, "is_first")
        .count()
    )
    is_repeated = F.col("count") > 1
    unique_docs = without(docs, key_counts.where(is_repeated | ~F.col("is_first")))
    repeated_docs = semi_join_docs(
        docs, key_counts.where(is_repeated & F.col("is_first"))
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _min_doc_key() -> Column:
    """Aggregate to the lowest ``DOC_KEY`` of a group, ordering null ids last."""
    return F.min_by(F.struct(*DOC_KEY), F.struct(F.isnull("doc_id"), *DOC_KEY))


def _build_equivalence_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set ``digest``, and each non-empty set's ``node`` and lowest key."""
    similarity.check()

    def compute_digests(chunk: pa.RecordBatch) -> Columns:
        values, offsets = similarity.shingles(chunk["text"])
        digests = [
            xxhash.xxh3_128_digest(values[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return {
            **batch_to_columns(chunk),
            "n_shingles": np.diff(offsets),
            "digest": digests,
        }

    texts = select_keyed_texts(docs).withColumn("n_bytes", F.octet_length("text"))
    schema = f"{DOC_KEY_SCHEMA}, n_bytes int, n_shingles long, digest binary"
    doc_digests = materialize(map_chunks(texts, compute_digests, schema))
    by_digest = doc_digests.where(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    classes = by_digest.agg(
        _min_doc_key().alias("first"), F.max("n_bytes").alias("n_bytes")
    )
    numbered = classes.select(
        "*", "first.*", F.monotonically_increasing_id().alias("node")
    )
    return doc_digests, materialize(numbered.drop("first"))


def _build_candidate_groups(
    docs: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the group members (``pivot, node, blocks, n_blocks``) and texts (``node, text``)."""
    texts = select_keyed_texts(docs)
    class_texts = join_null_safe(
        texts, classes.select(*DOC_KEY, "node"), DOC_KEY, "inner"
    ).select("node", "text")
    n_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = choose_task_count(docs, n_shingles, _SHINGLES_PER_SHARD)
    # Routing of frequent signatures depends on row order, so sort to make it deterministic.
    source = class_texts.sortWithinPartitions("node"), partial(
        _route_signatures, similarity, n_shards
    )
    shared = materialize(
        exchange(
            [source], n_shards, _keep_shared_signatures, "signature long, node long"
        )
    )
    star_edges = build_star_edges(shared, "node", ["signature"])
    endpoints = star_edges.select("a", F.explode(F.array("a", "b"))).toDF(
        "pivot", "node"
    )
    memberships = materialize(endpoints.distinct())
    block_fraction = F.greatest(
        F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_MEMBERS)
    )
    class_sizes = classes.select(
        "node", *DOC_KEY, F.least(block_fraction, F.lit(0.5)).alias("blocks")
    )
    merged = materialize(
        null_safe_join(_merge_groups(memberships), class_sizes, ["node"])
    )
    matched_texts = join_null_safe(
        texts, merged.select("node", *DOC_KEY).distinct(), DOC_KEY, "inner"
    )
    member_texts = materialize(
        matched_texts.select("node", "text").dropDuplicates(["node"])
    )
    group_sizes = merged.groupBy("pivot").agg(F.ceil(F.sum("blocks")).alias("n_blocks"))
    members = materialize(null_safe_join(merged.drop(*DOC_KEY), group_sizes, ["pivot"]))
    drop_materialized(shared, memberships, merged)
    return members, member_texts


def _merge_groups(memberships: DataFrame) -> DataFrame:
    """Reassign each whole group to the lowest pivot that any of its members belongs to."""
    min_pivots = memberships.groupBy("node").agg(F.min("pivot").alias("home"))
    targets = (
        null_safe_join(memberships, min_pivots, ["node"])
        .groupBy("pivot")
        .agg(F.min("home").alias("home"))
    )
    return (
        null_safe_join(memberships, targets, ["pivot"])
        .select("home", "node")
        .toDF("pivot", "node")
        .distinct()
    )


def _prune_dissimilar_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of multi-block groups with too many unique shingles to reach the threshold."""

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.shingles(chunk["text"])
        row_indices = shingle_sets.owners()
        set_columns = {
            "node": chunk["node"].take(row_indices),
            "size": shingle_sets.lengths[row_indices],
        }
        return {"shingle": shingle_sets.values.view(np.int64), **set_columns}

    is_large = F.col("n_blocks") > 1
    large_group_texts = matched(texts, members.where(is_large), ["node"])
    numerator, denominator = similarity.ratio.as_integer_ratio()
    dissimilar = (
        map_chunks(
            large_group_texts, explode_shingles, "shingle long, node long, size long"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .where(F.col("n") == 1)
        .groupBy("node", "size")
        .count()
        .where(
            (F.col("size") - F.col("count")) * denominator < F.col("size") * numerator
        )
    )
    remaining = unmatched(members.where(is_large), dissimilar, ["node"])
    return materialize(remaining.union(members.where(~is_large)))


def _route_signatures(
    similarity: SimilarityConfig, n_shards: int, batches: Batches
) -> Batches:
    """Assign signatures to shards. Two occurrences prove one is shared, so later ones are salted."""

    def compute_signatures(chunk: pa.RecordBatch) -> pa.RecordBatch:
        signatures, row_indices = similarity.signatures(
            similarity.shingles(chunk["text"])
        )
        return pa.record_batch(
            {"signature": signatures, "node": chunk["node"].take(row_indices)}
        )

    for batch in coalesce_batches(map(compute_signatures, chunks(batches))):
        signatures, nodes = batch["signature"].to_numpy(), batch["node"].to_numpy()
        is_surplus = _is_third_or_later_occurrence(signatures)
        shards = hash_to_bucket(
            mix64(signatures + (nodes * is_surplus).view(np.uint64)), n_shards
        )
        yield batch.append_column("surplus", is_surplus).append_column("shard", shards)


def _is_third_or_later_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that have already occurred at least twice."""
    order = np.argsort(values, kind="stable")
    mask = np.zeros(len(values), bool)
    mask[order[2:]] = values[order[2:]] == values[order[:-2]]
    return mask


def _keep_shared_signatures(parcels: Batches) -> Iterator[Columns]:
    batch = pa.concat_batches(list(parcels))
    signatures = batch["signature"].to_numpy().view(np.int64)
    is_shared = is_duplicated(signatures) | batch["surplus"].to_numpy(False)
    yield {"signature": signatures[is_shared], "node": batch["node"].filter(is_shared)}


def _assign_block(n_blocks: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), n_blocks)


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block. Multi-block groups are partitioned twice so their tiles overlap."""
    second_block = F.when(
        F.col("n_blocks") > 1, F.col("n_blocks") + _assign_block("n_blocks", 1)
    )
    blocks = F.array_compact(F.array(_assign_block("n_blocks"), second_block))
    assignments = members.select("pivot", "node", F.explode(blocks).alias("block"))
    return assignments.withColumn("partner", F.col("block"))


def _mark_largest_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``settled`` flag that is true for members of each group's largest component so far."""
    components = with_connected_components(members, "node", edges)
    sizes = components.groupBy("pivot", "component").count()
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    with_largest = null_safe_join(
        components, sizes.groupBy("pivot").agg(largest), ["pivot"]
    )
    return with_largest.withColumn("settled", F.col("component") == F.col("largest"))


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members in a group, unless both are ``settled``."""
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.col("blocks") * (~F.col("settled")).cast("int"))).alias(
            "n_open"
        ),
        F.ceil(F.sum(F.col("blocks") * F.col("settled").cast("int"))).alias(
            "n_settled"
        ),
    )
    n_open = F.col("n_open")
    is_settled = F.col("settled")
    block = F.when(is_settled, n_open + _assign_block("n_settled")).otherwise(
        _assign_block(n_open)
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + F.col("n_settled"))
    partner = F.explode(F.sequence(F.lit(0), n_partners - 1))
    return null_safe_join(members, block_counts.where(n_open > 0), ["pivot"]).select(
        "pivot", "node", block.alias("block"), partner.alias("partner")
    )


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig, choose: Callable
) -> DataFrame:
    """Return the pairs that ``choose`` selects from each tile's boolean similarity matrix."""
    block_pair = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    assignments, n_assignments = materialize_and_count(
        tiles.withColumns(block_pair).drop("partner")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        shingle_sets = similarity.shingles(tile["text"].combine_chunks())
        row_indices, n_shared = _compute_intersections(shingle_sets, similarity)
        nodes = tile["node"].to_numpy()[row_indices]
        sizes = shingle_sets.lengths[row_indices]
        numerator, denominator = similarity.ratio.as_integer_ratio()
        is_similar = np.triu(
            n_shared * (numerator + denominator)
            >= np.add.outer(sizes, sizes) * numerator,
            1,
        )
        if tile["low"][0] != tile["high"][0]:
            blocks = tile["block"].to_numpy()[row_indices]
            is_similar &= np.not_equal.outer(blocks, blocks)
        a, b = choose(is_similar)
        union_sizes = sizes[a] + sizes[b] - n_shared[a, b]
        return pa.table(
            {
                "a": nodes[a],
                "b": nodes[b],
                "n_shared": n_shared[a, b],
                "n_either": union_sizes,
            }
        )

    tile_key = ["pivot", "low", "high"]
    n_tasks = choose_task_count(assignments, n_assignments, 8 * BLOCK_MEMBERS)
    tile_texts = null_safe_join(assignments, texts, ["node"]).repartition(
        n_tasks, *tile_key
    )
    return tile_texts.groupBy(*tile_key).applyInArrow(compare_tile, _EDGE_SCHEMA)


def _compute_intersections(
    shingle_sets: RaggedArray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of sets that could reach the threshold, and their intersection sizes."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    shared = shingle_sets.where(is_duplicated(shingle_sets.values))
    is_eligible = shared.lengths * denominator >= shingle_sets.lengths * numerator
    shared = shared.where(is_eligible[shared.owners()])
    rows = (np.cumsum(is_eligible) - 1)[shared.owners()]
    n_rows = is_eligible.sum()
    shingles, columns = np.unique(shared.values, return_inverse=True)
    n_shared = np.zeros((n_rows, n_rows), np.int64)
    width = _MATRIX_ENTRIES // max(n_rows, 1)
    for start in range(0, len(shingles), width):
        in_slice = (columns >= start) & (columns < start + width)
        incidence = np.zeros((n_rows, min(width, len(shingles) - start)), np.float32)
        incidence[rows[in_slice], columns[in_slice] - start] = 1
        np.add(n_shared, incidence @ incidence.T, out=n_shared, casting="unsafe")
    return np.flatnonzero(is_eligible), n_shared


def _spanning_pairs(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair the first member of each connected component with each of its other members."""
    similar = similar | similar.T
    roots = np.full(len(similar), -1)
    for start in np.flatnonzero(similar.any(axis=1)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(similar[frontier].any(axis=0) & (roots < 0))
    members = np.flatnonzero((roots >= 0) & (roots != np.arange(len(roots))))
    return roots[members], members
