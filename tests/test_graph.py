"""Test the graph algorithms against reference implementations on chain, star and random graphs."""

from random import Random

import pyarrow as pa

from colophon.graph import matching
from colophon.graph.components import build_star_edges, with_connected_components
from colophon.graph.matching import find_maximum_matching
from colophon.graph.search import find_nearest_sources
from colophon.storage import scratch
from tests import plain
from tests.support import assert_same_rows, get_physical_plan, collect_rows

LINK_SCHEMA = pa.schema(
    {
        "conf_id": pa.int64(),
        "address": pa.string(),
        "paper_key": pa.int64(),
        "via": pa.int64(),
    }
)


def make_link_table(authors_by_paper, sources=()):
    records = [
        dict(
            zip(
                LINK_SCHEMA.names, (*author, paper, paper if paper in sources else None)
            )
        )
        for paper, authors in authors_by_paper.items()
        for author in sorted(authors)
    ]
    return pa.Table.from_pylist(records, LINK_SCHEMA)


def make_chain_graph(conf_id, papers):
    return {
        paper: {(conf_id, f"a{paper}"), (conf_id, f"a{paper + 1}")} for paper in papers
    }


def make_random_graph(conf_id, papers, n_authors):
    rng = Random(conf_id)
    return {
        p: {(conf_id, f"b{rng.randrange(n_authors)}") for _ in range(2)} for p in papers
    }


def assert_maximum_matching(matched_links, authors_by_paper):
    assert all(
        (conf_id, address) in authors_by_paper[paper]
        for conf_id, address, paper in matched_links
    )
    assert (
        len({link[:2] for link in matched_links})
        == len({link[2] for link in matched_links})
        == len(matched_links)
    )
    assert len(matched_links) == plain.max_matching_size(authors_by_paper)


def make_small_graphs():
    """Generate hundreds of small conference graphs, with 1-3 authors per paper from a pool of 8."""
    rng = Random(0)
    return {
        100 * conf_id
        + paper: {(conf_id, a) for a in rng.sample("abcdefgh", rng.randint(1, 3))}
        for conf_id in range(10, 300)
        for paper in range(conf_id % 12)
    }


def test_connected_components_span_multiple_partitions(spark):
    star_graph = {paper: {(1, "hub")} for paper in range(1000, 1400)}
    authors_by_paper = {
        **make_chain_graph(1, range(400)),
        **star_graph,
        **make_random_graph(2, range(2000, 2300), 500),
    }
    links_df = spark.createDataFrame(make_link_table(authors_by_paper))
    edges_df = build_star_edges(links_df, "paper_key", ["conf_id", "address"])
    components_df = with_connected_components(
        links_df, "paper_key", edges_df, edges_per_task=100
    )
    component_by_paper = dict(collect_rows(components_df, "paper_key", "component"))
    for group in plain.groups(authors_by_paper):
        [component_id] = {component_by_paper[paper] for paper in group}
        assert component_id in group


def test_search_finds_nearest_source_at_any_depth_with_lowest_key_tiebreak(spark):
    unreachable = make_chain_graph(3, range(200, 230))
    authors_by_paper = {
        **make_chain_graph(1, range(24)),
        **make_random_graph(2, range(100, 140), 30),
        **unreachable,
    }
    authors_by_paper.update(make_small_graphs())
    sources = {
        0,
        22,
        101,
        102,
        103,
        *(paper for paper in make_small_graphs() if paper % 7 == 0),
    }
    links_df = spark.createDataFrame(make_link_table(authors_by_paper, sources))
    result_df = find_nearest_sources(links_df)
    expected = [
        (paper, *nearest)
        for paper, nearest in plain.nearest(authors_by_paper, sources).items()
    ]
    assert_same_rows(result_df.select("paper_key", "hops", "via"), expected)


def test_matching_has_maximum_cardinality(spark):
    unique_matching_graph = {**make_chain_graph(1, range(7)), 7: {(1, "a7")}}
    authors_by_paper = {
        **unique_matching_graph,
        **make_random_graph(2, range(100, 125), 20),
        **make_chain_graph(3, range(200, 203)),
    }
    authors_by_paper.update(make_small_graphs())
    links_df = spark.createDataFrame(make_link_table(authors_by_paper))
    matched_links = collect_rows(
        find_maximum_matching(links_df), "conf_id", "address", "paper_key"
    )
    assert_maximum_matching(matched_links, authors_by_paper)


def test_matching_iterations_do_not_broadcast(spark, monkeypatch):
    def materialize_spy(df, original_materialize=scratch.materialize):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    plans = []
    authors_by_paper = {
        1: {(1, "a")},
        **{paper: {(1, "b"), (1, "c")} for paper in (2, 3, 4)},
    }
    for module in (scratch, matching):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    matching_df = find_maximum_matching(
        spark.createDataFrame(make_link_table(authors_by_paper))
    )
    assert_maximum_matching(
        collect_rows(matching_df, "conf_id", "address", "paper_key"), authors_by_paper
    )
    assert plans and not any("Broadcast" in plan for plan in plans)
