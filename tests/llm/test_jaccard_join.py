"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from colophon.llm import jaccard_join as joins
from colophon.llm import queries
from colophon.llm.arrays import RaggedArray, mix64, offsets_from_sizes
from colophon.llm.partenum import SimilarityConfig
from colophon.llm.statements import JACCARD_COMPONENTS
from tests import plain
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, run_sql, split_words
from tests.support import assert_same_rows, collect_rows


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def signatures(similarity, *sets):
    ragged = RaggedArray(
        mix64(np.concatenate(sets)), offsets_from_sizes(list(map(len, sets)))
    )
    values, row_indices = similarity.signatures(ragged)
    return [set(values[row_indices == row].tolist()) for row in range(len(sets))]


@pytest.fixture(scope="module")
def families():
    """Generate texts of varied lengths with exact, near and transitive duplicates.

    Pairwise similarities fall on both sides of the 0.8 threshold.
    """
    rng, texts = Random(1), []
    for length in (1, 4, 8, 9, 14, 30, 60, 60, 200):
        variants = [[f"w{rng.randrange(10**6)}" for _ in range(length)]]
        for _ in range(40 if length == 200 else 8):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + length // 30)):
                pos = rng.choice([len(words), rng.randrange(len(words))])
                words[pos : pos + rng.randrange(2)] = [f"W{rng.randrange(50)}"]
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_MEMBERS", 4)


def reference_similar_pairs(records):
    shingle_sets = [shingles(text, 5) for _, text in records]
    return shingle_sets, {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    }


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.97])
def test_sets_at_threshold_share_a_signature(threshold):
    similarity = SimilarityConfig(threshold=threshold)
    rng = Random(0)
    for n_shared in [*range(1, 200), 1000, 5000]:
        n_different = int(n_shared / similarity.ratio) - n_shared
        for n_first_only in {0, n_different // 2} if n_different else ():
            items = np.arange(n_shared + n_different) + rng.randrange(2**40)
            first, second = signatures(
                similarity, items[: n_first_only + n_shared], items[n_first_only:]
            )
            assert first & second


def test_disjoint_sets_rarely_share_a_signature():
    signature_sets = signatures(
        SimilarityConfig(), *np.arange(100 * 400).reshape(100, 400)
    )
    assert sum(bool(a & b) for a, b in combinations(signature_sets, 2)) <= 1


def test_finds_all_similar_pairs_when_groups_span_many_blocks(
    spark, families, tiny_blocks
):
    records = [*families, (5000, None), (5001, " ")]
    shingle_sets, pairs = reference_similar_pairs(records)
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for (doc_id, _), shingle_set in zip(records, shingle_sets)
    ]
    result = joins.jaccard_join(make_documents_df(spark, records))
    assert_same_rows(
        result.members, list(zip(dict(records), map(len, shingle_sets), class_ids))
    )
    expected_links = [
        (*pair, jaccard)
        for pair, jaccard in pairs.items()
        if set(pair) <= set(class_ids)
    ]
    assert 0.8 in {jaccard for *_, jaccard in expected_links}
    assert_same_rows(result.links, expected_links)


def test_connected_components_are_exact_when_groups_span_many_blocks(
    spark, families, tiny_blocks
):
    records = [
        *families,
        *EDGE_CASE_ROWS,
        (None, families[0][1]),
        (9100, EDGE_CASE_ROWS[-2][1] + " more"),
    ]
    shingle_sets, pairs = reference_similar_pairs(records)
    doc_ids = [doc_id for doc_id, _ in records]
    edges_by_row = {
        row: {pair for pair in pairs if row in pair} for row in range(len(records))
    }
    expected = [
        (
            doc_ids[row],
            len(shingle_sets[row]),
            min({doc_ids[member] for member in component} - {None}, default=None),
        )
        for component in plain.groups(edges_by_row)
        for row in component
    ]
    components_df = joins.find_similarity_components(make_documents_df(spark, records))
    assert_same_rows(
        components_df.select("doc_id", "n_shingles", "component_id"), expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, EDGE_CASE_ROWS[1][1].upper()),
            (9999, EDGE_CASE_ROWS[5][1] + " !"),
        ],
    )
    deduplicated_df = joins.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {*EDGE_CASE_ROWS, (7, EDGE_CASE_ROWS[1][1].upper())} - {
        EDGE_CASE_ROWS[1]
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(expected))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(JACCARD_COMPONENTS, documents=queries.read(spark, sample_dir))
    assert_same_rows(queries.jaccard_components(spark, sample_dir), expected)
    assert any(
        doc_id != component_id for doc_id, _, component_id in collect_rows(expected)
    )
