"""Test that spaced seeds find exactly the same overlaps as a brute-force sliding-window search."""

import re
from itertools import combinations
from random import Random

import pytest

from colophon.llm import queries
from colophon.llm.decontamination import (
    SeedScheme,
    decontaminate,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, load, collect_rows

BENCHMARK_ITEM = "Which of these made-up rivers, the Ober or the Nied, is said to flow uphill in spring?"


def make_benchmark_df(spark, records):
    return make_documents_df(spark, records, ("item_id", "text"))


def reference_overlaps(text, item):
    doc_words, item_words = (
        re.findall(r"\w+", value.lower()) for value in (text, item)
    )
    width = min(len(item_words), 13)
    min_matches = width - width * 3 // 13
    for shift in range(-len(item_words), len(doc_words)):
        positions = range(max(shift, 0), min(len(doc_words), shift + len(item_words)))
        matches = [doc_words[i] == item_words[i - shift] for i in positions]
        starts = range(len(matches) - width + 1)
        if match_starts := [
            i for i in starts if sum(matches[i : i + width]) >= min_matches
        ]:
            start = match_starts[0]
            end = match_starts[-1] + width
            yield positions[start], positions[0] + end, positions[start] - shift, sum(
                matches[start:end]
            )


def test_rejects_masks_that_could_miss_an_overlap():
    SeedScheme().check()
    with pytest.raises(ValueError, match="No mask tolerates"):
        SeedScheme(masks=SeedScheme().masks[1:]).check()


def test_overlaps_match_brute_force(spark):
    rng = Random(0)
    items = [
        [f"w{rng.randrange(40)}" for _ in range(size)]
        for size in (13, 5, 6, 12, 14, 40)
    ]
    texts = [
        " ".join("x" if i in replaced else word for i, word in enumerate(items[0]))
        for replaced in [*combinations(range(13), 3), (0, 4, 8, 12)]
    ]
    for _ in range(200):
        substitution_rate, words = (
            rng.choice([0, 0.1, 0.3]),
            rng.choice(items)[rng.randrange(2) :],
        )
        passage = " ".join(
            "x" if rng.random() < substitution_rate else word for word in words
        )
        texts.append(
            f"{'y ' * rng.randrange(3)}{passage.upper()}, " * rng.randint(1, 2)
        )
    benchmark_rows = list(enumerate(map(" ".join, items)))
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in benchmark_rows
        for overlap in reference_overlaps(text, item)
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, list(enumerate(texts)) * 2),
        make_benchmark_df(spark, benchmark_rows * 2),
    )
    assert len(expected) > 350
    assert_same_rows(overlaps_df.drop("text_key"), expected)


def test_short_items_allow_substitutions_proportional_to_length(spark):
    max_substitutions = dict(zip(range(1, 13), [0] * 4 + [1] * 4 + [2] * 4))
    items = {size: [f"s{size}w{i}" for i in range(size)] for size in max_substitutions}
    texts, expected = [], []
    for size, words in items.items():
        for n_replaced in range(max_substitutions[size] + 2):
            for replaced in combinations(range(size), n_replaced):
                if n_replaced <= max_substitutions[size]:
                    expected.append(
                        (len(texts), size, 1, size + 1, 0, size - n_replaced)
                    )
                passage_words = (
                    "x" if i in replaced else word for i, word in enumerate(words)
                )
                texts.append(f"y {' '.join(passage_words)} y")
    benchmark_df = make_benchmark_df(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )
    overlaps_df = find_overlaps(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df
    )
    assert_same_rows(overlaps_df.drop("text_key"), expected)


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    leaked_rows = [
        (None, BENCHMARK_ITEM),
        (9004, f"So: \u201c{BENCHMARK_ITEM.upper()}\u201d"),
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
    ]
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, *leaked_rows])
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, BENCHMARK_ITEM),
            (3, BENCHMARK_ITEM),
            (3, "other words"),
            (4, None),
            (5, ""),
        ],
    )
    flags_df = flag_contaminated(docs, benchmark_df).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_same_rows(
        flags_df,
        [(k, False, 0) for k, _ in EDGE_CASE_ROWS]
        + [(k, True, 2) for k, _ in leaked_rows],
    )
    assert_same_rows(
        decontaminate(docs, benchmark_df), make_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [(1, BENCHMARK_ITEM)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_query_flags_documents_containing_a_benchmark_item(spark, sample_dir):
    items = [item["text"] for item in load(sample_dir, "benchmark")]
    docs = load(sample_dir, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    rows = collect_rows(
        queries.benchmark_overlap(spark, sample_dir), "doc_id", "contaminated"
    )
    flagged_ids = {doc_id for doc_id, contaminated in rows if contaminated}
    assert (
        len(rows) == len(docs)
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(exact_match_ids)
    )
