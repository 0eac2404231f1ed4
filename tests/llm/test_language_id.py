"""Test code lengths against a byte-by-byte reference, and accuracy on held-out documents."""

from collections import Counter, defaultdict
from math import log2
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from colophon.llm import queries
from colophon.llm.language_id import identify_languages, train_language_trees
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, load, collect_rows

COLUMNS_WITH_LANG = ("doc_id", "text", "lang")
SYLLABLES = {"aa": "ka lo mi", "bb": "\xfcn \xdfe \u6f22 ka"}


@pytest.fixture(scope="module")
def training():
    rng = Random(0)
    labelled_rows = [
        (0, generate_text(rng, 30, SYLLABLES[lang]), lang) for lang in [*SYLLABLES] * 5
    ]
    return [*labelled_rows, (1, None, "aa"), (2, "", "cc"), (3, "not labelled", None)]


def reference_code_length(samples, text, order):
    counts_by_context = defaultdict(Counter)
    for sample in samples:
        for i, byte in enumerate(sample):
            for length in range(min(order, i) + 1):
                counts_by_context[sample[i - length : i]][byte] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, i), -1, -1):
            candidates = {
                b: n
                for b, n in counts_by_context[text[i - length : i]].items()
                if b not in excluded
            }
            if candidates:
                bits -= log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded.update(candidates)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, training, order):
    model = train_language_trees(
        make_documents_df(spark, training, COLUMNS_WITH_LANG), order
    )
    texts = [
        "",
        "k",
        "kalo \xfcn\x00 unseen \U0001f600",
        training[0][1],
        training[1][1][::-1],
    ]
    expected = [
        [reference_code_length(samples, text.encode(), order) for text in texts]
        for lang in SYLLABLES
        for samples in [
            [(text or "").encode() for _, text, label in training if label == lang]
        ]
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_tree_probabilities_sum_to_one(spark, training):
    model = train_language_trees(
        make_documents_df(spark, training, COLUMNS_WITH_LANG), max_nodes=80
    )
    for context in (b"", b"ka ", b"zzz"):
        ngrams = (int.from_bytes(b"\x01" + context, "big") << 8) + np.arange(256)
        assert np.exp2(-model.trees["bb"].code_lengths(ngrams)).sum() == pytest.approx(
            1
        )


def test_text_without_letters_is_undetermined_and_ties_break_alphabetically(spark):
    model = train_language_trees(
        make_documents_df(spark, [(1, "ka", "y"), (2, "ka", "x")], COLUMNS_WITH_LANG)
    )
    predictions_df = identify_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).drop("bits_per_byte")
    expected = [
        (doc_id, *(("x", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0.0)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(predictions_df, expected)


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty_df = make_documents_df(spark, [], COLUMNS_WITH_LANG)
    model = train_language_trees(empty_df)
    assert collect_rows(identify_languages(empty_df, model)) == []
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, "ka")]), model)
    ) == [(1, "und", 0.0, None)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in load(sample_dir, "documents")}
    predictions = collect_rows(queries.language_id(spark, sample_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in predictions
    )
    correct = [
        true_langs[doc_id] == lang and 0 <= score <= 1
        for doc_id, held_out, lang, score, _ in predictions
        if held_out
    ]
    assert len(predictions) == len(true_langs) and sum(correct) / len(correct) > 0.98
