"""Tests for quality counts (vs. plain Python) and the likelihood ratio (vs. formula and labels)."""

import re
from collections import Counter
from math import log
from random import Random

import numpy as np
import pytest

from colophon.llm import queries
from colophon.llm.corpus import filter_trusted_documents
from colophon.llm.likelihood_ratio import apply_quality_rules, fit_log_ratios
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, split_words
from tests.support import assert_same_rows, collect_rows


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, base_failed


def test_counts_match_reference(spark):
    rng = Random(0)
    alphabet = [*"abc#<\xe9\xa0\x1c\U0001f600", *" \n" * 4, *"\r\t\v\f"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    half_repeated = " ".join(["x"] * 25 + [str(number) for number in range(25)])
    records = [
        *enumerate([*texts, half_repeated, f"x {half_repeated}"]),
        *EDGE_CASE_ROWS,
    ]
    counts_df = apply_quality_rules(
        make_documents_df(spark, records), np.zeros(8)
    ).drop("score", "kept")
    assert_same_rows(
        counts_df, [(doc_id, *reference_counts(text)) for doc_id, text in records]
    )


def test_score_is_mean_ngram_log_ratio(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text or "")
        return [*tokens, *zip(tokens, tokens[1:])]

    records = [
        (1, "good words, good text"),
        (2, "bad$$ words$$"),
        (3, "text"),
        (4, None),
    ]
    corpus_counts = Counter(
        ngram for _, text in records for ngram in extract_ngrams(text)
    )
    target_counts = Counter(extract_ngrams(records[0][1]))
    n_buckets = 1 << 16

    def compute_log_ratio(ngram):
        corpus_prob = (corpus_counts[ngram] + 1) / (corpus_counts.total() + n_buckets)
        return log(
            (target_counts[ngram] + n_buckets * corpus_prob)
            / (target_counts.total() + n_buckets)
            / corpus_prob
        )

    docs_df = make_documents_df(spark, records)
    scored_df = apply_quality_rules(
        docs_df, fit_log_ratios(docs_df, docs_df.where("doc_id = 1"), n_buckets)
    )
    expected = {
        doc_id: np.mean(list(map(compute_log_ratio, extract_ngrams(text))) or 0)
        for doc_id, text in records
    }
    assert dict(collect_rows(scored_df, "doc_id", "score")) == pytest.approx(expected)


def test_log_ratios_are_zero_without_trusted_documents(spark):
    empty_df = make_documents_df(spark, [])
    log_ratios = fit_log_ratios(make_documents_df(spark, EDGE_CASE_ROWS), empty_df)
    assert (
        not log_ratios.any()
        and collect_rows(apply_quality_rules(empty_df, log_ratios)) == []
    )


def test_predicts_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs_df, filter_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = apply_quality_rules(docs_df, log_ratios).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    outcomes = Counter(
        collect_rows(held_out_df.where("NOT base_failed"), "quality", "kept")
    )
    assert set(outcomes) == {(1, True), (0, False)}


def test_query_never_keeps_documents_failing_base_rules(spark, sample_dir):
    outcomes = set(
        collect_rows(queries.quality_rules(spark, sample_dir), "base_failed", "kept")
    )
    assert outcomes == {(False, True), (False, False), (True, False)}
