"""Tests for suffix sorting and repeated-span removal against a brute-force index of all windows."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colophon.llm import queries, repeated_spans
from colophon.llm.radix import group_suffixes_by_prefix
from colophon.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, load, collect_rows


def reference_remove_repeated_spans(records, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1) if doc_id is not None else ():
            if first_doc_by_window[data[offset : offset + window]] < doc_id:
                removal_mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def result(spark, records, window):
    rows = collect_rows(
        remove_repeated_spans(make_documents_df(spark, records), window)
    )
    return [
        (doc_id, size, tuple(zip(starts, ends)), remaining)
        for doc_id, size, starts, ends, remaining in rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9])).map(b"".join),
    st.integers(1, 30),
)
def test_suffix_groups_match_sorted_repeated_windows(data, depth):
    windows = [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]
    offsets, group_starts = group_suffixes_by_prefix(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    repeated = sorted(window for window in windows if Counter(windows)[window] > 1)
    assert [windows[offset] for offset in offsets] == repeated
    assert [windows[offset] for offset in offsets[group_starts]] == sorted(
        set(repeated)
    )


@pytest.mark.parametrize("window", [1, 7, 50, 81])
def test_removes_only_spans_seen_in_earlier_documents(spark, window):
    rng = Random(window)
    source = generate_text(rng, 900) + " \xe9\u6f22\U0001f600" * 20

    def concat_random_substrings():
        starts = (rng.randrange(len(source)) for _ in range(rng.randrange(5)))
        return "".join(
            source[start : start + window + rng.choice([-1, 0, 1, 40])]
            for start in starts
        )

    records = [
        (rng.randrange(-50, 150), concat_random_substrings()) for _ in range(200)
    ]
    records += [
        *EDGE_CASE_ROWS,
        (9007, EDGE_CASE_ROWS[1][1]),
        (9008, EDGE_CASE_ROWS[-2][1][9:]),
        (9009, "a" * window),
    ]
    assert_same_rows(
        result(spark, records, window),
        list(reference_remove_repeated_spans(records, window)),
    )


def test_shared_boilerplate_is_detected_as_hot_key(spark, monkeypatch):
    def spy_find_hot_keys(*args):
        captured.append(find_hot_keys(*args))
        return captured[0]

    captured = []
    find_hot_keys = repeated_spans.find_hot_keys
    rng = Random(0)
    monkeypatch.setattr(repeated_spans, "find_hot_keys", spy_find_hot_keys)
    phrase = "a line of boilerplate that all of the pages have"
    records = [
        (doc_id, f"{rng.randrange(99)}{phrase}{rng.randrange(99)}")
        for doc_id in range(400)
    ]
    assert_same_rows(
        result(spark, records, 50), list(reference_remove_repeated_spans(records, 50))
    )
    assert len(captured[0].keys) > 0


def test_empty_table_has_no_spans(spark):
    assert result(spark, [], 50) == []


def test_query_hashes_remaining_bytes(spark, sample_dir):
    records = [(doc["doc_id"], doc["text"]) for doc in load(sample_dir, "documents")]
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in reference_remove_repeated_spans(
            records, 50
        )
    ]
    assert_same_rows(queries.repeated_spans(spark, sample_dir), expected)
