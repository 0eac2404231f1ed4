"""Tests for detecting secrets in plaintext and nested encodings. All credentials here are fake."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from hashlib import sha256
from itertools import product
from random import Random
from urllib.parse import quote, quote_plus

import pytest
import zstandard

from colophon.llm import queries, secret_scan
from colophon.llm.layers import DecodedLayer
from colophon.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, collect_rows

SECRET = 'password = "made-up-value-123'
KEY = "AKIA" + "MADEUP" * 3


def in_base64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "html": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": in_base64,
    "gzip": lambda text: in_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: quote(zlib.compress(text.encode())),
    "bzip2": lambda text: base64.urlsafe_b64encode(
        bz2.compress(text.encode())
    ).decode(),
    "xz": lambda text: base64.encodebytes(lzma.compress(text.encode())).decode(),
    "zstd": lambda text: in_base64(zstandard.compress(text.encode())),
}


def reference_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(
            [*rules, ("hex", "[0-9a-f]+", 0, 16)]
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize("inner", ENCODERS)
def test_detects_secret_in_any_three_nested_encodings(inner):
    for middle, outer in product(ENCODERS.values(), repeat=2):
        encoded = outer(middle(ENCODERS[inner](SECRET)))
        findings = [
            finding
            for finding in find_secrets(f"\U0001f600 {encoded} .")
            if finding.kind == "assign"
        ]
        assert findings and all(
            2 <= finding.start < finding.end <= 4 + len(encoded) for finding in findings
        )


def test_detects_and_redacts_secret_in_raw_compressed_stream(spark):
    data = f"{'so it goes, ' * 40}{SECRET} {'and on and on ' * 40}".encode()
    data += bytes(Random(0).choices(b"a e", k=2000))
    compressors = gzip, zlib, bz2, lzma, zstandard
    texts = [compressor.compress(data).decode("latin-1") for compressor in compressors]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    kinds_by_doc = dict(
        collect_rows(scan_secrets(docs_df).selectExpr("doc_id", "findings.kind"))
    )
    assert kinds_by_doc == dict.fromkeys(range(len(texts)), ["assign"])
    assert collect_rows(redact_secrets(docs_df), "text") == [("<SECRET>",)] * len(texts)


def test_span_covers_only_encoded_secret():
    def extract_matches(text):
        return [text[finding.start : finding.end] for finding in find_secrets(text)]

    assert extract_matches(f"go to ?a=%20&{quote(SECRET)}&b=%20") == [quote(SECRET)]
    assert extract_matches(f"a={quote_plus(SECRET)}") == [quote_plus(SECRET)]
    assert extract_matches(f"x/{in_base64(f'so: ( {KEY} ) and more')}") == [
        in_base64(f"{KEY} ")[:30]
    ]
    fullwidth_key = "".join(chr(ord(char) + 0xFEE0) for char in KEY)
    assert extract_matches(f"a\n{fullwidth_key} b") == [fullwidth_key]
    line_wrapped = base64.encodebytes(f"{'. ' * 24}{KEY} ".encode()).decode()
    assert extract_matches(line_wrapped) == [line_wrapped[64:95]]
    assert (
        extract_matches(f"{in_base64(SECRET)} {in_base64(SECRET)}")
        == [in_base64(SECRET)[:-1]] * 2
    )


def test_nesting_depth_is_unbounded_and_cycles_terminate(monkeypatch):
    [finding] = find_secrets("&" + "amp;" * 1500 + "#65;" + KEY[1:])
    assert finding.depth == 1501

    def cyclic_inner_layers(text, limit):
        yield DecodedLayer(text[::-1], lambda *_: (0, len(text)))

    monkeypatch.setattr(secret_scan, "inner_layers", cyclic_inner_layers)
    assert find_secrets(KEY[::-1]) == [("access", 0, len(KEY), 1)]


def test_reports_decompression_bomb_and_adjacent_secret():
    bomb = in_base64(bz2.compress(bytes(40 << 20)))
    findings = find_secrets(f"{bomb} {in_base64(in_base64(SECRET))}")
    assert [finding.kind for finding in findings] == ["opaque", "assign"]


def test_query_reports_plaintext_matches(spark, tmp_path):
    rng = Random(0)
    fragments = [
        *"=:\"' \n\xe9\U0001f600",
        "ToKen",
        "api_key",
        "\u017fecret",
        "AKIA",
        "0123abc",
        "ABCD123",
    ]
    texts = [
        "".join(rng.choices(fragments, [1] * 8 + [3] * 6, k=60)) for _ in range(500)
    ]
    records = [*enumerate(texts), (-1, in_base64(SECRET)), *EDGE_CASE_ROWS]
    make_documents_df(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(queries.secret_spans(spark, str(tmp_path)))
    expected = [
        (
            doc_id,
            *map(joined_spans.count, secret_scan.RULES),
            sha256(joined_spans.encode()).hexdigest(),
        )
        for doc_id, text in records
        for joined_spans in [",".join(reference_spans(text))]
    ]
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))
    assert_same_rows([row[:5] for row in actual], expected)
    spans_by_doc = {row[0]: row[5] for row in actual}
    assert all(
        set(reference_spans(text)) <= set(spans_by_doc[doc_id].split(","))
        for doc_id, text in enumerate(texts)
    )
    assert spans_by_doc[-1] == "assign:0:39"


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    cases = {
        f"a token={'0f' * 9} b {quote(SECRET)}": "a <SECRET> b <SECRET>",
        KEY: "<SECRET>",
    }
    cases |= {None: None, "": "", "100%25 clean": "100%25 clean"}
    docs_df = make_documents_df(spark, list(enumerate(cases)))
    assert redact_secrets(docs_df).columns == docs_df.columns
    assert_same_rows(
        redact_secrets(docs_df).select("doc_id", "text"),
        list(enumerate(cases.values())),
    )
    assert collect_rows(scan_secrets(make_documents_df(spark, []))) == []
