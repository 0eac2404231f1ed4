"""Detect credentials in text, including under arbitrarily nested escapes, base64 and compression.

The scan is a breadth-first search starting from the original text. Each worklist entry is scanned,
and the results of decoding it by one layer are enqueued, until no new content appears. Findings are
reported at the span of the original text that they were decoded from.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.corpus import (
    Columns,
    annotate_rows,
    limit_arrow_batches,
    valid_utf8_text,
)
from colophon.llm.layers import (
    BASE64,
    COMPRESSION_MAGIC,
    PERCENT_ESCAPE,
    UNICODE_ESCAPE,
    Span,
    inner_layers,
)

# Maps each kind of secret to its regex and the minimum length of the ``value`` capture group.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"(?P<value>[0-9a-f]{16,})", 16),
}

# Encoded data that exceeds the expansion limit cannot be scanned, so it is treated as a secret.
OPAQUE = "opaque"
SECRET_KINDS = (*RULES, OPAQUE)

# Decoding budget per text, in characters: a fixed limit plus an amount per input character.
_EXPANSION_LIMIT = 1 << 24
_EXPANSION_PER_CHARACTER = 64

_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in RULES.items()
}
_ENCODING_PATTERNS = BASE64, PERCENT_ESCAPE, UNICODE_ESCAPE, COMPRESSION_MAGIC
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern.replace("?P<value>", "") for pattern, _ in RULES.values()),
        *_ENCODING_PATTERNS,
    ]
)


class Finding(NamedTuple):
    """A secret at the code point range ``[start, end)``, under ``depth`` layers of encoding."""

    kind: str
    start: int
    end: int
    depth: int


def scan_secrets(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns and each text's ``findings``. A null text has no findings."""
    schema = "findings array<struct<kind: string, start: long, end: long, depth: int>>"
    return annotate_rows(docs, valid_utf8_text(), _scan, schema, carry)


def redact_secrets(docs: DataFrame, placeholder: str = "<SECRET>") -> DataFrame:
    """Replace each contiguous range of findings with ``placeholder``. A null text stays null."""
    limit_arrow_batches(docs.sparkSession)
    redact_udf = F.arrow_udf(lambda texts: _redact_batch(placeholder, texts), "string")
    return docs.withColumn(
        "text", redact_udf(F.make_valid_utf8(F.col("text").cast("string")))
    )


def find_secrets(text: str) -> list[Finding]:
    """Return all findings in a text, sorted by start and then kind, each at its minimum depth."""
    depths: dict[tuple[str, int, int], int] = {}
    budget = _EXPANSION_LIMIT + _EXPANSION_PER_CHARACTER * len(text)
    # Skip repeated (content, source span) pairs, which come from cycles or commuting decoders.
    seen = {(text, (0, len(text)))}
    worklist = deque([(text, None, 0)])
    while worklist:
        content, span_mappers, depth = worklist.popleft()
        for kind, span in _iter_rule_matches(content):
            depths.setdefault((kind, *_map_span_to_source(span_mappers, span)), depth)
        for layer in inner_layers(content, budget):
            inner_mappers = layer.locate, span_mappers
            source_span = _map_span_to_source(inner_mappers, (0, len(layer.text)))
            if not layer.text or (layer.text, source_span) in seen:
                continue
            if len(layer.text) > budget:
                depths.setdefault((OPAQUE, *source_span), depth + 1)
                # Halving bounds the cost of many oversized layers but leaves room for benign ones.
                budget //= 2
                continue
            budget -= len(layer.text)
            seen.add((layer.text, source_span))
            worklist.append((layer.text, inner_mappers, depth + 1))
    findings = (Finding(*key, depth) for key, depth in depths.items())
    return sorted(findings, key=lambda f: (f.start, SECRET_KINDS.index(f.kind), f.end))


def _iter_rule_matches(text: str) -> Iterator[tuple[str, Span]]:
    for kind, (_, min_length) in RULES.items():
        for match in _PATTERNS[kind].finditer(text):
            if len(match["value"]) >= min_length:
                yield kind, match.span()


def _map_span_to_source(span_mappers: tuple | None, span: Span) -> Span:
    """Map a span back to the original text through a linked list of ``locate`` functions."""
    while span_mappers:
        locate, span_mappers = span_mappers
        span = locate(*span)
    return span


def _get_candidate_mask(texts: pa.Array) -> np.ndarray:
    """Flag texts that may contain a secret or encoded data, using a single linear regex pass."""
    return (
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        .fill_null(False)
        .to_numpy(False)
    )


def _scan(texts: pa.Array) -> Columns:
    pairs = zip(texts, _get_candidate_mask(texts))
    return {
        "findings": [
            find_secrets(text.as_py()) if flagged else [] for text, flagged in pairs
        ]
    }


def _redact_batch(placeholder: str, texts: pa.Array) -> pa.Array:
    candidate_mask = _get_candidate_mask(texts)
    redacted = map(partial(_redact_text, placeholder), texts.filter(candidate_mask))
    return pc.replace_with_mask(texts, candidate_mask, pa.array(redacted, texts.type))


def _redact_text(placeholder: str, value: pa.Scalar) -> str:
    text, parts, cursor = value.as_py(), [], 0
    for finding in find_secrets(text):
        if finding.start > cursor or not parts:
            parts += text[cursor : finding.start], placeholder
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
