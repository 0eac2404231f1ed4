"""Decode one layer of encoding, mapping decoded characters back to their source offsets.

Decoded bytes are stored as text with one character per byte, so decoders chain in any order.
"""

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# The shortest secret is 16 characters, or 22 in base64. Wrapped lines are 64 or 76 characters long.
BASE64 = r"(?:[A-Za-z0-9+/]{60,}\r?\n)+[A-Za-z0-9+/]*|[A-Za-z0-9+/_-]{22,}"
PERCENT_ESCAPE = r"%([0-9A-Fa-f]{2})"
UNICODE_ESCAPE = (
    r"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});|&(?P<name>amp|apos|quot);"
    "|(?P<wide>[\uff01-\uff5e])"
)

_HTML_ENTITIES = {"amp": "&", "apos": "'", "quot": '"'}
_FULLWIDTH_OFFSET = 0xFEE0
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/", "\r\n")
_INPUT_CHUNK_BYTES = 256

# Maps each compression format's magic-byte pattern to a decompressor factory.
_DECOMPRESSORS = {
    "\x1f\x8b\x08": partial(zlib.decompressobj, 31),
    "\x78[\x01\x5e\x9c\xda]": zlib.decompressobj,
    "BZh[1-9]1AY": bz2.BZ2Decompressor,
    "\xfd7zXZ\x00": partial(lzma.LZMADecompressor, memlimit=1 << 27),
    "\\(\xb5/\xfd": lambda: _ZstdDecompressor(),
}
COMPRESSION_MAGIC = "|".join(f"({magic})" for magic in _DECOMPRESSORS)
_COMPRESSION_MAGIC_RE = re.compile(COMPRESSION_MAGIC)
_DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)


class DecodedLayer(NamedTuple):
    """Decoded text and a function that maps its spans back to spans of the source text."""

    text: str
    locate: Callable[[int, int], Span]


class _ZstdDecompressor:
    """Zstandard wrapper that adds an output limit, which the library's decompressor lacks."""

    def __init__(self):
        self._stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof = False

    def decompress(self, data: bytes, max_length: int) -> bytes:
        output = bytearray()
        for start in range(0, len(data), 16):
            output += self._stream.decompress(data[start : start + 16])
            self.eof = self._stream.eof
            if self.eof or len(output) >= max_length:
                break
        return bytes(output)


def inner_layers(text: str, limit: int) -> Iterator[DecodedLayer]:
    """Yield every single-step decoding of ``text``. Decompression stops just past ``limit``."""
    yield from _unescape_lines(text, re.compile(PERCENT_ESCAPE))
    yield from _unescape_lines(text, re.compile(UNICODE_ESCAPE))
    for match in re.finditer(BASE64, text):
        yield from _decode_base64_alignments(match)
    for magic in _COMPRESSION_MAGIC_RE.finditer(text):
        yield _decompress_stream(text, magic, limit)


def _unescape_lines(text: str, escape: re.Pattern) -> Iterator[DecodedLayer]:
    """Decode each line that contains an escape sequence.

    The whole line is decoded because a secret may be only partly escaped but never spans lines.
    """
    end = 0
    while match := escape.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) % (len(text) + 1)
        line = _unescape_span(text, escape, start, end)
        yield line
        if escape.pattern == PERCENT_ESCAPE and "+" in text[start:end]:
            # In URL-encoded form data, a plus sign represents a space.
            yield DecodedLayer(
                escape.sub(_decode_escape, text[start:end].replace("+", " ")),
                line.locate,
            )


def _unescape_span(text: str, escape: re.Pattern, start: int, end: int) -> DecodedLayer:
    escape_offsets, shifts = [], [start]
    for match in escape.finditer(text, start, end):
        escape_offsets.append(match.start() - shifts[-1])
        shifts.append(shifts[-1] + len(match[0]) - 1)

    def to_source_span(*offsets: int) -> Span:
        return tuple(
            offset + shifts[bisect_left(escape_offsets, offset)] for offset in offsets
        )

    return DecodedLayer(escape.sub(_decode_escape, text[start:end]), to_source_span)


def _decode_escape(escape: re.Match) -> str:
    value = escape[escape.lastindex]
    if escape.lastgroup == "name":
        return _HTML_ENTITIES[value]
    if escape.lastgroup == "wide":
        return chr(ord(value) - _FULLWIDTH_OFFSET)
    return chr(min(int(value, 10 if escape.lastgroup == "decimal" else 16), 0x10FFFF))


def _decode_base64_alignments(match: re.Match) -> Iterator[DecodedLayer]:
    """Decode all four base64 alignments, since a match may start with unrelated characters."""
    encoded = match[0].translate(_URL_SAFE_TO_STANDARD)
    line_breaks = [
        newline.start() - n for n, newline in enumerate(re.finditer("[\r\n]", match[0]))
    ]

    def to_source_span(alignment: int, start: int, end: int) -> Span:
        first = alignment + start * 4 // 3
        last = alignment + (end * 4 + 2) // 3
        return (
            match.start() + first + bisect_left(line_breaks, first + 1),
            match.start() + last + bisect_left(line_breaks, last),
        )

    for alignment in range(4):
        data = binascii.a2b_base64(
            encoded[alignment:] + "A" * (-(len(encoded) - alignment) % 4)
        )
        n_bytes = (len(encoded) - alignment) * 3 // 4
        yield DecodedLayer(
            data[:n_bytes].decode("latin-1"), partial(to_source_span, alignment)
        )


def _decompress_stream(text: str, magic: re.Match, limit: int) -> DecodedLayer:
    """Decompress as much of a stream as possible. Every output span maps to the whole stream."""
    decompressor = list(_DECOMPRESSORS.values())[magic.lastindex - 1]()
    output, end = bytearray(), magic.start()
    while end < len(text) and len(output) <= limit and not decompressor.eof:
        data = text[end : end + _INPUT_CHUNK_BYTES].encode("latin-1", "replace")
        end += len(data)
        try:
            output += decompressor.decompress(data, limit + 1 - len(output))
        except _DECOMPRESSION_ERRORS:
            break
    return DecodedLayer(output.decode("latin-1"), lambda *_: (magic.start(), end))
