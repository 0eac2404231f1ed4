"""Split texts into words so that expensive operations run once per distinct word."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from colophon.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64,
    mix64,
    concat_ranges,
    offsets_from_sizes,
)

_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 1 << 14

_NOTHING, _SPACE = pa.scalar(b""), pa.scalar(b" ")

# Sentinel bit just past the last byte, indexed by byte count. A full 8-byte block has no room for it.
_END_MARKERS = np.array([*(1 << 8 * n_bytes for n_bytes in range(8)), 0], np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, and each text's ``codes`` indexing them."""

    distinct: pa.Array
    codes: RaggedArray

    def hashes(self) -> RaggedArray:
        """Return the 64-bit hashes of each text's words."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return self.codes.through(hashes)

    def respelled(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply ``transform`` to the distinct words and split each result into zero or more words."""
        replacements = split_words(transform(self.distinct))
        return Words(replacements.distinct, self.codes.expand(replacements.codes))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), dropping empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = index_words(word_lists.flatten(), word_lists.offsets.to_numpy())
    is_nonempty = pc.binary_length(words.distinct).to_numpy() > 0
    return Words(words.distinct, words.codes.where(is_nonempty[words.codes.values]))


class WordSpans(NamedTuple):
    """The byte offsets and lengths of each text's words within a buffer of all the texts."""

    data: np.ndarray
    starts: RaggedArray
    lengths: np.ndarray

    def tokens(self) -> RaggedArray:
        """Encode each word as an int64: its packed bytes if they fit, otherwise a negative hash."""
        blocks = sliding_uint64(self.data).view("<u8")
        starts = self.starts.values

        def read_block(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            end_marker = _END_MARKERS.take(n_remaining, mode="clip")
            return blocks[offsets] & (end_marker - np.uint64(1)) | end_marker

        def hash_block(
            word_indices: np.ndarray, offset: int | np.ndarray
        ) -> np.ndarray:
            n_remaining = self.lengths[word_indices] - offset
            return mix64(
                read_block(starts[word_indices] + offset, n_remaining)
                + n_remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        # Most long words fit in two blocks, so extra blocks are only hashed for those that do not.
        tokens = read_block(starts, self.lengths)
        long_indices = np.flatnonzero(self.lengths >= 8)
        overflow_indices = np.flatnonzero(self.lengths >= 16)
        n_extra = self.lengths[overflow_indices] // 8 - 1
        extra_hashes = hash_block(
            np.repeat(overflow_indices, n_extra),
            8 * concat_ranges(np.full_like(n_extra, 2), n_extra) - 1,
        )
        tokens[overflow_indices] += RaggedArray(
            extra_hashes, offsets_from_sizes(n_extra)
        ).sums(np.uint64)
        tokens[long_indices] = (
            tokens[long_indices] + hash_block(long_indices, 7)
        ) | np.uint64(1 << 63)
        return self.starts.holding(tokens.view(np.int64))

    def spellings(self, word_indices: np.ndarray) -> RaggedArray:
        """Return the bytes of the words at ``word_indices``."""
        starts = self.starts.values[word_indices]
        lengths = self.lengths[word_indices]
        return RaggedArray(
            self.data[concat_ranges(starts, lengths)], offsets_from_sizes(lengths)
        )


def unpack_tokens(tokens: np.ndarray) -> RaggedArray:
    """Decode positive ``WordSpans.tokens`` values back into the bytes of their words."""
    byte_mask = tokens.view(np.uint64)[:, None] >= _END_MARKERS[1:8]
    data = tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
    return RaggedArray(data[byte_mask], offsets_from_sizes(byte_mask.sum(axis=1)))


def locate_words(texts: pa.Array) -> WordSpans:
    """Locate the same words as ``split_words``, without the cost of dictionary encoding."""
    data, offsets = _pad_with_spaces(texts)
    space_positions = np.flatnonzero(_is_space(data))
    starts = space_positions[:-1] + 1
    lengths = space_positions[1:] - starts
    is_nonempty = lengths > 0
    starts = starts[is_nonempty]
    return WordSpans(
        data,
        RaggedArray(starts, np.searchsorted(starts, offsets)),
        lengths[is_nonempty],
    )


def count_byte_pairs(texts: pa.Array) -> np.ndarray:
    """Count byte bigrams within words, treating each word as padded with a space on both sides."""
    data = _pad_with_spaces(texts).values
    data = np.maximum(data, _is_space(data) * np.uint8(0x20), dtype=np.uint16)
    counts = np.bincount(data[:-1] << 8 | data[1:], minlength=1 << 16)
    counts[0x2020] = 0
    return counts


def _pad_with_spaces(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each text with a leading and a trailing space."""
    texts = texts.cast(pa.binary())
    return RaggedArray.of_bytes(
        pc.binary_join_element_wise(_NOTHING, texts, _NOTHING, _SPACE)
    )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def index_words(words: pa.Array, offsets: np.ndarray) -> Words:
    """Dictionary-encode a flat array of words, given each text's offset into it."""
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        RaggedArray(encoded.indices.to_numpy().astype(np.int64), offsets),
    )


def hash_windows(tokens: RaggedArray, positions: Sequence[int]) -> RaggedArray:
    """Hash the tokens at the ascending ``positions`` of each sliding window that fits in a row."""
    starts = tokens.window_starts(positions[-1] + 1)
    combined = np.zeros(max(len(tokens.values) - positions[-1], 0), np.uint64)
    for position in positions:
        combined *= GOLDEN_RATIO_64
        combined += tokens.values[position : position + len(combined)]
    return starts.holding(mix64(combined[starts.values]))


class WordTokenCache:
    """A cache of token IDs for recently seen words, cleared once it exceeds a fixed byte limit."""

    def __init__(self):
        self._forget()

    def ids(
        self, words: Words, encode: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return each text's token IDs, calling ``encode`` only for cache misses."""
        if self._known.nbytes + self._ids.values.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        distinct = words.distinct.cast(pa.string())
        word_indices = pc.index_in(self._known, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = misses[start : start + _WORDS_PER_CALL]
            self._remember(batch, encode(batch))
        return words.codes.through(cache_indices).expand(self._ids)

    def _remember(self, words: pa.Array, ids: RaggedArray) -> None:
        self._known = pa.concat_arrays([self._known, words])
        self._ids = RaggedArray(
            np.concatenate([self._ids.values, ids.values], dtype=np.int32),
            np.concatenate(
                [self._ids.offsets, self._ids.offsets[-1] + ids.offsets[1:]]
            ),
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int64))
