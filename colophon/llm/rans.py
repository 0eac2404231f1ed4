"""A static, interleaved rANS entropy coder for blocks of token ids.

Token ``i`` of a block belongs to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so one vectorized operation encodes a token in every lane. The
states and stream position are checkpointed every ``SEGMENT_STEPS`` steps, so each segment can be
decoded independently.

Block layout (little-endian): the token count, the lane count and the CRC-32 of the ids (32 bits
each); each checkpoint's stream position (32 bits); each checkpoint's states (64 bits); the stream;
and the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from colophon.llm.arrays import concat_ranges, offsets_from_sizes

PRECISION_BITS = 20
SEGMENT_STEPS = 512

_MAX_LANES = 2048
_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SLOT_BITS = np.uint64(PRECISION_BITS)
_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(1 << 31)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to integer frequencies of at least 1 that sum to ``2 ** PRECISION_BITS``."""
    free_slots = (1 << PRECISION_BITS) - len(counts)
    if free_slots < 0:
        raise ValueError(f"At most {1 << PRECISION_BITS} distinct ids can be coded.")
    cumulative = offsets_from_sizes(counts)
    return 1 + np.diff(
        np.rint(cumulative / max(cumulative[-1], 1) * free_slots).astype(np.int64)
    )


class RansCoder:
    """Encodes and decodes blocks with one table of ``ids`` and their quantized ``frequencies``."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self._widths = np.zeros(ids.max(initial=0) + 1, np.uint64)
        self._widths[ids] = frequencies
        self._starts = np.cumsum(self._widths) - self._widths
        all_ids = np.arange(
            len(self._widths), dtype=np.min_scalar_type(len(self._widths))
        )
        self._slot_owners = np.repeat(all_ids, self._widths.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ``ids``, which must not be empty, as a single block."""
        if ids.max() >= len(self._widths) or not (self._widths > 0)[ids].all():
            raise ValueError("An id is not in the frequency table.")
        n_segments = -(-len(ids) // (SEGMENT_STEPS * _MAX_LANES))
        n_lanes = -(-len(ids) // (SEGMENT_STEPS * n_segments))
        segments = np.full((n_segments, SEGMENT_STEPS, n_lanes), self._widths.argmax())
        segments.ravel()[: len(ids)] = ids
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        checkpoints, words, cumulative_words = [], [], []
        for segment in segments[::-1]:
            for symbols in segment[::-1]:
                frequencies = self._widths[symbols]
                renorm_lanes = np.flatnonzero(
                    states >> np.uint64(63 - PRECISION_BITS) >= frequencies
                )
                words.append(states[renorm_lanes].astype("<u4"))
                states[renorm_lanes] >>= _WORD_BITS
                quotients, remainders = np.divmod(states, frequencies)
                states = (quotients << _SLOT_BITS) + remainders + self._starts[symbols]
            checkpoints.append(states.astype("<u8"))
            cumulative_words.append(sum(map(len, words)))
        positions = (cumulative_words[-1] - np.array(cumulative_words[::-1])).astype(
            "<u4"
        )
        header = struct.pack(_HEADER_FORMAT, len(ids), n_lanes, ids_crc32(ids))
        body = b"".join([header, positions, *checkpoints[::-1], *words[::-1]])
        return body + zlib.crc32(body).to_bytes(4, "little")

    def decode(
        self, block: bytes, start: int = 0, count: int | None = None
    ) -> np.ndarray:
        """Decode all ids in a block, or ``count`` ids beginning at index ``start``.

        Only the segments that overlap the requested range are decoded, in one vectorized pass.
        """
        if len(block) < 16 or zlib.crc32(block[:-4]) != int.from_bytes(
            block[-4:], "little"
        ):
            raise CorruptBlockError("The block does not match its checksum.")
        n_tokens, n_lanes, checksum = struct.unpack_from(_HEADER_FORMAT, block)
        end = n_tokens if count is None else min(start + count, n_tokens)
        segment_size = SEGMENT_STEPS * n_lanes
        n_segments = -(-n_tokens // segment_size)
        positions = np.frombuffer(block, "<u4", n_segments, _HEADER_BYTES)
        states = np.frombuffer(
            block, "<u8", n_segments * n_lanes, _HEADER_BYTES + positions.nbytes
        )
        stream = np.frombuffer(
            block, "<u4", -1, _HEADER_BYTES + positions.nbytes + states.nbytes
        )
        segment_range = slice(start // segment_size, -(-end // segment_size))
        ids = self._run(
            stream, positions[segment_range], states.reshape(-1, n_lanes)[segment_range]
        )
        ids = ids[start % segment_size :][: max(end - start, 0)]
        if len(ids) == n_tokens and ids_crc32(ids) != checksum:
            raise CorruptBlockError("The decoded ids do not match their checksum.")
        return ids

    def _run(
        self, stream: np.ndarray, positions: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        n_segments, n_lanes = states.shape
        segments = np.empty((n_segments, SEGMENT_STEPS, n_lanes), np.int32)
        positions = positions.astype(np.int64)
        states = states.flatten()
        for step in range(SEGMENT_STEPS):
            slots = states & np.uint64((1 << PRECISION_BITS) - 1)
            symbols = self._slot_owners[slots.view(np.int64)].astype(np.int64)
            segments[:, step] = symbols.reshape(n_segments, n_lanes)
            states = (
                self._widths[symbols] * (states >> _SLOT_BITS)
                + slots
                - self._starts[symbols]
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            word_counts = np.bincount(renorm_lanes // n_lanes, minlength=n_segments)
            words = stream.take(concat_ranges(positions, word_counts), mode="clip")
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words
            positions += word_counts
        return segments.ravel()
