"""Most-significant-digit (MSD) radix sort of suffixes by a fixed-length prefix."""

import numpy as np

from colophon.llm.arrays import is_run_start, sliding_uint64


def group_suffixes_by_prefix(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes of ``data`` at ``starts`` by their first ``prefix_length`` bytes.

    Each pass splits every group by its next digit, which is as many bytes as fit in a 64-bit word
    alongside the group id. Singleton groups are dropped from later passes.

    Returns the suffixes that share their prefix with another suffix, as indices into ``starts`` in
    lexicographic order, and a boolean mask marking the first suffix of each group.
    """
    words = sliding_uint64(data)
    indices = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    offset = 0
    while offset < prefix_length and len(indices):
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, prefix_length - offset)
        digits = words[starts[indices] + offset] >> np.uint64(64 - 8 * width)
        keys = group_ids << np.uint64(8 * width) | digits
        if (keys[1:] < keys[:-1]).any():
            order = np.argsort(keys)
            indices, keys = indices[order], keys[order]
        is_group_start = is_run_start(keys)
        has_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[has_duplicate]
        group_ids = np.cumsum(is_group_start[has_duplicate], dtype=np.uint64)
        offset += width
    return indices, is_run_start(group_ids)
