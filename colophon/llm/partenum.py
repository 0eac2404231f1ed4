"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two sets that meet the similarity threshold fall in the same or adjacent size *bands*, and the band
bounds their Hamming distance k (the size of their symmetric difference). The shingle domain is
hashed into more than k / 2 *parts*, so at least one part contains at most one difference. Each part
is split into *cells*, and each leave-one-out combination of its cells is a signature. Similar sets
are therefore guaranteed to share a signature.

Signatures over nearly empty cells would also match unrelated sets. To limit these false positives,
s spare parts are added so that similar sets share s + 1 signatures, and each set drops its s
sparsest ones. All sets rank signatures the same way, so neither drops the densest one they share.
"""

from fractions import Fraction
from math import floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from colophon.llm.arrays import (
    RaggedArray,
    mix64,
    concat_ranges,
    offsets_from_sizes,
    hash_to_bucket,
)
from colophon.llm.words import split_words, hash_windows

_PARTS_PER_SPARE = 8
_FULL_ENOUGH = 7


class SimilarityConfig(NamedTuple):
    """Texts are similar if their ``width``-word shingle sets meet the Jaccard ``threshold``.

    More ``cells`` give more signatures and fewer false-positive candidates, with the same result.
    """

    width: int = 5
    threshold: float = 0.8
    cells: int = 4

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold)).limit_denominator(1_000_000)

    def check(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or self.cells < 2:
            raise ValueError("Expected width >= 1, 0 < threshold <= 1 and cells >= 2.")

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        words = split_words(pc.ascii_lower(texts)).hashes()
        padding = np.maximum(self.width - words.lengths, 0) * (words.lengths > 0)
        return hash_windows(words.padded(0, after=padding), range(self.width)).tally()[
            0
        ]

    def signatures(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and their row indices. Similar, non-identical sets share at least one.

        Each set gets signatures for its own size band and the one below, to match smaller sets.
        """
        size_limits, distances = self._bands(sets.lengths.max(initial=0))
        set_bands = np.searchsorted(size_limits, sets.lengths)
        band_results = [
            self._sign(sets, band, distances[band])
            for band in (set_bands, np.maximum(set_bands - 1, 0))
        ]
        return tuple(np.concatenate(arrays) for arrays in zip(*band_results))

    def _bands(self, max_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's maximum set size and maximum Hamming distance to a similar set."""
        ratio, size_limits = self.ratio, [0]
        while size_limits[-1] < max_size:
            size_limits.append(
                max(floor((size_limits[-1] + 1) / ratio), size_limits[-1] * 17 // 16)
            )
        distance_ratio = (1 - ratio) / (1 + ratio)
        return np.array(size_limits), np.array(
            [floor(distance_ratio * (n + floor(n / ratio))) for n in size_limits]
        )

    def _sign(
        self, sets: RaggedArray, bands: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        min_parts = distances // 2 + 1
        spare_parts = min_parts // _PARTS_PER_SPARE
        n_cells = (min_parts + spare_parts) * self.cells
        offsets = offsets_from_sizes(n_cells)
        shingle_rows = sets.owners()
        cell_ids = offsets[shingle_rows] + hash_to_bucket(
            sets.values, n_cells[shingle_rows]
        )
        cell_hashes = np.zeros(offsets[-1], np.uint64)
        np.add.at(cell_hashes, cell_ids, sets.values)
        shingle_counts = self._all_but_one(np.bincount(cell_ids, minlength=offsets[-1]))
        signatures = self._all_but_one(cell_hashes) + mix64(
            concat_ranges(bands << 40, n_cells)
        )

        rows = np.repeat(np.arange(len(bands)), n_cells)
        sort_key = rows * (_FULL_ENOUGH + 1) + np.minimum(shingle_counts, _FULL_ENOUGH)
        keep_mask = distances[rows] > 0
        keep_mask[
            np.argsort(sort_key, kind="stable")[
                concat_ranges(offsets[:-1], spare_parts)
            ]
        ] = False
        return signatures[keep_mask], rows[keep_mask]

    def _all_but_one(self, cells: np.ndarray) -> np.ndarray:
        """Return, for each cell, the sum of the other cells in the same part."""
        parts = cells.reshape(-1, self.cells)
        return (parts.sum(axis=1, keepdims=True) - parts).ravel()
