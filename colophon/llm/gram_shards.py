"""Partition n-grams into shards by context, and process the shards in waves.

An n-gram is a list of tokens in reverse order, starting with the predicted token. It is sharded by
the last token of its context, so all continuations of a word are co-located. To handle skew, a hot
word spans a range of shards, and its contexts are sub-partitioned by the preceding token.

A text's n-grams are several times larger than the text itself. Rereading the text for each wave is
cheap and limits the shuffle files to that wave's n-grams.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from colophon.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    concat_ranges,
    offsets_from_sizes,
    hash_to_bucket,
)
from colophon.llm.corpus import Batches, chunks
from colophon.llm.exchange import HotKeys
from colophon.llm.words import WordSpans, locate_words

START, END = 1, 2

# With this many waves, each wave's n-grams are smaller than the text. Small inputs use fewer waves.
_NUM_WAVES = 7
_TEXT_BYTES_PER_WAVE = 64 << 20

# Size of the hot-key prefilter. A token is looked up only if it shares a slot with a hot word.
_SIEVE_SLOTS = 1 << 15

# Chunks this small keep the intermediate arrays in the CPU cache.
small_chunks = partial(chunks, size=384 << 10)


class Grams(NamedTuple):
    """Sliding token windows over a batch of texts, each padded with ``START`` and ``END``."""

    words: WordSpans
    tokens: list[np.ndarray]
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int = 3) -> "Grams":
        """Build windows of ``order`` tokens, or at least the three needed for shard assignment."""
        words = locate_words(texts)
        context_size = max(order, 3) - 1
        (values, offsets), padding = words.tokens(), [END, *[START] * context_size]
        values = np.insert(
            values, np.repeat(offsets, len(padding)), np.tile(padding, len(offsets))
        )
        values = values[1 : 1 - context_size]
        tokens = [
            values[context_size - lag : len(values) - lag]
            for lag in range(context_size + 1)
        ]
        return cls(words, tokens, offsets + len(padding) * np.arange(len(offsets)))

    def owners(self, windows: np.ndarray) -> np.ndarray:
        """Return the text index of each window. ``windows`` must be sorted ascending."""
        n_windows = np.diff(np.searchsorted(windows, self.offsets))
        return np.repeat(np.arange(len(n_windows)), n_windows)

    def last_words(self, windows: np.ndarray) -> RaggedArray:
        """Return the bytes of each window's last context word. ``windows`` must be ascending."""
        return self.words.spellings(
            windows - self.owners(windows) * len(self.tokens) - 1
        )


class ShardLayout(NamedTuple):
    """The mapping from n-gram contexts to a model's shards."""

    n_shards: int
    hot: HotKeys

    def shards(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Return the shard of each context, given its last and second-to-last tokens."""
        shards = _place(last, self.n_shards)
        has_hot_word = np.zeros(_SIEVE_SLOTS, bool)
        if not len(self.hot.keys):
            return shards
        has_hot_word[_place(self.hot.keys, _SIEVE_SLOTS)] = True
        candidates = np.flatnonzero(has_hot_word.take(_place(last, _SIEVE_SLOTS)))
        shard_offsets = _place(before[candidates], self._widths(last[candidates]))
        shards[candidates] = (shards[candidates] + shard_offsets) % self.n_shards
        return shards

    def runs(self, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and shards, one pair per shard with contexts ending in each token."""
        shard_counts = self._widths(last)
        first_shards = _place(last, self.n_shards)
        return (
            np.repeat(np.arange(len(last)), shard_counts),
            concat_ranges(first_shards, shard_counts) % self.n_shards,
        )

    def visits(self, texts: Batches) -> Iterator[np.ndarray]:
        """Yield the shard of every n-gram in ``texts``, one array per chunk."""
        return (self.shards(*context) for context in iter_context_tokens(texts))

    def _widths(self, last: np.ndarray) -> np.ndarray:
        return np.minimum(self.hot.spread(last), self.n_shards)


class TaskWave(NamedTuple):
    """A contiguous range of ``tasks``. Shard ``i`` is served by ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    tasks: range

    @property
    def shard_range(self) -> list[int]:
        """The first and last shard served by this wave, inclusive."""
        task_bounds = [self.tasks[0], self.tasks[-1]]
        return (np.searchsorted(self.offsets, task_bounds, "right") - 1).tolist()

    def served(self, shards: np.ndarray) -> np.ndarray:
        """Return the indices of the rows whose shard has a task in this wave."""
        first, last = self.shard_range
        return np.flatnonzero((shards >= first) & (shards <= last))

    def to_all(
        self, rows: np.ndarray, shards: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replicate each row to all of its shard's tasks in this wave.

        Return the replicated rows and their wave-relative task indices.
        """
        n_replicas = np.diff(self.offsets)[shards]
        return self._own(
            np.repeat(rows, n_replicas), concat_ranges(self.offsets[shards], n_replicas)
        )

    def to_one(
        self, rows: np.ndarray, shards: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each row to one of its shard's tasks, chosen by its salt.

        Return the rows routed to this wave and their wave-relative task indices.
        """
        n_replicas = np.diff(self.offsets)[shards]
        return self._own(rows, self.offsets[shards] + hash_to_bucket(salts, n_replicas))

    def _own(
        self, rows: np.ndarray, tasks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_wave = (tasks >= self.tasks.start) & (tasks < self.tasks.stop)
        return rows[in_wave], (tasks[in_wave] - self.tasks.start).astype(np.int32)


def plan_waves(tasks_by_shard: np.ndarray, n_bytes: int) -> list[TaskWave]:
    """Split the tasks of all shards into waves, scaling the wave count with ``n_bytes`` of text."""
    offsets = offsets_from_sizes(tasks_by_shard)
    n_tasks = int(offsets[-1])
    n_waves = min(ceil(n_bytes / _TEXT_BYTES_PER_WAVE), _NUM_WAVES, n_tasks) or 1
    boundaries = (n_tasks * i // n_waves for i in range(n_waves + 1))
    return [TaskWave(offsets, range(*bounds)) for bounds in pairwise(boundaries)]


def iter_context_tokens(texts: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last and second-to-last context tokens of the n-grams in each chunk."""
    for chunk in small_chunks(texts):
        predicted, last, before = Grams.of(chunk["text"]).tokens
        yield last[predicted != START], before[predicted != START]


def _place(tokens: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    return hash_to_bucket(tokens.view(np.uint64) * GOLDEN_RATIO_64, n_buckets)
