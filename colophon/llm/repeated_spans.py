"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Only the first ``window`` bytes of a suffix matter, so suffixes are radix-sorted to that depth and
the groups of equal prefixes are exactly the repeated windows. Matches compare bytes, not hashes.

To distribute the sort, suffixes are partitioned by their window's *minimizer*, the short substring
with the lowest hash, which equal windows share. Adjacent windows usually have the same minimizer
and are shuffled as one *run* of bytes, so the shuffle moves about 3.5 bytes per suffix before
compression rather than a whole window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    is_run_start,
    sliding_uint64,
    mix64,
    run_lengths,
    offsets_from_sizes,
    hash_to_bucket,
)
from colophon.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Columns,
    chunks,
    doc_key_columns,
    take_doc_keys,
    map_chunks,
    choose_task_count,
    total_text_bytes,
)
from colophon.llm.exchange import HotKeys, exchange, find_hot_keys, coalesce_batches
from colophon.llm.radix import group_suffixes_by_prefix
from colophon.scaling.joins import null_safe_join
from colophon.storage.scratch import materialize

# Minimizers are computed for 2^17 windows at a time, with the position in the hash's low bits.
_SEGMENT_BYTES = 1 << 17
_POSITION_BITS = np.uint64(18)


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id, n_bytes, span_starts, span_ends, kept``: the maximal removed byte ranges and
    the remaining bytes, which may end in the middle of a character. Matches are computed on the
    original input and never cross document boundaries. Repeats within one ``doc_id`` are kept, and
    rows with a null id are excluded from matching. Each task sorts the suffixes of ``shard_bytes``
    of text.
    """
    if not 1 <= window <= _SEGMENT_BYTES:
        raise ValueError(f"The window must be from 1 to {_SEGMENT_BYTES} bytes.")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    texts = docs.select(*doc_key_columns(), text)
    spans = materialize(
        _find_repeated_windows(texts.dropna(subset="doc_id"), window, shard_bytes)
    )
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.collect_list(packed_span).alias("spans")
    )
    return map_chunks(
        null_safe_join(texts, spans_by_doc, DOC_KEY, "left"),
        _remove_spans,
        "doc_id long, n_bytes long, span_starts array<long>, span_ends array<long>, kept binary",
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the byte ranges to remove from each document. Ranges may overlap."""
    n_bytes = total_text_bytes(texts)
    n_shards = choose_task_count(texts, n_bytes, shard_bytes)
    hot = find_hot_keys(texts, n_bytes, partial(_iter_shuffle_keys, window), n_shards)
    # Map-side deduplication depends on row order, so sort each partition to make it deterministic.
    source = texts.sortWithinPartitions(*DOC_KEY), partial(
        _route_runs, window, hot, n_shards
    )
    schema = f"{DOC_KEY_SCHEMA}, start int, end int"
    return exchange([source], n_shards, partial(_find_shard_repeats, window), schema)


def _minimizer_width(window: int) -> int:
    return max(window // 4, 1)


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes. Only the high bits are well mixed."""
    words = sliding_uint64(data).astype(np.uint64) >> np.uint64(8 * max(8 - width, 0))
    hashes = np.zeros(max(len(data) - width + 1, 0), np.uint64)
    for offset in [*range(0, width - 8, 8), max(width - 8, 0)]:
        hashes ^= hashes >> np.uint64(29)
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _find_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the packed hash and position of each window's minimizer, the leftmost on ties."""
    hashes = _substring_hashes(data, _minimizer_width(window))
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    n_candidates = window - _minimizer_width(window) + 1
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered += step
    return minima


def _runs(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Group all windows into runs, each with a ``start`` and its minimizer's offset and hash."""
    for chunk in chunks(batches):
        data, offsets = RaggedArray.of_bytes(chunk["text"])
        bounds = np.concatenate([offsets, offsets - window + 1])
        for base in range(0, len(data) - window + 1, _SEGMENT_BYTES):
            segment = data[base : base + _SEGMENT_BYTES + window - 1]
            minimizers = _find_minimizers(segment, window)
            is_start = is_run_start(minimizers)
            is_start[
                bounds[(bounds >= base) & (bounds < base + len(is_start))] - base
            ] = True
            starts = np.flatnonzero(is_start)
            sizes = run_lengths(is_start) + window - 1
            rows = np.searchsorted(offsets, base + starts, "right") - 1
            within_doc = base + starts + window <= offsets[rows + 1]
            starts = starts[within_doc]
            sizes = sizes[within_doc]
            rows = rows[within_doc]
            keys, positions = np.divmod(
                minimizers[starts], np.uint64(1) << _POSITION_BITS
            )
            yield pa.record_batch(
                {
                    **take_doc_keys(chunk, rows),
                    "start": (base + starts - offsets[rows]).astype(np.int32),
                    "anchor": (positions.view(np.int64) - starts).astype(np.int32),
                    "key": keys.view(np.int64),
                    "bytes": _extract_slices(segment, starts, sizes),
                }
            )


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    max_size = sizes.max(initial=1)
    rows = sliding_window_view(np.append(data, np.zeros(max_size, np.uint8)), max_size)[
        starts
    ]
    prefix_masks = sliding_window_view(np.arange(2 * max_size) < max_size, max_size)
    return RaggedArray(
        rows[prefix_masks[max_size - sizes]], offsets_from_sizes(sizes)
    ).to_binary()


def _split_hot_runs(window: int, hot: HotKeys, runs: pa.RecordBatch) -> pa.RecordBatch:
    """Split runs with a hot minimizer into single windows, keyed by a hash of the full window."""
    is_hot = hot.spread(runs["key"].to_numpy()) > 1
    if not is_hot.any():
        return runs
    hot_runs = runs.filter(is_hot)
    content = RaggedArray.of_bytes(hot_runs["bytes"])
    starts = content.window_starts(window)
    rows = starts.owners()
    shifts = starts.positions().astype(np.int32)
    single_windows = {
        **take_doc_keys(hot_runs, rows),
        "start": hot_runs["start"].to_numpy()[rows] + shifts,
        "anchor": hot_runs["anchor"].to_numpy()[rows] - shifts,
        "key": _substring_hashes(content.values, window)[starts.values].view(np.int64),
        "bytes": _extract_slices(
            content.values, starts.values, np.full(len(rows), window)
        ),
    }
    return pa.concat_batches([runs.filter(~is_hot), pa.record_batch(single_windows)])


def _is_duplicate_run(runs: pa.RecordBatch) -> np.ndarray:
    """Flag runs that also occur in this batch with a smaller id. All their windows are repeats."""
    codes = runs["bytes"].dictionary_encode().indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    min_ids = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, doc_ids)
    return doc_ids > min_ids[codes]


def _iter_shuffle_keys(window: int, batches: Batches) -> Iterator[np.ndarray]:
    for runs in coalesce_batches(_runs(window, batches)):
        yield runs["key"].to_numpy()[~_is_duplicate_run(runs)]


def _route_runs(window: int, hot: HotKeys, n_shards: int, batches: Batches) -> Batches:
    """Assign each run to a shard, deduplicating on the map side.

    A duplicate keeps only its byte length, in ``settled``, and can go to any shard. Even a passage
    that occurs in a third of the corpus is therefore shuffled only once per batch of runs.
    """
    for runs in coalesce_batches(
        map(partial(_split_hot_runs, window, hot), _runs(window, batches))
    ):
        is_dup = _is_duplicate_run(runs)
        keys = np.where(is_dup, runs["doc_id"].to_numpy(), runs["key"].to_numpy())
        yield (
            runs.drop_columns(["key", "bytes"])
            .append_column(
                "settled", pa.array(pc.binary_length(runs["bytes"]).to_numpy() * is_dup)
            )
            .append_column("bytes", pc.if_else(is_dup, b"", runs["bytes"]))
            .append_column("shard", pa.array(hash_to_bucket(mix64(keys), n_shards)))
        )


def _find_shard_repeats(window: int, parcels: Batches) -> Iterator[Columns]:
    buffered = []
    for batch in coalesce_batches(parcels):
        dup_sizes = batch["settled"].to_numpy()
        yield _build_span_columns(
            batch, np.flatnonzero(dup_sizes), 0, dup_sizes[dup_sizes > 0]
        )
        runs = pa.concat_batches([*buffered, batch.filter(dup_sizes == 0)])
        is_dup = _is_duplicate_run(runs)
        sizes = pc.binary_length(runs["bytes"]).to_numpy()
        yield _build_span_columns(runs, np.flatnonzero(is_dup), 0, sizes[is_dup])
        buffered = [runs.filter(~is_dup)]
    runs = buffered[0].filter(_may_repeat(window, buffered[0]))
    content = RaggedArray.of_bytes(runs["bytes"])
    starts = content.window_starts(window)
    members, is_first = group_suffixes_by_prefix(content.values, starts.values, window)
    rows = starts.owners()
    doc_ids = runs["doc_id"].to_numpy()[rows[members]]
    min_ids = np.repeat(
        np.minimum.reduceat(doc_ids, np.flatnonzero(is_first)), run_lengths(is_first)
    )
    repeats = np.sort(members[doc_ids > min_ids])
    rows = rows[repeats]
    positions = starts.values[repeats]
    is_start = is_run_start(rows, positions - np.arange(len(positions)))
    shifts = positions[is_start] - content.offsets[rows[is_start]]
    yield _build_span_columns(
        runs, rows[is_start], shifts, run_lengths(is_start) + window - 1
    )


def _may_repeat(window: int, runs: pa.RecordBatch) -> np.ndarray:
    """Flag runs that may share a window with another run, sorting only two suffixes per run.

    A window has at least half of its remaining bytes on the left or on the right of its minimizer.
    If no other run contains either of these two substrings, none of the run's windows is repeated.
    """
    flank = (window - _minimizer_width(window) + 1) // 2
    depth = flank + _minimizer_width(window)
    content = RaggedArray.of_bytes(runs["bytes"])
    minimizer_offsets = runs["anchor"].to_numpy()
    is_candidate = np.zeros(len(runs), bool)
    for shifts in (minimizer_offsets - flank, minimizer_offsets):
        rows = np.flatnonzero((shifts >= 0) & (shifts + depth <= content.lengths))
        members, _ = group_suffixes_by_prefix(
            content.values, content.offsets[rows] + shifts[rows], depth
        )
        is_candidate[rows[members]] = True
    return is_candidate


def _build_span_columns(
    runs: pa.RecordBatch, rows: np.ndarray, shifts: np.ndarray | int, sizes: np.ndarray
) -> Columns:
    starts = runs["start"].to_numpy()[rows] + shifts
    return {**take_doc_keys(runs, rows), "start": starts, "end": starts + sizes}


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    """Merge each document's overlapping or adjacent spans and remove them from its bytes."""
    content = RaggedArray.of_bytes(chunk["text"])
    spans, _ = RaggedArray.of_lists(chunk["spans"]).tally()
    rows = spans.owners()
    starts, ends = np.divmod(spans.values, 1 << 32) + content.offsets[rows]
    max_ends = np.maximum.accumulate(ends)
    is_start = is_run_start(rows) | (starts > np.roll(max_ends, 1))
    merged = spans.where(is_start)
    base = content.offsets[rows[is_start]]
    starts = starts[is_start]
    ends = max_ends[np.roll(is_start, -1)]
    range_sizes = np.diff(
        np.ravel([starts, ends], "F"), prepend=0, append=len(content.values)
    )
    keep_mask = np.repeat(np.arange(len(range_sizes)) % 2 == 0, range_sizes)
    n_kept = content.lengths - merged.holding(ends - starts).sums()
    return {
        "doc_id": chunk["doc_id"],
        "n_bytes": content.lengths,
        "span_starts": merged.holding(starts - base).to_lists(),
        "span_ends": merged.holding(ends - base).to_lists(),
        "kept": RaggedArray(
            content.values[keep_mask], offsets_from_sizes(n_kept)
        ).to_binary(),
    }
