"""Detect benchmark passages in training text using spaced seeds, tolerating word substitutions.

A document overlaps a benchmark item when a window of its words matches a window of the item in all
but a few positions. A *seed* is a hash of the words at the 1 positions of a mask. The masks are
chosen so that at least one seed avoids all the substituted words, wherever they are. Joining on
seeds therefore finds every overlap, and each hit is verified by comparing the surrounding words.

Words are runs of letters and digits after NFKC and lower-casing, compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import RaggedArray, mix64, offsets_from_sizes
from colophon.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Columns,
    doc_key_columns,
    select_keyed_texts,
    take_doc_keys,
    map_batches,
    map_chunks,
    without,
)
from colophon.llm.words import split_words, hash_windows
from colophon.scaling.joins import null_safe_join
from colophon.storage.scratch import materialize, drop_materialized

# A Bloom filter of the benchmark seeds drops nearly all corpus seeds before the join. It is capped
# at 32 MB; a benchmark too large for that only raises the false positive rate.
_MAX_BLOOM_BITS = 1 << 28
_BLOOM_BITS_PER_SEED = 256
_BLOOM_NUM_HASHES = 4

_ITEM_KEY = ("item_id", "item_key")

# For each mask, the window hashes of every text and the indices of those selected as seeds.
Seeds = Iterator[tuple[RaggedArray, np.ndarray]]


class SeedScheme(NamedTuple):
    """Seed ``masks`` that find overlaps of ``window`` words with up to ``substitutions`` changes.

    An item shorter than the window must match in full, with substitutions allowed in proportion to
    its length. If it may have ``k`` substitutions, it is split into ``k + 1`` contiguous runs. At
    least one run stays intact, so the runs serve as its seeds. Only items with no words can never
    match.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11110011",
        "101010111",
        "1101001011",
        "110010001011",
    )

    @property
    def places(self) -> list[list[int]]:
        return [
            [position for position, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def run_length(self, n_words: np.ndarray) -> np.ndarray:
        """Return the seed length in words for items shorter than the window."""
        return n_words // (n_words * self.substitutions // self.window + 1)

    def check(self) -> None:
        """Raise ``ValueError`` unless every placement of the substitutions leaves a seed intact."""
        seeds = [
            {shift + position for position in positions}
            for positions in self.places
            for shift in range(self.window - positions[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in seeds):
                raise ValueError(f"No mask tolerates substitutions at {replaced}.")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return a materialized DataFrame with one row per overlapping document-item alignment.

    The columns are ``doc_id, text_key, item_id, word_start, word_end, item_start, n_matched``. They
    give the document's word span from its first to its last matching window, the span's start in
    the item, and the number of matching words. ``benchmark`` has ``item_id`` and ``text``, both
    nullable. Duplicate rows on either side are counted once.
    """
    scheme.check()
    benchmark_docs = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    items = _extract_seeds(benchmark_docs, partial(_item_seeds, scheme))
    short_sizes = items.select(F.size("words").alias("size")).where(
        F.col("size") < scheme.window
    )
    runs = np.unique(
        scheme.run_length(short_sizes.distinct().toArrow()["size"].to_numpy())
    )
    candidates = _extract_seeds(
        docs, partial(_document_seeds, scheme, runs, _build_bloom_filter(items))
    )
    keyed_items = items.toDF(*_ITEM_KEY, "item_words", "seeds", "places")
    item_seeds = (
        _explode_seeds(keyed_items, _ITEM_KEY)
        .withColumnRenamed("place", "item_place")
        .distinct()
    )
    hits = null_safe_join(_explode_seeds(candidates, DOC_KEY), item_seeds, ["seed"])
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    alignments = hits.select(*DOC_KEY, *_ITEM_KEY, shift).distinct()
    with_item_words = null_safe_join(
        alignments, keyed_items.select(*_ITEM_KEY, "item_words").distinct(), _ITEM_KEY
    )
    with_all_words = null_safe_join(
        with_item_words,
        candidates.select(*DOC_KEY, "words").dropDuplicates(list(DOC_KEY)),
        DOC_KEY,
    )
    overlaps = materialize(_verify_alignments(with_all_words, scheme))
    drop_materialized(items, candidates)
    return overlaps


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the largest overlap, if any, for each document.

    The overlap columns are ``item_id, word_start, word_end, n_matched``. Ties are broken by the
    lowest ``item_id``.
    """
    overlap_cols = ("item_id", "word_start", "word_end", "n_matched")
    largest = F.min_by(
        F.struct(*overlap_cols), F.struct(-F.col("n_matched"), *overlap_cols)
    )
    overlap_stats = (
        find_overlaps(docs, benchmark, scheme)
        .groupBy(*DOC_KEY)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            largest.alias("largest"),
        )
    )
    return null_safe_join(
        docs.select(*doc_key_columns()), overlap_stats, DOC_KEY, "left"
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "largest.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap a benchmark item, preserving all columns."""
    return without(docs, find_overlaps(docs, benchmark, scheme))


def _normalize_words(words: pa.Array) -> pa.Array:
    normalized = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
    return pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " ")


def _extract_seeds(
    docs: DataFrame, choose: Callable[[RaggedArray], Seeds]
) -> DataFrame:
    """Materialize word hashes, seeds and seed positions for texts where ``choose`` finds a seed."""
    schema = (
        f"{DOC_KEY_SCHEMA}, words array<long>, seeds array<long>, places array<int>"
    )
    return materialize(
        map_chunks(
            select_keyed_texts(docs), partial(_extract_chunk_seeds, choose), schema
        )
    )


def _masked_hashes(
    words: RaggedArray, positions: Sequence[int], mask_id: int
) -> RaggedArray:
    """Hash each window under a mask, salting with ``mask_id`` to keep different masks distinct."""
    hashes = hash_windows(words, positions)
    return hashes.holding(hashes.values + np.uint64(mask_id))


def _item_seeds(scheme: SeedScheme, words: RaggedArray) -> Seeds:
    is_short = words.lengths < scheme.window
    for mask_id, positions in enumerate(scheme.places):
        hashes = _masked_hashes(words, positions, mask_id)
        yield hashes, np.flatnonzero(~is_short[hashes.owners()])
    runs = scheme.run_length(words.lengths) * is_short
    for run_length in np.unique(runs[runs > 0]):
        hashes = _masked_hashes(
            words, range(run_length), len(scheme.masks) + run_length
        )
        begins_run = hashes.positions() % run_length == 0
        yield hashes, np.flatnonzero(begins_run & (runs[hashes.owners()] == run_length))


def _document_seeds(
    scheme: SeedScheme, runs: np.ndarray, bloom: np.ndarray, words: RaggedArray
) -> Seeds:
    """Yield the seeds that pass the Bloom filter, for each mask and each short-item run length."""
    contiguous_masks = (
        (len(scheme.masks) + run_length, range(run_length)) for run_length in runs
    )
    for mask_id, positions in [*enumerate(scheme.places), *contiguous_masks]:
        hashes = _masked_hashes(words, positions, mask_id)
        yield hashes, _probe_bloom_filter(bloom, hashes.values)


def _extract_chunk_seeds(
    choose: Callable[[RaggedArray], Seeds], chunk: pa.RecordBatch
) -> Columns:
    words = split_words(chunk["text"]).respelled(_normalize_words).hashes()
    seed_records = []
    for (hashes, offsets), seed_indices in choose(words):
        rows = np.searchsorted(offsets, seed_indices, "right") - 1
        seed_records.append(
            [rows, hashes[seed_indices].view(np.int64), seed_indices - offsets[rows]]
        )
    seed_records = np.hstack(seed_records)
    rows, seeds, positions = seed_records[:, np.argsort(seed_records[0], kind="stable")]
    rows_with_seeds, counts = np.unique(rows, return_counts=True)
    return {
        **take_doc_keys(chunk, rows_with_seeds),
        "words": words.holding(words.values.view(np.int64))
        .to_lists()
        .take(rows_with_seeds),
        "seeds": RaggedArray(seeds, offsets_from_sizes(counts)).to_lists(),
        "places": RaggedArray(positions, offsets_from_sizes(counts)).to_lists(),
    }


def _explode_seeds(seeds_df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    exploded = seeds_df.select(*key_cols, F.inline(F.arrays_zip("seeds", "places")))
    return exploded.toDF(*key_cols, "seed", "place")


def _bloom_position(
    seeds: np.ndarray, hash_index: int, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's byte index and bit mask in the Bloom filter for one hash function."""
    hashes = (mix64(seeds + np.uint64(hash_index)) if hash_index else seeds).view(
        np.int64
    )
    return hashes >> 3 & (n_bytes - 1), 1 << (hashes & 7)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    candidate_indices = np.arange(len(seeds))
    for hash_index in range(_BLOOM_NUM_HASHES):
        byte_indices, bit_masks = _bloom_position(seeds, hash_index, len(bloom))
        hits = np.flatnonzero(bloom[byte_indices] & bit_masks)
        candidate_indices = candidate_indices[hits]
        seeds = seeds[hits]
    return candidate_indices


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(F.explode("seeds").alias("seed"))
    n_bits = min(
        1 << (seeds.count() * _BLOOM_BITS_PER_SEED + 8).bit_length(), _MAX_BLOOM_BITS
    )

    def set_bits(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for hash_index in range(_BLOOM_NUM_HASHES):
                byte_indices, bit_masks = _bloom_position(
                    batch["seed"].to_numpy().view(np.uint64), hash_index, n_bits // 8
                )
                yield {
                    "word": byte_indices // 8,
                    "bits": bit_masks << byte_indices % 8 * 8,
                }

    bits_df = map_batches(seeds, set_bits, "word int, bits long")
    bloom_words = bits_df.groupBy("word").agg(F.bit_or("bits")).toArrow()
    bloom = np.zeros(max(n_bits // 64, 1), "<i8")
    bloom[bloom_words[0].to_numpy()] = bloom_words[1].to_numpy()
    return bloom.view(np.uint8)


def _verify_alignments(alignments: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Align each item with its document at ``shift`` and find windows with enough matches."""
    doc_from, item_from = (
        F.greatest(offset, F.lit(0)) for offset in (F.col("shift"), -F.col("shift"))
    )
    length = F.least(F.size("words") - doc_from, F.size("item_words") - item_from)
    aligned_words = F.slice("words", doc_from + 1, length), F.slice(
        "item_words", item_from + 1, length
    )
    width = F.least(F.size("item_words"), F.lit(scheme.window))
    compared = alignments.select(
        *DOC_KEY,
        "item_id",
        doc_from.alias("doc_from"),
        item_from.alias("item_from"),
        F.zip_with(
            *aligned_words, lambda doc_word, item_word: doc_word == item_word
        ).alias("agree"),
        width.alias("width"),
        (width - F.floor(width * scheme.substitutions / scheme.window)).alias("needed"),
    )

    def count_matches(start: Column, n_words: Column) -> Column:
        return F.size(F.array_remove(F.slice("agree", start + 1, n_words), False))

    width = F.col("width")
    starts = F.when(
        F.size("agree") >= width, F.sequence(F.lit(0), F.size("agree") - width)
    )
    windows = F.filter(
        starts, lambda start: count_matches(start, width) >= F.col("needed")
    )
    span_start = F.array_min("windows")
    span_end = F.array_max("windows") + width
    return (
        compared.withColumn("windows", F.explode(F.array(windows)))
        .where(F.size("windows") > 0)
        .select(
            *DOC_KEY,
            "item_id",
            (F.col("doc_from") + span_start).alias("word_start"),
            (F.col("doc_from") + span_end).alias("word_end"),
            (F.col("item_from") + span_start).alias("item_start"),
            count_matches(span_start, span_end - span_start).alias("n_matched"),
        )
    )
