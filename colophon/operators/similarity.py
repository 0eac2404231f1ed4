"""Exact similarity joins that limit all-pairs comparison to groups of bounded size.

Each text gets a few signatures (blocking keys), built so that two texts within the threshold always
share one and other texts rarely do. An equi-join on the signatures generates candidate pairs, which
are then verified with the exact metric.
"""

import json
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.scaling.joins import (
    count_rows_by_source,
    null_safe_join,
    matched,
    union_by_name,
    unmatched,
)
from colophon.storage.scratch import materialize

# A word set's signatures are combinations of this many of its rarest words. The number of
# combinations grows quickly with set size, so sets above the maximum use single-word signatures.
_WORDS_PER_SIGNATURE = 4
_MAX_COMBINATION_SET_SIZE = 24

# Groups with up to this many pairs use all-pairs comparison. That is at most 128 pairs per text,
# so the cost stays linear in the input size.
_MOST_DIRECT_PAIRS = 1 << 16

# Fibonacci hashing multiplier, which mixes bits well: the odd number nearest to 2**64 divided by
# the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def edit_distance_join(
    left: DataFrame, right: DataFrame, scope: Sequence[str], limit: int
) -> DataFrame:
    """Return ``left_id, right_id, distance`` for same-``scope`` texts within ``limit`` edits.

    Both inputs must have a unique ``id`` and a non-null ``text``, and are read several times.
    Signatures are many times larger than the text itself, so they are generated only for oversized
    groups. The remaining groups use all-pairs comparison.
    """
    group_hash = F.xxhash64(F.struct(*scope)).alias("_group")
    sides = [side.select("id", "text", *scope, group_hash) for side in (left, right)]
    oversized_groups = materialize(_find_oversized_groups(*sides))
    small_group_sides = (
        unmatched(side, oversized_groups, ["_group"]) for side in sides
    )
    large_group_sides = (matched(side, oversized_groups, ["_group"]) for side in sides)
    payload = F.struct("text", F.length("text").alias("_length"), *scope)
    pairs = union_by_name(
        [
            _generate_all_pairs(*small_group_sides, payload),
            _generate_signature_pairs(*large_group_sides, payload, limit),
        ]
    )
    for column in scope:
        pairs = pairs.where(F.equal_null(f"left.{column}", f"right.{column}"))
    length_filter = F.abs(F.col("left._length") - F.col("right._length")) <= limit
    distance = F.when(
        length_filter, F.levenshtein("left.text", "right.text", limit)
    ).alias("distance")
    return pairs.select("left_id", "right_id", distance).where(F.col("distance") >= 0)


def jaccard_join(left: DataFrame, right: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``left_id, right_id, similarity`` for word sets with Jaccard index >= ``threshold``.

    Both inputs must have a unique ``id`` and distinct ``words``. Uses prefix filtering: with words
    sorted from rare to common, a set that can have at most s unshared words has its k rarest shared
    words among its first s + k. Every k-combination of that prefix is a signature.
    """
    tokens = union_by_name(
        side.select(
            F.lit(is_left).alias("is_left"), "id", F.explode("words").alias("word")
        )
        for is_left, side in ((True, left), (False, right))
    ).withColumn("word", F.xxhash64("word"))
    sorted_sets = materialize(
        null_safe_join(tokens, tokens.groupBy("word").count(), ["word"])
        .groupBy("is_left", "id")
        .agg(
            F.sort_array(F.collect_list(_rarity_sort_key("count", "word"))).alias(
                "words"
            )
        )
    )
    left_sets, right_sets = (
        sorted_sets.where(F.col("is_left") == is_left) for is_left in (True, False)
    )
    probe_combinations = _expand_match_bounds(
        _generate_word_combinations(left_sets, threshold), threshold
    )
    pairs = _generate_candidate_pairs(
        _build_word_signatures(left_sets, probe_combinations, threshold),
        _build_word_signatures(
            right_sets, _generate_word_combinations(right_sets, threshold), threshold
        ),
        left,
        right,
        F.col("words"),
        partial(_can_reach_threshold, threshold),
    )
    overlap = F.size(F.array_intersect("left", "right"))
    union_size = F.size("left") + F.size("right") - overlap
    return pairs.where(
        overlap * threshold.denominator >= union_size * threshold.numerator
    ).select("left_id", "right_id", (overlap / union_size).alias("similarity"))


def _find_oversized_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``_group`` with too many pairs, or texts on one side, to compare all pairs."""
    sizes = count_rows_by_source({"n_left": left, "n_right": right}, ["_group"])
    n_left, n_right = (F.greatest(size, F.lit(1.0)) for size in ("n_left", "n_right"))
    return sizes.where(n_left * n_right > _MOST_DIRECT_PAIRS).select("_group")


def _generate_all_pairs(
    left: DataFrame, right: DataFrame, payload: Column
) -> DataFrame:
    """Return all pairs of texts within each ``_group``, with the ``payload`` of both sides."""
    left_rows = left.select("_group", "id", payload).toDF("_group", "left_id", "left")
    right_rows = right.select("_group", "id", payload).toDF(
        "_group", "right_id", "right"
    )
    return left_rows.join(right_rows, "_group").drop("_group")


def _generate_signature_pairs(
    left: DataFrame, right: DataFrame, payload: Column, limit: int
) -> DataFrame:
    """Return same-``_group`` pairs that may be within ``limit`` edits, with each ``payload``.

    Characters are partitioned into ``2 * limit + 2`` classes. An edit affects at most two classes,
    so at least two are unaffected, and the subsequence of characters in those two is identical in
    both texts. Each signature samples the whole text, so titles that only share a prefix or suffix
    do not become candidates.
    """
    subsequence_hash = F.explode(
        _hash_class_subsequences("text", n_classes=2 * limit + 2)
    )
    signature = F.xxhash64("_group", "reading").alias("signature")
    signatures = (
        side.withColumn("reading", subsequence_hash).select("id", signature)
        for side in (left, right)
    )
    return _generate_candidate_pairs(*signatures, left, right, payload)


def _hash_class_subsequences(text: str, n_classes: int) -> Column:
    """For each pair of character classes, hash the subsequence of the text in those classes.

    NumPy filters a whole batch of texts at once; a built-in would scan each text once per hash.
    """

    @F.arrow_udf("ARRAY<BIGINT>")
    def hash_subsequences(texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        classes = code_points % n_classes
        boundaries = np.cumsum([0, *map(len, strings)])
        hashes = []
        for pair_index, (class_a, class_b) in enumerate(
            combinations(range(n_classes), 2)
        ):
            indices = np.flatnonzero((classes == class_a) | (classes == class_b))
            starts = np.searchsorted(indices, boundaries)
            positions = np.arange(1, len(indices) + 1) - np.repeat(
                starts[:-1], np.diff(starts)
            )
            terms = (positions << 32 | code_points[indices]).view(
                np.uint64
            ) * _HASH_MULTIPLIER
            prefix_sums = np.insert(
                np.cumsum((terms ^ terms >> 29) * _HASH_MULTIPLIER), 0, 0
            )
            hashes.append(np.diff(prefix_sums[starts]).view(np.int64) ^ pair_index)
        offsets = np.arange(len(strings) + 1, dtype=np.int32) * len(hashes)
        return pa.ListArray.from_arrays(offsets, np.column_stack(hashes).ravel())

    return hash_subsequences(text)


def _rarity_sort_key(count: str, word_hash: str) -> Column:
    """Pack a word's log-scaled count into the high bits of its hash, so rare words sort first."""
    frequency_bucket = F.floor(2 * F.log2(count))
    return F.shiftleft(frequency_bucket, 56).bitwiseOR(
        F.shiftrightunsigned(word_hash, 8)
    )


def _generate_word_combinations(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each combination of prefix words, with its set ``size`` and ``skipped`` word count."""
    k, size = _WORDS_PER_SIGNATURE, F.size("words")
    # Sort by last position so that the combinations of the first n positions always come first.
    max_prefix_length = int(_MAX_COMBINATION_SET_SIZE * (1 - threshold)) + k
    combinations_json = json.dumps(
        sorted(combinations(range(max_prefix_length), k), key=max)
    )
    prefix_length = F.least(_max_unshared_words(size, threshold) + k, size)
    n_combinations = F.lit([comb(n, k) for n in range(max_prefix_length + 1)])[
        prefix_length
    ]
    prefix_combinations = F.slice(
        F.from_json(F.lit(combinations_json), "ARRAY<ARRAY<INT>>"), 1, n_combinations
    )
    positions = [F.col("places")[i] for i in range(k)]
    return (
        sets.where(size <= _MAX_COMBINATION_SET_SIZE)
        .withColumn("places", F.explode(prefix_combinations))
        .select(
            "id",
            F.xxhash64(*(F.col("words")[position] for position in positions)).alias(
                "choice"
            ),
            size.alias("size"),
            (positions[-1] - (k - 1)).alias("skipped"),
        )
    )


def _expand_match_bounds(choices: DataFrame, threshold: Fraction) -> DataFrame:
    """Expand each combination to every ``size`` and ``skipped`` that a matching set can have.

    Skipped words are not in the overlap. Titles that follow the same template but have their own
    rare words therefore never become candidates, however many of them there are.
    """
    size, other_size = F.col("size"), F.col("other")
    max_size = F.least(
        _floor_multiply(size, 1 / threshold), F.lit(_MAX_COMBINATION_SET_SIZE)
    )
    min_size = size - _max_unshared_words(size, threshold)
    min_overlap = (
        size + other_size - _floor_multiply(size + other_size, 1 / (1 + threshold))
    )
    return (
        choices.withColumn("other", F.explode(F.sequence(min_size, max_size)))
        .where(size - F.col("skipped") >= min_overlap)
        .withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), other_size - min_overlap))
        )
        .withColumn("size", other_size)
    )


def _build_word_signatures(
    sets: DataFrame, choices: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build signatures from the word combinations in ``choices``.

    Single-word signatures are added for sets whose overlap may be too small for a combination, or
    that may match a set larger than ``_MAX_COMBINATION_SET_SIZE``.
    """
    size = F.size("words")
    max_unshared = _max_unshared_words(size, threshold)
    is_short = size - max_unshared < _WORDS_PER_SIGNATURE
    is_long = size >= ceil((_MAX_COMBINATION_SET_SIZE + 1) * threshold)
    prefix_words = F.posexplode(F.slice("words", 1, max_unshared + 1)).alias(
        "skipped", "signature"
    )
    word_signatures = sets.where(is_short | is_long).select(
        "id", size.alias("size"), prefix_words
    )
    # Combination signatures already encode the matching set's size and skipped count.
    combination_signatures = choices.select(
        "id", F.xxhash64("choice", "size", "skipped").alias("signature")
    )
    return union_by_name([combination_signatures, word_signatures]).fillna(
        0, ["size", "skipped"]
    )


def _can_reach_threshold(threshold: Fraction, one: Column, other: Column) -> Column:
    """Check whether two sets can reach ``threshold``, given their sizes and skipped word counts."""
    max_overlap = F.least(
        one["size"] - one["skipped"], other["size"] - other["skipped"]
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        max_overlap * (numerator + denominator)
        >= (one["size"] + other["size"]) * numerator
    )


def _max_unshared_words(size: Column, threshold: Fraction) -> Column:
    return _floor_multiply(size, 1 - threshold)


def _floor_multiply(number: Column, factor: Fraction) -> Column:
    return F.floor(number * factor.numerator / factor.denominator).cast("int")


def _generate_candidate_pairs(
    left_signatures: DataFrame,
    right_signatures: DataFrame,
    left: DataFrame,
    right: DataFrame,
    payload: Column,
    predicate: Callable[[Column, Column], Column] = lambda *_: F.lit(True),
) -> DataFrame:
    """Return distinct id pairs that share a signature and pass ``predicate``, with each ``payload``."""
    left_rows = left_signatures.select("signature", F.struct("*").alias("sought"))
    right_rows = right_signatures.select("signature", F.struct("*").alias("offered"))
    # Force a sort-merge join: the planner underestimates the exploded signatures and might
    # broadcast them.
    matches = left_rows.hint("merge").join(right_rows, "signature")
    ids = F.col("sought.id").alias("left_id"), F.col("offered.id").alias("right_id")
    pairs = (
        matches.where(predicate(F.col("sought"), F.col("offered")))
        .select(*ids)
        .distinct()
    )
    for name, side in (("left", left), ("right", right)):
        pairs = null_safe_join(
            pairs, side.select("id", payload).toDF(f"{name}_id", name), [f"{name}_id"]
        )
    return pairs
