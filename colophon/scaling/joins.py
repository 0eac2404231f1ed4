"""Equi-join helpers compatible with adaptive query execution (AQE) skew join handling.

Spark splits a skewed join partition only if the join is not a full outer join, the skewed side
is not the null-supplying side, and both sides are read directly from a shuffle. These helpers meet
all three conditions. None of them forces a broadcast; Spark decides from runtime statistics.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.storage.scratch import materialize

JOIN_TYPES = ("inner", "left", "right", "outer")

# Maximum number of values in an IN predicate pushed down to a scan.
_MAX_IN_LIST_KEYS = 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this for keys that are never null but may be skewed. A plain join to a per-key
    aggregate runs in the aggregate's stage, where AQE cannot split it; the null-safe comparison
    forces a separate shuffle of the small, aggregated side.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def matched(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows whose keys occur in ``others`` (null-safe left semi join).

    Set ``unique`` if the keys are already unique in ``others`` to skip the deduplication shuffle.
    """
    keys_df = others.select(*keys)
    return null_safe_join(
        rows, keys_df if unique else keys_df.distinct(), keys, "left_semi"
    )


def unmatched(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows whose keys do not occur in ``others`` (null-safe left anti join).

    See ``matched`` for ``unique``.
    """
    keys_df = others.select(*keys)
    return null_safe_join(
        rows, keys_df if unique else keys_df.distinct(), keys, "left_anti"
    )


def isin_integers(column: str, values: Sequence[int]) -> Column:
    """Build an IN predicate as SQL, so thousands of integers reach the JVM in a single call."""
    return (
        F.expr(f"{column} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )


def filter_by_batch_keys(
    rows: DataFrame, batch_df: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Semi-join a large table to a batch that is cheap to read twice. See ``matched``.

    The first key must be a non-null integer. Up to ``_MAX_IN_LIST_KEYS`` distinct values are pushed
    down to the table scan to prune row groups. The result is materialized because a subsequent join
    on the same keys would otherwise run in this join's stage, where a skewed key cannot be split.
    """
    key_values = [
        value
        for (value,) in batch_df.select(keys[0]).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    pruned_df = (
        rows.where(isin_integers(keys[0], key_values))
        if len(key_values) <= _MAX_IN_LIST_KEYS
        else rows
    )
    return materialize(matched(pruned_df, batch_df, keys, unique))


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = True,
) -> DataFrame:
    """Run a many-to-many join of any type in ``JOIN_TYPES``, allowing for skew on either side.

    A key found only on a preserved side gets one null-padded row on the other side. This turns
    every join type into an inner join, which AQE can split on both sides and which shuffles each
    side's rows once.
    """
    if how not in JOIN_TYPES:
        raise ValueError(
            f"Unknown match mode {how!r}; expected one of {', '.join(JOIN_TYPES)}."
        )
    if not nulls_match:
        # Add a join key that differs between the sides whenever any other key is null.
        has_null_key = reduce(or_, map(F.isnull, keys)).cast("int")
        left = left.withColumn("_side", has_null_key)
        right = right.withColumn("_side", -has_null_key)
        keys = [*keys, "_side"]
    key_counts_df = count_rows_by_source({"_left": left, "_right": right}, keys)
    unmatched_keys_df = key_counts_df.where(F.least("_left", "_right") == 0)
    if how in ("left", "outer"):
        right = union_by_name(
            [right, unmatched_keys_df.where(F.col("_right") == 0).select(*keys)]
        )
    if how in ("right", "outer"):
        left = union_by_name(
            [left, unmatched_keys_df.where(F.col("_left") == 0).select(*keys)]
        )
    return null_safe_join(left, right, keys).drop("_side")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_source(
    sources: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Count rows per key across all sources, returning one count column per source."""
    tagged_df = union_by_name(
        df.select(*keys, F.lit(True).alias(name)) for name, df in sources.items()
    )
    return tagged_df.groupBy(*keys).agg(
        *(F.count(name).alias(name) for name in sources)
    )
