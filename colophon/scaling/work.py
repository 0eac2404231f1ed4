"""Helpers for repartitioning, batching and running Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import pairwise
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is expensive relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive work, if there are fewer files than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= n_cores else df.repartition(n_cores, *keys)


def build_range_predicates(
    df: DataFrame, range_col: str, n_ranges: int
) -> list[Column]:
    """Build predicates that split the rows into at most ``n_ranges`` ranges of similar row count.

    ``range_col`` must be a non-null integer column.
    """
    if n_ranges < 1:
        raise ValueError("There must be at least one batch.")
    fractions = [i / n_ranges for i in range(1, n_ranges + 1)]
    min_value, max_value, quantiles = df.agg(
        F.min(range_col),
        F.max(range_col),
        F.percentile_approx(range_col, fractions, 100 * n_ranges),
    ).first()
    if min_value is None:
        return []
    bounds = sorted(
        {
            min_value - 1,
            max_value,
            *(q for q in quantiles[:-1] if min_value <= q < max_value),
        }
    )
    return [F.col(range_col).between(low + 1, high) for low, high in pairwise(bounds)]


def split_into_batches(
    df: DataFrame, range_col: str, n_batches: int
) -> list[DataFrame]:
    """Return one DataFrame per range from ``build_range_predicates``, in ascending order."""
    return [
        df.where(predicate)
        for predicate in build_range_predicates(df, range_col, n_batches)
    ]


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in parallel threads to make use of idle cores."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
