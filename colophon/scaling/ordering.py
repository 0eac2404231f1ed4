"""Distributed window operations for groups that may be too large for one task.

A window partitioned by conference or track sends each group to a single task. These helpers
range-partition the rows instead, so a large group spans many partitions, and the group-wide window
sees only one summary row per partition. Rows with equal sort keys land in the same partition, so
ties should be rare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from colophon.scaling.joins import null_safe_join
from colophon.storage.scratch import materialize


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a 1-based bigint row number within each group, sorted by ``order_by``."""
    partitioned_df = _range_partition(df, group_cols, order_by)
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("size"), F.max("_serial").alias("last"))
        .select(
            *group_cols,
            "_slice",
            (F.sum("size").over(cumulative_window) - F.col("last")).alias("_shift"),
        )
    )
    return (
        null_safe_join(partitioned_df, offsets_df, [*group_cols, "_slice"], "left")
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_previous_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous_<column>``, the last non-null value in the group's preceding rows, if any."""
    partitioned_df = _range_partition(df, group_cols, order_by)
    preceding_partitions = _preceding_rows_frame(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(*group_cols, "_slice").orderBy("_serial")
    )
    last_values_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *(
            F.max_by(c, F.when(F.isnotnull(c), F.col("_serial"))).alias(c)
            for c in columns
        )
    )
    carryover = F.struct(
        *(F.last(c, True).over(preceding_partitions).alias(c) for c in columns)
    )
    carryover_df = last_values_df.select(
        *group_cols, "_slice", carryover.alias("_opening")
    )
    previous_cols = {
        f"previous_{c}": F.coalesce(
            F.last(c, True).over(preceding_rows), f"_opening.{c}"
        )
        for c in columns
    }
    return (
        null_safe_join(partitioned_df, carryover_df, [*group_cols, "_slice"], "left")
        .withColumns(previous_cols)
        .drop("_slice", "_serial", "_opening")
    )


def with_previous_maximum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    column: str,
) -> DataFrame:
    """Add ``previous_<column>``, the maximum over the group's preceding rows, if any."""
    partitioned_df = _range_partition(df, group_cols, order_by)
    preceding_partitions = _preceding_rows_frame(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy(*group_cols, "_slice").orderBy("_serial")
    )
    max_values_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.max(column).alias(column)
    )
    carryover_df = max_values_df.withColumn(
        "_opening", F.max(column).over(preceding_partitions)
    ).drop(column)
    return (
        null_safe_join(partitioned_df, carryover_df, [*group_cols, "_slice"], "left")
        .withColumn(
            f"previous_{column}",
            F.greatest(F.max(column).over(preceding_rows), "_opening"),
        )
        .drop("_slice", "_serial", "_opening")
    )


def with_monotonic_ids(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a unique bigint ID that increases with ``order_by``, with gaps only between partitions.

    Partition boundaries come from sampling, so materialize the result before reading it twice.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_col, F.monotonically_increasing_id())


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and materialize rows with a partition ID (``_slice``) and monotonic ID (``_serial``)."""
    indexed_df = with_monotonic_ids(df, [*group_cols, *order_by], "_serial")
    return materialize(indexed_df.withColumn("_slice", F.spark_partition_id()))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
