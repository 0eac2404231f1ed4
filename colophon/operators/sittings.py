"""Sessionization of checklist edits by reviewer."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.scaling.joins import null_safe_join

REVIEWER_KEY = ("conf_id", "reviewer")
SESSION_GAP = timedelta(minutes=30)


def sessionize_edits(edits: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per reviewer session, a sequence of edits with no gap over ``max_gap``.

    The input is not filtered or deduplicated. Edits are bucketed into intervals of ``max_gap``.
    Edits in the same bucket always belong to the same session, so the window sorts only one
    aggregated row per bucket, even for skewed keys such as bot accounts.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    edit_micros = F.unix_micros("edited_at")
    bucketed_edits = edits.withColumn(
        "slot", edit_micros - F.pmod(edit_micros, F.lit(gap_micros))
    )
    window = Window.partitionBy(*REVIEWER_KEY).orderBy("slot")
    is_new_session = F.col("first") - F.lag("last").over(window) > gap_micros
    bucket_sessions = (
        bucketed_edits.groupBy(*REVIEWER_KEY, "slot")
        .agg(F.min(edit_micros).alias("first"), F.max(edit_micros).alias("last"))
        .withColumn("after_pause", is_new_session)
        .select(
            *REVIEWER_KEY,
            "slot",
            F.count_if("after_pause").over(window).alias("sitting")
        )
    )
    return (
        null_safe_join(bucketed_edits, bucket_sessions, [*REVIEWER_KEY, "slot"])
        .groupBy(*REVIEWER_KEY, "sitting")
        .agg(
            F.min("edited_at").alias("started_at"),
            F.max("edited_at").alias("ended_at"),
            F.count("*").alias("n_edits"),
            F.count_distinct("row_id").alias("n_rows"),
        )
        .drop("sitting")
    )
