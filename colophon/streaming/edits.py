"""Live tables built from the stream of checklist edits.

A late edit can fall between edits that were already processed and change their results. All edits
are therefore logged, and the results affected by each batch are recomputed from the log.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.sittings import SESSION_GAP, REVIEWER_KEY, sessionize_edits
from colophon.operators.verdicts import verdict_flips
from colophon.scaling.joins import null_safe_join, union_by_name, filter_by_batch_keys
from colophon.schemas import TABLE_SCHEMAS
from colophon.storage.scratch import materialize
from colophon.storage.tables import UpsertTable, AppendOnlyTable, append_and_refresh
from colophon.streaming.live import LiveTable


class LiveVerdicts(LiveTable):
    """The current verdict and number of verdict changes for each edited row in ``review_rows``."""

    def __init__(self, spark: SparkSession, location: str, review_rows: DataFrame):
        super().__init__(spark, location)
        schema = (
            "row_id BIGINT, first_verdict STRING, overall_check STRING, n_flips BIGINT, "
            "last_flip_at TIMESTAMP"
        )
        self._edits = AppendOnlyTable(
            spark, f"{location}/edits", TABLE_SCHEMAS["check_edits"], ["row_id"]
        )
        self._verdicts = UpsertTable(spark, f"{location}/verdicts", schema, ["row_id"])
        self._rows = review_rows

    def read(self) -> DataFrame:
        return self._verdicts.read()

    def _commit(self, batch: DataFrame, label: str) -> None:
        edited_rows = filter_by_batch_keys(self._rows, batch, ["row_id"])
        append_and_refresh(
            batch,
            self._edits,
            self._verdicts,
            partial(verdict_flips, edited_rows),
            label,
        )


class LiveEditSessions(LiveTable):
    """Each reviewer's edits grouped into sessions. A late edit can merge two sessions.

    A batch recomputes a reviewer's sessions only from its earliest edit onward, rather than over
    their full history.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        reviewer_fields = "conf_id BIGINT, reviewer STRING"
        edit_schema = (
            f"{reviewer_fields}, edit_id BIGINT, row_id BIGINT, edited_at TIMESTAMP"
        )
        time_range_fields = "started_at TIMESTAMP, ended_at TIMESTAMP"
        session_schema = (
            f"{reviewer_fields}, {time_range_fields}, n_edits BIGINT, n_rows BIGINT"
        )
        self._edits = AppendOnlyTable(
            spark, f"{location}/edits", edit_schema, REVIEWER_KEY
        )
        self._sittings = UpsertTable(
            spark,
            f"{location}/sittings",
            session_schema,
            [*REVIEWER_KEY, "started_at"],
            lookup=REVIEWER_KEY,
        )

    def read(self) -> DataFrame:
        return self._sittings.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(self._edits.columns).dropna(subset=REVIEWER_KEY)

    def _commit(self, batch: DataFrame, label: str) -> None:
        self._edits.append(batch.distinct(), label)
        first_edit_times = batch.groupBy(*REVIEWER_KEY).agg(
            F.min("edited_at").alias("since")
        )
        stale_sessions = null_safe_join(
            self._sittings.rows_of(batch), first_edit_times, REVIEWER_KEY
        ).where(F.col("ended_at") >= F.col("since") - F.lit(SESSION_GAP))
        start_times = union_by_name(
            [first_edit_times, stale_sessions.withColumn("since", F.col("started_at"))]
        )
        cutoffs = materialize(
            start_times.groupBy(*REVIEWER_KEY).agg(F.min("since").alias("since"))
        )
        edits = null_safe_join(self._edits.rows_of(batch), cutoffs, REVIEWER_KEY)
        affected_edits = edits.where(F.col("edited_at") >= F.col("since")).distinct()
        self._sittings.upsert(
            sessionize_edits(affected_edits), clear=stale_sessions, once=label
        )
