"""Streaming queries that process all available source data and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from colophon.sources.tables import read_table, stream_table
from colophon.storage.scratch import new_scratch_path
from colophon.streaming.dois import DoiAssignments
from colophon.streaming.edits import LiveEditSessions, LiveVerdicts
from colophon.streaming.forms import (
    DeduplicatedForms,
    DailyRegistrations,
    OrphanAlerts,
    TrackCoverage,
)
from colophon.streaming.uploads import LiveTocs


def stream_registration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-track counts of papers with and without a registered author."""
    papers = read_table(spark, data_dir, "papers")
    table = TrackCoverage(spark, new_scratch_path(spark, "track-coverage"), papers)
    return table.catch_up(stream_table(spark, data_dir, "registrations"))


def stream_orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per submitter and title that matches no accepted paper."""
    papers = read_table(spark, data_dir, "papers")
    table = OrphanAlerts(spark, new_scratch_path(spark, "orphan-alerts"), papers)
    return table.catch_up(stream_table(spark, data_dir, "registrations"))


def stream_form_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of form submissions."""
    table = DeduplicatedForms(spark, new_scratch_path(spark, "clean-forms"))
    return table.catch_up(stream_table(spark, data_dir, "registrations"))


def stream_daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count form submissions by conference and submission date, including late-arriving data."""
    table = DailyRegistrations(spark, new_scratch_path(spark, "daily-registrations"))
    return table.catch_up(stream_table(spark, data_dir, "registrations"))


def stream_checklist_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current verdict and number of verdict changes for each edited checklist row."""
    rows = read_table(spark, data_dir, "review_rows")
    table = LiveVerdicts(spark, new_scratch_path(spark, "live-verdicts"), rows)
    return table.catch_up(stream_table(spark, data_dir, "check_edits"))


def stream_review_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reviewer's checklist edits."""
    table = LiveEditSessions(spark, new_scratch_path(spark, "live-sittings"))
    return table.catch_up(stream_table(spark, data_dir, "check_edits"))


def stream_doi_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paper its DOI once both the paper and its rights record have arrived."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("papers", "rights_records")
    )
    return DoiAssignments(spark, new_scratch_path(spark, "doi-assignments")).catch_up(
        *streams
    )


def stream_toc_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track uploads per table of contents, keeping the latest readable one as the active version."""
    table = LiveTocs(spark, new_scratch_path(spark, "live-tocs"))
    return table.catch_up(stream_table(spark, data_dir, "source_files"))
