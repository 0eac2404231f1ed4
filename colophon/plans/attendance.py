"""Queries on attendees, missing registrations and registration timing."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs.listings import publish_reminders
from colophon.operators import attendance
from colophon.operators.attendees import build_attendee_list
from colophon.sources.tables import read_table, read_tables
from colophon.storage.scratch import new_scratch_path


def reminder_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one reminder per conference and author with an unregistered paper."""
    papers, registrations = read_tables(spark, data_dir, "papers", "registrations")
    return publish_reminders(
        papers, registrations, new_scratch_path(spark, "reminders")
    )


def registration_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of papers with and without an attendee for each conference."""
    return attendance.build_coverage_timeline(
        *read_tables(spark, data_dir, "papers", "registrations")
    )


def latest_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest form response for each submitter and paper."""
    return attendance.get_latest_responses(read_table(spark, data_dir, "registrations"))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of registration lead time, in hours before the deadline."""
    tables = read_tables(spark, data_dir, "registrations", "conferences")
    return attendance.compute_lead_time_quantiles(*tables)


def frequent_form_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that account for at least 0.1% of those submitted; most are placeholders."""
    return attendance.find_frequent_titles(read_table(spark, data_dir, "registrations"))


def attendee_name_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a deduplicated list of individual attendees for each conference."""
    return build_attendee_list(*read_tables(spark, data_dir, "registrations", "papers"))
