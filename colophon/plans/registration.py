"""Queries that build the registration report tables from loaded papers and registrations."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs.listings import (
    publish_full_list,
    publish_status_summary,
    publish_type_summary,
)
from colophon.jobs.track_status import TrackStatusTables
from colophon.operators import registration
from colophon.operators.papers import build_listings
from colophon.operators.registration import PAPER_SIDE_COLUMNS, STATUS_COLUMNS
from colophon.scaling.joins import union_by_name
from colophon.sources.tables import read_table, read_tables
from colophon.storage.scratch import new_scratch_path


def full_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accepted papers with their authors flattened, in track and document order."""
    return publish_full_list(
        read_table(spark, data_dir, "papers"), new_scratch_path(spark, "full-list")
    )


def summary_by_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conference's papers by track and paper type, in long format."""
    return publish_type_summary(
        read_table(spark, data_dir, "papers"), new_scratch_path(spark, "types")
    )


def registration_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join papers and registrations on title, and add their statuses."""
    rows = registration.reconcile(*_load_inputs(spark, data_dir))
    form_cols = ("username", "p_id", "type_y", "author_r")
    id_cols = ("paper_key", "reg_id", "conf_id")
    return registration.with_status_flags(
        rows.select(*id_cols, *PAPER_SIDE_COLUMNS, *form_cols, *STATUS_COLUMNS)
    )


def unregistered_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled rows that have no attendee."""
    return registration.find_unregistered_papers(*_load_inputs(spark, data_dir))


def orphan_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registrations whose title matches no accepted paper."""
    rows = registration.other_status(*_load_inputs(spark, data_dir))
    form_cols = ("username", "p_id", "author_r")
    return rows.select(
        "reg_id", "conf_id", "p_title", "tag", *form_cols, *STATUS_COLUMNS
    )


def union_status_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the track status tables, with attendees aggregated, and the unmatched status table."""
    return registration.build_status_tables(*_load_inputs(spark, data_dir))


def reg_summary_by_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered and unregistered papers per track, in long format."""
    papers, registrations = read_tables(spark, data_dir, "papers", "registrations")
    return publish_status_summary(
        papers, registrations, new_scratch_path(spark, "statuses")
    )


def track_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each track status table and the unmatched table, including empty ones."""
    tracks, papers, registrations = read_tables(
        spark, data_dir, "tracks", "papers", "registrations"
    )
    known_tags = union_by_name(df.select("conf_id", "tag") for df in (tracks, papers))
    return registration.count_table_entries(
        registration.count_statuses(build_listings(papers), registrations), known_tags
    )


def track_status_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the status tables, merge the registrations in three batches, and return the tables."""
    papers, registrations = read_tables(spark, data_dir, "papers", "registrations")
    tables = TrackStatusTables(spark, new_scratch_path(spark, "track-status"))
    tables.create(papers)
    tables.merge(registrations, n_batches=3)
    return tables.read()


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    papers, registrations = read_tables(spark, data_dir, "papers", "registrations")
    return build_listings(papers), registrations
