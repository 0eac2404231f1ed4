"""Queries on the paper catalog and the changes introduced by later downloads."""

from pyspark.sql import DataFrame, SparkSession

from colophon.functions.authors import full_names, joined
from colophon.jobs.catalog import Catalog, TitleHistory
from colophon.jobs.reexport import TrackExports
from colophon.operators import screening
from colophon.operators.downloads import (
    find_affected_registrations,
    diff_latest_downloads,
)
from colophon.operators.papers import build_authorships
from colophon.sources.tables import read_table, read_tables
from colophon.storage.scratch import new_scratch_path


def paper_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per paper and author, in author list order."""
    return build_authorships(read_table(spark, data_dir, "papers"))


def invalid_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper records that at least one job cannot process, with all validation errors."""
    return screening.invalid_papers(*read_tables(spark, data_dir, "papers", "tracks"))


def catalog_upsert_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog, overwrite each downloaded track, and return the stored records."""
    papers, downloads = read_tables(spark, data_dir, "papers", "toc_downloads")
    catalog = Catalog(spark, new_scratch_path(spark, "catalog"))
    catalog.create(papers)
    catalog.merge(downloads)
    id_cols = ("track_id", "paper_pos", "origin", "record_id", "conf_id")
    paper_cols = ("paper_type", "paper_title", "event_tracking_number")
    return catalog.read().select(
        *id_cols, *paper_cols, joined(full_names()).alias("author")
    )


def toc_download_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the papers added, withdrawn or changed in each track's latest download."""
    return diff_latest_downloads(
        *read_tables(spark, data_dir, "papers", "toc_downloads")
    )


def paper_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each paper's title history across all downloads."""
    papers, downloads = read_tables(spark, data_dir, "papers", "toc_downloads")
    history = TitleHistory(spark, new_scratch_path(spark, "title-history"))
    history.create(papers)
    history.apply(downloads)
    return history.read()


def proceedings_reexport_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tracks, then re-export those changed by downloads and return their rows."""
    papers, downloads = read_tables(spark, data_dir, "papers", "toc_downloads")
    exports = TrackExports(spark, new_scratch_path(spark, "track-exports"))
    exports.create(papers)
    return exports.update(downloads)


def registrations_affected_by_downloads(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find registrations that become matched or unmatched after a newer download."""
    tables = read_tables(spark, data_dir, "papers", "toc_downloads", "registrations")
    return find_affected_registrations(*tables)
