"""Fallback matching for records left unmatched by the exact title join."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import recovery
from colophon.sources.tables import read_tables


def orphan_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan registrations to papers by normalized title, or by paper number and submitter."""
    tables = read_tables(spark, data_dir, "registrations", "papers", "tracks")
    return recovery.suggest_papers(*tables)


def orphan_near_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unmatched title to its conference's nearest paper within edit distance 3."""
    return recovery.find_nearest_titles(
        *read_tables(spark, data_dir, "registrations", "papers")
    )


def misfiled_registration_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely matches for unmatched registrations among other conferences' papers."""
    return recovery.find_misfiled_registrations(
        *read_tables(spark, data_dir, "registrations", "papers")
    )


def missing_doi_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely unmatched rights record for each paper that has none."""
    return recovery.suggest_dois(
        *read_tables(spark, data_dir, "papers", "rights_records")
    )


def cut_rights_title_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover DOIs for papers the checklist join misses because their title has a backslash."""
    return recovery.match_dois_by_title_prefix(
        *read_tables(spark, data_dir, "papers", "rights_records")
    )
