"""Summary reports for general chairs on proceedings status and author participation."""

from pyspark.sql import DataFrame, SparkSession

from colophon.operators import community
from colophon.operators.institutions import canonicalize_affiliations
from colophon.operators.overview import compute_readiness, build_scorecard
from colophon.operators.programme import draft_sessions
from colophon.sources.tables import read_table, read_tables


def publication_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paper meets the rights, checklist and registration requirements."""
    table_names = (
        "papers",
        "rights_records",
        "registrations",
        "review_rows",
        "check_edits",
    )
    return compute_readiness(*read_tables(spark, data_dir, *table_names))


def conference_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers, authors, DOIs and registrations per track, per conference and in total."""
    return build_scorecard(
        *read_tables(spark, data_dir, "papers", "rights_records", "registrations")
    )


def session_topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a program by grouping each conference's papers into sessions of related titles."""
    return draft_sessions(read_table(spark, data_dir, "papers"))


def country_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and internationally co-authored papers by year and country."""
    return community.country_participation(
        *read_tables(spark, data_dir, "papers", "conferences")
    )


def top_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten affiliations by paper count for each conference."""
    return community.top_affiliations(read_table(spark, data_dir, "papers"))


def affiliation_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of an affiliation to its canonical institution name."""
    return canonicalize_affiliations(read_table(spark, data_dir, "papers"))


def returning_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning authors by conference series and year."""
    return community.returning_authors(
        *read_tables(spark, data_dir, "papers", "conferences")
    )


def author_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common name and affiliation for each author email address."""
    return community.author_directory(read_table(spark, data_dir, "papers"))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct author counts by year and country, with totals."""
    tables = read_tables(spark, data_dir, "papers", "conferences")
    return community.estimate_distinct_authors(*tables)
