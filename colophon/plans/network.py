"""Graph queries over papers and their authors."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs.presenters import assign_presenters
from colophon.operators import network
from colophon.sources.tables import read_table, read_tables
from colophon.storage.scratch import new_scratch_path


def author_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each email address to an author identity."""
    return network.resolve_author_identities(read_table(spark, data_dir, "papers"))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group papers connected by shared authors, which should not be scheduled in parallel."""
    return network.group_papers_by_shared_authors(read_table(spark, data_dir, "papers"))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's centrality in the co-authorship graph."""
    return network.compute_author_centrality(read_table(spark, data_dir, "papers"))


def stand_in_presenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each paper without an attendee, find the nearest paper with a possible substitute."""
    return network.find_substitute_presenters(
        *read_tables(spark, data_dir, "papers", "registrations")
    )


def presenter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers that can be assigned a presenter, at one paper per attending author."""
    papers, registrations = read_tables(spark, data_dir, "papers", "registrations")
    return assign_presenters(
        papers, registrations, new_scratch_path(spark, "presenters")
    )
