"""Assign each attending author at most one paper, maximizing the papers with a presenter."""

from pyspark.sql import DataFrame

from colophon.graph.matching import find_maximum_matching
from colophon.operators.network import (
    get_attending_authors,
    summarize_presenter_coverage,
)
from colophon.storage.releases import publish
from colophon.storage.scratch import materialize


def assign_presenters(
    papers: DataFrame, registrations: DataFrame, output: str
) -> DataFrame:
    """Publish a maximum author-paper matching as Parquet and return coverage per conference."""
    spark = papers.sparkSession
    attending = materialize(get_attending_authors(papers, registrations))
    assignment = find_maximum_matching(attending)
    with publish(spark, output) as release:
        assignment.write.parquet(release.folder)
    return summarize_presenter_coverage(
        papers, attending, spark.read.schema(assignment.schema).parquet(release.folder)
    )
