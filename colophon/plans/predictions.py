"""Queries that train and save a model, then reload it to score held-out rows."""

from pyspark.sql import DataFrame, SparkSession

from colophon.models import countries, paper_risks, title_match
from colophon.sources.tables import read_table, read_tables
from colophon.storage.scratch import new_scratch_path


def title_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a registration with a retyped title matches a given paper."""
    labeled_pairs = title_match.get_consistent_labels(
        read_table(spark, data_dir, "match_labels")
    )
    tables = read_tables(spark, data_dir, "registrations", "papers", "tracks")
    features = title_match.describe(labeled_pairs, *tables)
    return title_match.evaluate(features, new_scratch_path(spark, "title-match-model"))


def missing_country_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country for authors who are missing one and for authors of held-out papers."""
    papers = read_table(spark, data_dir, "papers")
    return countries.evaluate(papers, new_scratch_path(spark, "country-model"))


def no_show_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that a paper has no registered attendee, using only paper features."""
    papers, registrations = read_tables(spark, data_dir, "papers", "registrations")
    labeled_papers = paper_risks.with_no_show_label(
        paper_risks.build_features(papers), registrations
    )
    return paper_risks.evaluate(
        labeled_papers, "unregistered", new_scratch_path(spark, "no-show-model")
    )


def check_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that a final version fails compliance checks, using only paper features."""
    papers, review_rows = read_tables(spark, data_dir, "papers", "review_rows")
    labeled_papers = paper_risks.with_check_failure_label(
        paper_risks.build_features(papers), review_rows
    )
    return paper_risks.evaluate(
        labeled_papers, "failed", new_scratch_path(spark, "check-failure-model")
    )
