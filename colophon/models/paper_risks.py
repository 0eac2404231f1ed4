"""Predict from a paper's record the risk of a no-show or of its final version failing checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import (
    author_values,
    distinct_countries,
    lead_author_value,
    stated_country,
)
from colophon.functions.checks import any_cell, is_failed, is_ok
from colophon.functions.text import extract_email_domain, parent_domain, trim_and_lower
from colophon.models import classifier
from colophon.operators.titles import with_registered_flag
from colophon.schemas import CHECKS
from colophon.storage.scratch import materialize


def build_features(papers: DataFrame) -> DataFrame:
    """Return each paper's key, conference and title along with the model features."""
    author_columns = {
        "country": lead_author_value("country"),
        "email": lead_author_value("email_address"),
        "affiliations": author_values("affiliation"),
        "n_countries": F.size(distinct_countries()),
    }
    features = (column.alias(name) for name, column in _build_feature_columns().items())
    return papers.withColumns(author_columns).select(
        "paper_key", "conf_id", "paper_title", *features
    )


def with_no_show_label(features_df: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add the ``unregistered`` label, true if no registration names an attendee for the paper."""
    flagged_df = with_registered_flag(features_df, registrations)
    return flagged_df.withColumn("unregistered", ~F.col("registered")).drop(
        "registered"
    )


def with_check_failure_label(
    features_df: DataFrame, review_rows: DataFrame
) -> DataFrame:
    """Add the ``failed`` label from the checks as submitted, or null if none was filled in."""
    failed = F.when(any_cell(CHECKS, is_failed), True).when(
        any_cell(CHECKS, is_ok), False
    )
    labels_df = review_rows.groupBy("paper_key").agg(F.bool_or(failed).alias("failed"))
    return features_df.join(labels_df, "paper_key", "left")


def train(features_df: DataFrame, label: str, model_path: str) -> None:
    """Train on papers with a non-null ``label`` and publish the model to ``model_path``."""
    classifier.train(
        features_df.where(F.isnotnull(label)),
        list(_build_feature_columns()),
        label,
        model_path,
    )


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add each paper's ``risk`` as predicted by the model at ``model_path``."""
    return classifier.score(features_df, model_path, "risk")


def evaluate(features_df: DataFrame, label: str, model_path: str) -> DataFrame:
    """Train on labelled papers outside the holdout set, and score all others."""
    papers = materialize(features_df)
    is_training = F.isnotnull(label) & ~classifier.is_held_out("paper_key")
    train(papers.where(is_training), label, model_path)
    return score(papers.where(~is_training), model_path).select(
        "paper_key", label, "risk"
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        "kind": trim_and_lower("paper_type"),
        "track": trim_and_lower("tag"),
        "lead_country": stated_country("country"),
        "lead_domain": extract_email_domain("email"),
        "lead_region": parent_domain(extract_email_domain("email")),
        "team_size": _scale_size(F.size("affiliations"), 3),
        "institutions": _scale_size(F.size(F.array_distinct("affiliations")), 2),
        "countries": _scale_size(F.col("n_countries"), 1),
        "title_length": _scale_size(F.length("paper_title"), 60),
    }


def _scale_size(size: Column, typical_size: int) -> Column:
    """Scale ``size`` relative to ``typical_size``, using tanh to limit the influence of outliers."""
    return 3 * F.tanh(size / typical_size - 1)
