"""Predict whether a registration with a retyped title matches a paper, based on past decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import author_values, distinct_emails
from colophon.functions.text import normalize_email, words
from colophon.functions.tracking import extract_paper_number, parse_paper_number
from colophon.models import classifier
from colophon.operators.screening import with_preambles
from colophon.operators.titles import clean_responses
from colophon.scaling.joins import null_safe_join
from colophon.storage.scratch import materialize

PAIR_KEY = ("reg_id", "paper_key")


def get_consistent_labels(decisions: DataFrame) -> DataFrame:
    """Return the pairs whose decisions all agree, with that decision as ``is_match``."""
    unanimous_label = F.when(F.min("is_match") == F.max("is_match"), F.max("is_match"))
    return decisions.groupBy(*PAIR_KEY).agg(unanimous_label.alias("is_match")).dropna()


def describe(
    pairs: DataFrame, registrations: DataFrame, papers: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Add the model's features to the pairs whose registration and paper both exist."""
    responses = clean_responses(registrations).withColumnRenamed(
        "conf_id", "form_conf_id"
    )
    author_columns = {
        "addresses": distinct_emails(),
        "last_names": F.array_join(author_values("last_name"), " "),
    }
    joined_df = null_safe_join(
        null_safe_join(pairs, responses, ["reg_id"]),
        papers.withColumns(author_columns),
        ["paper_key"],
    )
    text_columns = (
        "p_title",
        "paper_title",
        "p_type",
        "paper_type",
        "author_r",
        "last_names",
    )
    tokenized_df = with_preambles(joined_df, tracks).withColumns(
        {name: words(name) for name in text_columns}
    )
    return tokenized_df.select(
        *pairs.columns,
        *(column.alias(name) for name, column in _build_feature_columns().items())
    )


def train(features_df: DataFrame, model_path: str) -> None:
    """Train on pair features to predict ``is_match`` and publish the model to ``model_path``."""
    classifier.train(
        features_df, list(_build_feature_columns()), "is_match", model_path
    )


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add the match probability as ``score`` and the thresholded result as ``predicted``."""
    scored_df = classifier.score(features_df, model_path, "score")
    return scored_df.drop(*_build_feature_columns()).withColumn(
        "predicted", F.col("score") >= 0.5
    )


def evaluate(features_df: DataFrame, model_path: str) -> DataFrame:
    """Split the pairs by registration, train on the training set and score the holdout set."""
    pairs = materialize(features_df)
    is_holdout = classifier.is_held_out("reg_id")
    train(pairs.where(~is_holdout), model_path)
    return score(pairs.where(is_holdout), model_path)


def _build_feature_columns() -> dict[str, Column]:
    """Return the feature expressions for a pair. The text columns must already be tokenized."""
    form_title, paper_title = (
        F.array_join(name, " ") for name in ("p_title", "paper_title")
    )
    max_length = F.greatest(F.length(form_title), F.length(paper_title))
    return {
        "same_conference": F.col("form_conf_id") == F.col("conf_id"),
        "same_number": parse_paper_number("p_id")
        == extract_paper_number("event_tracking_number", "preamble"),
        "sent_by_author": F.array_contains("addresses", normalize_email("username")),
        "names_an_author": F.arrays_overlap("author_r", "last_names"),
        "same_kind": F.get("p_type", 0) == F.get("paper_type", 0),
        "untitled": F.least(F.size("p_title"), F.size("paper_title")) == 0,
        "typed_words_found": _overlap_ratio("p_title", "paper_title"),
        "title_words_found": _overlap_ratio("paper_title", "p_title"),
        "letters_kept": 1
        - F.try_divide(F.levenshtein(form_title, paper_title), max_length),
    }


def _overlap_ratio(source_col: str, target_col: str) -> Column:
    return F.try_divide(
        F.size(F.array_intersect(source_col, target_col)),
        F.size(F.array_distinct(source_col)),
    )
