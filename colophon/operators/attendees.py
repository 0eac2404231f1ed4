"""Build each conference's attendee list from the free-text names on registration forms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import full_names
from colophon.functions.names import (
    candidate_name_parses,
    name_variants,
    split_name_phrases,
)
from colophon.functions.text import normalize_email, folded, single_spaced
from colophon.operators.papers import explode_authors
from colophon.operators.titles import get_responses_with_attendee
from colophon.scaling.joins import null_safe_join, union_by_name, unmatched
from colophon.scaling.work import spread
from colophon.storage.scratch import materialize

_NAME_KEY = ["conf_id", "folded"]


def build_attendee_list(registrations: DataFrame, papers: DataFrame) -> DataFrame:
    """Return one row per conference and attendee, with the email ``address`` for authors.

    Names are deduplicated on their normalized (``folded``) form. ``A. Cole`` and ``Ann Cole``
    resolve to Ann B. Cole only if they match no other full name at the conference. Authors keep the
    spelling from their papers; other attendees get the most complete spelling submitted.
    """
    authors = materialize(
        explode_authors(
            spread(papers, "paper_key"), "email_address", name=full_names()
        ).select(
            "conf_id",
            single_spaced("name").alias("name"),
            folded("name").alias("folded"),
            normalize_email("email_address").alias("address"),
        )
    )
    names = union_by_name(
        [materialize(_parse_attendee_names(registrations, authors)), authors]
    )
    is_uppercase = F.col("name") == F.upper("name")
    name_sort_key = F.struct(
        F.isnotnull("fuller"),
        F.isnotnull("reg_id"),
        is_uppercase,
        -F.length("name"),
        "name",
    )
    return (
        null_safe_join(names, _resolve_abbreviated_names(names), _NAME_KEY, "left")
        .groupBy("conf_id", F.coalesce("fuller", "folded"))
        .agg(
            F.min(name_sort_key)["name"].alias("attendee"),
            F.bool_or(F.isnull("reg_id")).alias("is_author"),
            F.min("address").alias("address"),
            F.count_distinct("reg_id").alias("n_registrations"),
            F.min("reg_id").alias("first_reg_id"),
        )
        .where(F.col("n_registrations") > 0)
        .select(
            "conf_id",
            "attendee",
            "is_author",
            "address",
            "n_registrations",
            "first_reg_id",
        )
    )


def _parse_attendee_names(registrations: DataFrame, authors: DataFrame) -> DataFrame:
    """Parse the attendee names on each registration.

    Where commas are ambiguous, choose the parse that matches the most authors, breaking ties in
    favour of the default parse.
    """
    phrase_key = ["conf_id", "reg_id", "phrase"]
    candidates = materialize(
        get_responses_with_attendee(spread(registrations, "reg_id"))
        .select(
            *phrase_key[:2],
            F.posexplode(split_name_phrases("author_r")).alias("phrase", "parts")
        )
        .select(*phrase_key, F.inline(candidate_name_parses(F.col("parts"))))
        .select(*phrase_key, "is_usual", F.explode("names").alias("name"))
        .withColumn("folded", folded("name"))
    )
    author_variants = (
        _forms(authors).select(*_NAME_KEY, F.lit(True).alias("is_author")).distinct()
    )
    return (
        null_safe_join(candidates, author_variants, _NAME_KEY, "left")
        .groupBy(*phrase_key, "is_usual")
        .agg(
            F.count("is_author").alias("n_authors"),
            F.collect_list(F.struct("name", "folded")).alias("people"),
        )
        .groupBy(phrase_key)
        .agg(F.max_by("people", F.struct("n_authors", "is_usual")).alias("people"))
        .select("conf_id", "reg_id", F.inline("people"))
    )


def _forms(names: DataFrame) -> DataFrame:
    """Pair each distinct name (``fuller``) with itself and each abbreviation of it (``folded``)."""
    distinct_names = names.select("conf_id", F.col("folded").alias("fuller")).distinct()
    return distinct_names.withColumn("folded", F.explode(name_variants("fuller")))


def _resolve_abbreviated_names(names: DataFrame) -> DataFrame:
    """Map each abbreviation to its full name, or to null if it matches more than one.

    Names that are themselves abbreviations of another name do not count as full names.
    """
    abbreviations = _forms(names).where(F.col("folded") != F.col("fuller"))
    abbreviation_keys = abbreviations.select("conf_id", F.col("folded").alias("fuller"))
    grouped_candidates = unmatched(
        abbreviations, abbreviation_keys, ["conf_id", "fuller"]
    ).groupBy(_NAME_KEY)
    return grouped_candidates.agg(
        F.when(F.count("*") == 1, F.min("fuller")).alias("fuller")
    )
