"""Validate paper records for each job and report why invalid records are rejected.

Each rule maps a rejection reason to a condition that is true when a paper violates the rule.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import (
    author_count,
    author_values,
    coauthor_values,
    first_position,
)
from colophon.functions.labels import all_matching_labels
from colophon.functions.tracking import has_preamble, extract_paper_number
from colophon.scaling.joins import null_safe_join

ValidationRules = Mapping[str, Column]

_FIELD_BY_RULE = {
    "no_first_name": "first_name",
    "no_last_name": "last_name",
    "no_affiliation": "affiliation",
    "no_email": "email_address",
}


def get_export_rules() -> ValidationRules:
    """Return the publisher's rules, requiring authors, names, affiliations and co-author emails."""
    return {
        "no_authors": author_count() == 0,
        **_get_missing_field_rules("no_first_name", "no_last_name", "no_affiliation"),
        "no_email": F.exists(coauthor_values("email_address"), F.isnull),
    }


def get_contact_rules() -> ValidationRules:
    """Return the contact list rules, requiring every author's name and email."""
    return _get_missing_field_rules("no_first_name", "no_last_name", "no_email")


def get_checklist_rules() -> ValidationRules:
    """Return the checklist rules, requiring contact details and a paper number.

    The papers being validated must have a ``preamble`` column.
    """
    return {**get_contact_rules(), **_get_paper_number_rules()}


def get_report_rules() -> ValidationRules:
    """Return the report rules, requiring all names, emails and affiliations so the lists align."""
    return _get_missing_field_rules(*_FIELD_BY_RULE)


def filter_valid(papers: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the papers that pass every rule."""
    return papers.where(~reduce(or_, rules.values()))


def filter_invalid(papers: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return the papers that fail any rule, with the failed rules joined by ``;`` as ``reason``."""
    invalid_papers = papers.where(reduce(or_, rules.values()))
    return invalid_papers.withColumn(
        "reason", F.array_join(all_matching_labels(rules), ";")
    )


def with_preambles(papers: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the ``preamble`` of each paper's track; null if the track is unknown."""
    return null_safe_join(
        papers, tracks.select("track_id", "preamble"), ["track_id"], "left"
    )


def invalid_papers(papers: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row per paper and failed rule, with the first affected author's position if any."""
    rules = {
        "no_authors": author_count() == 0,
        **get_report_rules(),
        **_get_paper_number_rules(),
    }
    author_positions = {
        rule_name: first_position(F.transform(author_values(field), F.isnull), True)
        for rule_name, field in _FIELD_BY_RULE.items()
    }
    errors = [
        F.when(
            is_violated,
            F.struct(
                F.lit(rule_name).alias("reason"),
                author_positions.get(rule_name, F.lit(None).cast("int")).alias(
                    "first_author_pos"
                ),
            ),
        )
        for rule_name, is_violated in rules.items()
    ]
    return (
        with_preambles(papers, tracks)
        .withColumnRenamed("paper_title", "p_title")
        .select("*", F.inline(F.array_compact(F.array(*errors))))
        .select("paper_key", "reason", "conf_id", "p_title", "first_author_pos")
    )


def _get_missing_field_rules(*rule_names: str) -> ValidationRules:
    return {
        name: F.exists(author_values(_FIELD_BY_RULE[name]), F.isnull)
        for name in rule_names
    }


def _get_paper_number_rules() -> ValidationRules:
    preamble_found = has_preamble("event_tracking_number", "preamble")
    paper_number = extract_paper_number("event_tracking_number", "preamble")
    return {
        "no_preamble": ~preamble_found,
        "bad_number": preamble_found & paper_number.isNull(),
    }
