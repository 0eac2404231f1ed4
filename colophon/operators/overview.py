"""Proceedings status summaries that combine rights, checklist and registration data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import distinct_emails
from colophon.functions.checks import OK, verdict
from colophon.operators.titles import (
    get_granted_dois,
    get_responses_with_attendee,
    with_title_flags,
)
from colophon.operators.verdicts import get_failing_checks
from colophon.scaling.joins import union_by_name

_SCORECARD_GROUPING_SETS = {
    "track": ("conf_id", "tag"),
    "conference": ("conf_id",),
    "all": (),
}


def compute_readiness(
    papers: DataFrame,
    rights: DataFrame,
    registrations: DataFrame,
    review_rows: DataFrame,
    edits: DataFrame,
) -> DataFrame:
    """Return whether each paper has a DOI, a registered attendee and a passing checklist row."""
    verdicts = get_failing_checks(review_rows, edits).select(
        "paper_key", verdict(F.size("failing") > 0).alias("verdict")
    )
    is_ready = F.col("has_doi") & F.col("registered") & (F.col("verdict") == OK)
    return (
        _with_progress_flags(papers, rights, registrations)
        .join(verdicts, "paper_key", "left")
        .fillna({"verdict": "none"})
        .select(
            "paper_key",
            "conf_id",
            "has_doi",
            "registered",
            "verdict",
            is_ready.alias("ready"),
        )
    )


def build_scorecard(
    papers: DataFrame, rights: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Count papers, DOIs, registrations and distinct authors by track, conference and overall."""
    # The explode yields one row per author email, so count each paper only on its first row.
    is_first_row = F.zeroifnull("at") == 0
    count_conditions = {
        "n_papers": is_first_row,
        "n_with_doi": is_first_row & F.col("has_doi"),
        "n_registered": is_first_row & F.col("registered"),
    }
    counts_by_email = (
        _with_progress_flags(papers, rights, registrations)
        .select("*", F.posexplode_outer(distinct_emails()).alias("at", "address"))
        .groupBy("conf_id", "tag", "address")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in count_conditions]
    return union_by_name(
        counts_by_email.groupBy(*keys)
        .agg(*totals, F.count_distinct("address").alias("n_addresses"))
        .select(F.lit(level).alias("level"), "*")
        for level, keys in _SCORECARD_GROUPING_SETS.items()
    )


def _with_progress_flags(
    papers: DataFrame, rights: DataFrame, registrations: DataFrame
) -> DataFrame:
    return with_title_flags(
        papers,
        has_doi=get_granted_dois(rights),
        registered=get_responses_with_attendee(registrations),
    )
