"""Build the compliance checklist by joining each submission to the DOI in its rights record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.checks import overall_check
from colophon.functions.labels import first_matching_label, named
from colophon.operators.papers import SUBMISSION_COLUMNS, build_submissions
from colophon.operators.titles import TITLE_KEY, clean_rights_records, with_title_key
from colophon.scaling.joins import (
    count_rows_by_source,
    null_safe_join,
    join_many_to_many,
)
from colophon.scaling.ordering import number_rows
from colophon.schemas import CHECKS

PAPER_COLUMNS = ("id", "p_title", "type", "author", "email", "doi")


def number_submissions(papers: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return submissions with a ``row_no`` assigned within each track, ordered by ``id``."""
    submissions = build_submissions(papers, tracks).select(
        "paper_key", "track_id", *SUBMISSION_COLUMNS
    )
    numbered = number_rows(submissions, ["track_id"], ["id", "paper_key"], "row_no")
    return numbered.select("paper_key", "track_id", "row_no", *SUBMISSION_COLUMNS)


def compare_row_counts(rights: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the rights and paper row counts per conference, and whether they are equal."""
    counts = count_rows_by_source(
        {"rights_rows": rights, "paper_rows": papers}, ["conf_id"]
    )
    return counts.withColumn(
        "counts_equal", F.col("rights_rows") == F.col("paper_rows")
    )


def find_row_count_mismatches(rights: DataFrame, papers: DataFrame) -> DataFrame:
    """Return conferences whose rights and paper row counts differ, with both counts.

    Outer join mode expects both inputs to describe the same papers, so it requires equal counts.
    """
    mismatches = compare_row_counts(rights, papers).where(~F.col("counts_equal"))
    return mismatches.drop("counts_equal").withColumn(
        "reason", F.lit("unequal_row_counts")
    )


def match_dois(
    rights: DataFrame,
    submissions: DataFrame,
    how: str = "inner",
    rights_id_cols: Sequence[str] = ("rights_id",),
    paper_id_cols: Sequence[str] = ("paper_key",),
) -> DataFrame:
    """Join rights records to the output of ``operators.papers.build_submissions`` on exact title.

    ``left`` also keeps unmatched rights records, ``right`` unmatched papers and ``outer`` both.
    The ID columns of both sides are passed through.
    """
    return join_many_to_many(
        clean_rights_records(rights).select(*rights_id_cols, *TITLE_KEY, "doi"),
        submissions.select(*paper_id_cols, "conf_id", *SUBMISSION_COLUMNS),
        TITLE_KEY,
        how,
        nulls_match=False,
    ).select(*rights_id_cols, *paper_id_cols, "conf_id", *PAPER_COLUMNS)


def with_blank_checks(df: DataFrame, checks: Sequence[str] = CHECKS) -> DataFrame:
    """Add an empty-string column for each check, and the ``overall_check`` derived from them."""
    if not checks:
        raise ValueError("A checklist needs at least one check.")
    column_names = [name.lower() for name in (*df.columns, *checks, "overall_check")]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            "Checks need names that differ from each other and from other columns."
        )
    blank_checklist = df.withColumns(dict.fromkeys(checks, F.lit("")))
    return blank_checklist.withColumn(
        "overall_check", overall_check(map(named, checks))
    )


def get_latest_review_rows(review_rows: DataFrame) -> DataFrame:
    """Return the latest checklist row for each paper."""
    latest_row = F.max_by(F.struct("row_id", *CHECKS), "row_id").alias("newest")
    keyed_rows = review_rows.where(F.isnotnull("paper_key"))
    return (
        keyed_rows.groupBy("paper_key").agg(latest_row).select("paper_key", "newest.*")
    )


def refresh(checklist: DataFrame, papers: DataFrame, rights: DataFrame) -> DataFrame:
    """Reconcile a checklist (one row per paper) with the papers that currently have a rights record.

    Each row is labeled ``kept`` (check values preserved), ``added`` (blank checks) or ``dropped``.
    """
    dois = (
        clean_rights_records(rights)
        .where(F.isnotnull("p_title"))
        .groupBy(*TITLE_KEY)
        .agg(F.min("doi").alias("doi"))
    )
    expected = null_safe_join(with_title_key(papers), dois, TITLE_KEY).select(
        "paper_key", "doi", F.lit(1).alias("due")
    )
    existing = checklist.select(
        "paper_key", "row_id", *CHECKS, F.lit(1).alias("listed")
    )
    is_new = F.isnull("listed")
    action = first_matching_label(
        {"added": is_new, "dropped": F.isnull("due"), "kept": F.lit(True)}
    )
    check_cols = [
        F.when(is_new, "").otherwise(F.col(check)).alias(check) for check in CHECKS
    ]
    return (
        expected.join(existing, "paper_key", "full")
        .select("paper_key", action.alias("action"), "doi", "row_id", *check_cols)
        .withColumn("overall_check", overall_check(CHECKS))
    )
