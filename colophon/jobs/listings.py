"""Single lists and summaries published from the loaded catalogue instead of from uploads."""

from pyspark.sql import DataFrame

from colophon.jobs.report import (
    write_full_list,
    write_status_summary,
    write_type_summary,
)
from colophon.operators.attendance import build_reminder_list
from colophon.operators.checklist import (
    match_dois,
    number_submissions,
    find_row_count_mismatches,
)
from colophon.operators.papers import build_listings, build_submissions
from colophon.operators.registration import full_list, count_statuses
from colophon.operators.screening import (
    ValidationRules,
    get_checklist_rules,
    filter_invalid,
    get_report_rules,
    with_preambles,
)
from colophon.scaling.joins import unmatched
from colophon.scaling.ordering import number_rows
from colophon.scaling.work import run_concurrently
from colophon.sinks.quarantine import write_quarantine
from colophon.sinks.sheets import write_sheets
from colophon.storage.releases import publish


def publish_full_list(papers: DataFrame, output: str) -> DataFrame:
    """Write each conference's accepted papers in track order, and quarantine the rejected ones."""
    spark = papers.sparkSession
    with publish(spark, output) as release:
        numbered, _ = run_concurrently(
            spark,
            lambda: write_full_list(full_list(build_listings(papers)), release.folder),
            lambda: _quarantine_rejected(papers, get_report_rules(), release.folder),
        )
    return numbered


def publish_type_summary(papers: DataFrame, output: str) -> DataFrame:
    """Write each conference's papers counted by track and type, and return the cells."""
    with publish(papers.sparkSession, output) as release:
        return write_type_summary(build_listings(papers), release.folder)


def publish_status_summary(
    papers: DataFrame, registrations: DataFrame, output: str
) -> DataFrame:
    """Write each conference's entries counted by status and track, and return the cells."""
    with publish(papers.sparkSession, output) as release:
        return write_status_summary(
            count_statuses(build_listings(papers), registrations), release.folder
        )


def publish_reminders(
    papers: DataFrame, registrations: DataFrame, output: str
) -> DataFrame:
    """Write the mailing list for papers without an attendee as headed CSV, and return it."""
    messages = build_reminder_list(papers, registrations)
    numbered = number_rows(messages, [], ["conf_id", "address"], "row_no")
    with publish(papers.sparkSession, output) as release:
        write_sheets(numbered, release.folder, [], "row_no", messages.columns)
    return numbered.drop("row_no")


def validate_submissions(
    papers: DataFrame, tracks: DataFrame, output: str
) -> DataFrame:
    """The numbered submissions; the papers that cannot be among them are quarantined."""
    spark = papers.sparkSession
    with publish(spark, output) as release:
        numbered, _ = run_concurrently(
            spark,
            lambda: number_submissions(papers, tracks),
            lambda: _quarantine_rejected(
                with_preambles(papers, tracks), get_checklist_rules(), release.folder
            ),
        )
    return numbered


def match_balanced_conferences(
    rights: DataFrame, papers: DataFrame, tracks: DataFrame, output: str
) -> DataFrame:
    """Match DOIs in outer mode, and report each refused conference with its two row counts."""
    with publish(papers.sparkSession, output) as release:
        refused = write_quarantine(
            find_row_count_mismatches(rights, papers), release.folder
        )
    rights, papers = (
        unmatched(side, refused, ["conf_id"]) for side in (rights, papers)
    )
    return match_dois(rights, build_submissions(papers, tracks), "outer")


def _quarantine_rejected(
    papers: DataFrame, faults: ValidationRules, folder: str
) -> None:
    columns = ("paper_key", "conf_id", "track_id", "paper_title", "reason")
    write_quarantine(filter_invalid(papers, faults).select(*columns), folder)
