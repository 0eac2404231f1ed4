"""Queries for matching papers to DOIs and tracking checklist progress."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs.listings import match_balanced_conferences, validate_submissions
from colophon.jobs.upkeep import EditedChecklist, RefreshedChecklist
from colophon.operators import verdicts
from colophon.operators.checklist import match_dois, compare_row_counts
from colophon.operators.papers import build_submissions
from colophon.operators.titles import clean_rights_records
from colophon.sources.tables import read_table, read_tables
from colophon.storage.scratch import new_scratch_path


def submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per submission with its paper number, ordered by number within each track."""
    papers, tracks = read_tables(spark, data_dir, "papers", "tracks")
    return validate_submissions(papers, tracks, new_scratch_path(spark, "submissions"))


def rights_title_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned title, paper type and DOI of each rights record."""
    records = clean_rights_records(read_table(spark, data_dir, "rights_records"))
    return records.select("rights_id", "conf_id", "p_title", "rights_type", "doi")


def doi_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join rights records to submissions on title."""
    return _run_doi_match(spark, data_dir, "inner")


def doi_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join rights records to submissions, keeping DOIs with no matching paper."""
    return _run_doi_match(spark, data_dir, "left")


def doi_join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join rights records to submissions, keeping papers with no matching DOI."""
    return _run_doi_match(spark, data_dir, "right")


def doi_join_outer_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join rights records to submissions for conferences whose row counts match."""
    tables = read_tables(spark, data_dir, "rights_records", "papers", "tracks")
    return match_balanced_conferences(*tables, new_scratch_path(spark, "outer-match"))


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of rights records and papers for each conference."""
    return compare_row_counts(*read_tables(spark, data_dir, "rights_records", "papers"))


def check_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-blank checklist cells with a value other than OK or FALSE."""
    invalid_cells = verdicts.invalid_cells(read_table(spark, data_dir, "review_rows"))
    return invalid_cells.select(
        "row_id", "check_name", "conf_id", "paper_key", "check_value"
    )


def checklist_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the checklist table, merge the edits in three batches, and return the stored rows."""
    rows, edits = read_tables(spark, data_dir, "review_rows", "check_edits")
    checklist = EditedChecklist(spark, new_scratch_path(spark, "edited-checklist"))
    checklist.create(rows)
    checklist.merge(edits, n_batches=3)
    return checklist.read().drop("conf_id", "paper_key")


def checklist_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored checklist from current records; return kept, added and dropped rows."""
    rows, papers, rights = read_tables(
        spark, data_dir, "review_rows", "papers", "rights_records"
    )
    checklist = RefreshedChecklist(
        spark, new_scratch_path(spark, "refreshed-checklist")
    )
    checklist.create(rows)
    return checklist.refresh(papers, rights)


def failed_check_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed checks and author emails for each paper that still fails after edits."""
    tables = read_tables(spark, data_dir, "papers", "review_rows", "check_edits")
    return verdicts.build_failure_notices(*tables)


def check_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate and number of fixed failures by paper type and check."""
    tables = read_tables(spark, data_dir, "papers", "review_rows", "check_edits")
    return verdicts.compute_failure_rates(*tables)


def verdicts_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checklist row's verdict as of its conference deadline."""
    tables = read_tables(spark, data_dir, "review_rows", "check_edits", "conferences")
    return verdicts.verdicts_at_deadline(*tables)


def _run_doi_match(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    rights, papers, tracks = read_tables(
        spark, data_dir, "rights_records", "papers", "tracks"
    )
    return match_dois(rights, build_submissions(papers, tracks), how)
