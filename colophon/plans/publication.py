"""End-to-end publication jobs, from uploaded files to spreadsheets for chairs and the publisher."""

from pyspark.sql import DataFrame, SparkSession

from colophon.jobs.batch import BatchRun
from colophon.jobs.checklist import build_checklists
from colophon.jobs.export import export_proceedings
from colophon.jobs.report import build_reports
from colophon.jobs.review import review_checklist
from colophon.operators.checklist import PAPER_COLUMNS
from colophon.operators.papers import EXPORT_COLUMNS
from colophon.operators.registration import TRACK_COLUMNS
from colophon.schemas import CHECKS
from colophon.sources.tables import get_table_path
from colophon.storage.scratch import new_scratch_path


def proceedings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the publisher's CSV for every current table of contents, and return its rows."""
    uploads_path = get_table_path(data_dir, "source_files")
    rows = export_proceedings(spark, uploads_path, new_scratch_path(spark, "export"))
    return rows.select("file_id", "paper_pos", *EXPORT_COLUMNS)


def compliance_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a blank checklist with DOIs for every current table of contents; return its rows."""
    uploads_path = get_table_path(data_dir, "source_files")
    rows = build_checklists(spark, uploads_path, new_scratch_path(spark, "checklist"))
    return rows.select(
        "conf_id", "file_id", "row_no", *PAPER_COLUMNS, *CHECKS, "overall_check"
    )


def registration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each uploaded conference's registration report, and return its status tables."""
    uploads_path = get_table_path(data_dir, "source_files")
    statuses = build_reports(spark, uploads_path, new_scratch_path(spark, "report"))
    return statuses.select("conf_id", *TRACK_COLUMNS)


def checklist_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the completed checklist, and return each row's cell counts and verdict."""
    checklist_path = get_table_path(data_dir, "review_rows")
    return review_checklist(
        spark, checklist_path, new_scratch_path(spark, "review")
    ).drop(*CHECKS)


def publication_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export, checklist and report jobs for all uploaded conferences; return the run log."""
    batch = BatchRun(spark, new_scratch_path(spark, "batch-run"))
    return batch.run(get_table_path(data_dir, "source_files")).drop(
        "fingerprint", "folder"
    )
