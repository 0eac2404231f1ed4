"""Build the compliance checklist: one blank sheet per table of contents, with each paper's DOI.

A release contains ``sheets/conf_id=<id>/sheet=<file>/`` and the ``quarantine`` table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.checklist import (
    PAPER_COLUMNS,
    match_dois,
    find_row_count_mismatches,
    with_blank_checks,
)
from colophon.operators.files import checklist_needs, find_unmet_requirements
from colophon.operators.papers import build_submissions
from colophon.operators.screening import get_checklist_rules, filter_invalid
from colophon.scaling.joins import union_by_name
from colophon.scaling.ordering import number_rows
from colophon.scaling.work import run_concurrently
from colophon.schemas import CHECKS
from colophon.sinks.quarantine import write_quarantine
from colophon.sinks.sheets import rename_part_files, sheet_label, write_sheets
from colophon.sources.intake import RIGHTS_EXPORTS, TOCS, Intake
from colophon.sources.uploads import (
    RIGHTS_FILENAME,
    UPLOAD_COLUMNS,
    file_name,
    read_files,
    read_uploads,
)
from colophon.storage.releases import publish

UPLOAD_KINDS = (TOCS, RIGHTS_EXPORTS)

# Rights records with no matching paper have no track, so batch runs write them to this sheet.
UNMATCHED_SHEET = "unmatched"


def build_checklist_from_files(
    spark: SparkSession,
    rights_file: str,
    toc_file: str,
    preamble: str,
    output: str,
    checks: Sequence[str] = CHECKS,
    how: str = "inner",
    strict: bool = False,
) -> DataFrame:
    """Build one track's checklist. ``preamble`` is the prefix before each tracking ID's number."""
    if not preamble:
        raise ValueError("The preamble must not be empty.")
    toc_name = file_name(toc_file)
    intake = Intake.of(
        {
            TOCS: read_files(spark, {toc_name: toc_file}, preamble),
            RIGHTS_EXPORTS: read_files(spark, {RIGHTS_FILENAME: rights_file}),
        }
    )
    with publish(spark, output) as release:
        rows = write_checklists(
            intake, release.folder, strict, checks, how, unmatched_sheet=toc_name
        )
        rename_part_files(spark, release.folder)
    return rows


def build_checklists(
    spark: SparkSession,
    source: str,
    output: str,
    checks: Sequence[str] = CHECKS,
    how: str = "inner",
    strict: bool = False,
) -> DataFrame:
    """Build checklists from a directory of conferences or an uploads table."""
    intake = Intake.read(read_uploads(spark, source), UPLOAD_KINDS)
    with publish(spark, output) as release:
        return write_checklists(intake, release.folder, strict, checks, how)


def write_checklists(
    intake: Intake,
    folder: str,
    strict: bool = False,
    checks: Sequence[str] = CHECKS,
    how: str = "inner",
    unmatched_sheet: str = UNMATCHED_SHEET,
) -> DataFrame:
    """Write sheets for conferences with a readable rights export and return the rows.

    ``how`` is the join mode passed to ``operators.checklist.match_dois``. Outer mode rejects
    conferences whose rights record count differs from their paper count.
    """
    invalid_papers = filter_invalid(intake[TOCS].records, get_checklist_rules())
    unmet_requirements = find_unmet_requirements(checklist_needs(intake))
    rejects = [
        unmet_requirements,
        invalid_papers.select(*UPLOAD_COLUMNS, "paper_pos", "paper_title", "reason"),
    ]
    if how == "outer":
        count_mismatches = find_row_count_mismatches(
            intake[RIGHTS_EXPORTS].records, intake[TOCS].records
        )
        rejects.append(count_mismatches)
        intake = intake.without(count_mismatches)
    rights = intake[RIGHTS_EXPORTS]
    tocs = intake.only(rights.readable)[TOCS]
    paper_id_columns = ("file_id", "path", "paper_pos")
    doi_matches = match_dois(
        rights.records, build_submissions(tocs.records), how, (), paper_id_columns
    )

    def write_rows() -> DataFrame:
        numbered = _with_sheet_order(doi_matches.fillna({"path": unmatched_sheet}))
        rows = with_blank_checks(numbered, checks)
        write_sheets(
            rows,
            f"{folder}/sheets",
            sheet=["conf_id", "sheet"],
            position="row_no",
            columns=[*PAPER_COLUMNS, *checks, "overall_check"],
            expected=tocs.readable.withColumn("sheet", sheet_label("path")),
        )
        return rows

    rows, _ = run_concurrently(
        intake.spark,
        write_rows,
        lambda: write_quarantine(union_by_name(rejects), folder, strict),
    )
    return rows


def _with_sheet_order(doi_matches: DataFrame) -> DataFrame:
    order_by = [
        F.asc_nulls_last(column) for column in ("id", "p_title", "doi", "paper_pos")
    ]
    numbered = number_rows(doi_matches, ["conf_id", "path"], order_by, "row_no")
    row_no = F.col("row_no").cast("int")
    return numbered.withColumns({"row_no": row_no, "sheet": sheet_label("path")})
