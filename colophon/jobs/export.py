"""Export each table of contents in the publisher's five-column proceedings CSV format.

A release contains ``sheets/conf_id=<id>/sheet=<file>/`` and the ``quarantine`` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from colophon.operators.papers import EXPORT_COLUMNS, build_export_rows
from colophon.operators.screening import get_export_rules, filter_invalid
from colophon.scaling.joins import union_by_name
from colophon.scaling.work import run_concurrently
from colophon.sinks.quarantine import write_quarantine
from colophon.sinks.sheets import rename_part_files, sheet_label, write_publisher_sheets
from colophon.sources.intake import TOCS, Intake
from colophon.sources.uploads import UPLOAD_COLUMNS, read_uploads
from colophon.storage.releases import publish


def export_proceedings(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    csv_names: bool = False,
) -> DataFrame:
    """Export the tables of contents at ``source``, replacing the previous export at ``output``.

    ``source`` is a single XML file, a directory of conferences or an uploads table. With
    ``strict``, nothing is published if a file is malformed or a paper fails the publisher's
    validation rules. With ``csv_names``, the export of ``main.xml`` is renamed to ``main.csv``,
    which costs one filesystem call per file.
    """
    intake = Intake.read(read_uploads(spark, source), [TOCS])
    with publish(spark, output) as release:
        rows = write_export(intake, release.folder, strict)
        if csv_names:
            rename_part_files(spark, release.folder)
    return rows


def write_export(intake: Intake, folder: str, strict: bool = False) -> DataFrame:
    """Write one sheet per readable file, in document order, and return all exported rows."""
    tocs = intake[TOCS]
    sheet = sheet_label("path").alias("sheet")
    invalid_papers = filter_invalid(tocs.records, get_export_rules())
    rejects = union_by_name(
        [
            tocs.broken,
            invalid_papers.select(
                *UPLOAD_COLUMNS, "paper_pos", "paper_title", "reason"
            ),
        ]
    )
    rows = build_export_rows(tocs.records).select(
        *UPLOAD_COLUMNS, sheet, "paper_pos", *EXPORT_COLUMNS
    )
    write_rows = partial(
        write_publisher_sheets,
        rows,
        f"{folder}/sheets",
        sheet=["conf_id", "sheet"],
        position="paper_pos",
        columns=EXPORT_COLUMNS,
        expected=tocs.readable.select("conf_id", sheet),
    )
    run_concurrently(
        intake.spark, write_rows, partial(write_quarantine, rejects, folder, strict)
    )
    return rows
