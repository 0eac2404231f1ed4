"""Build the registration report, showing which accepted papers in each track have a registration.

A release contains one directory per table, partitioned by ``conf_id=<id>``: ``FullList``,
``Summary_by_Types``, ``RegSummary_by_Tracks``, ``Unregistered_Papers``, ``other_status`` and
``track_status``, which is also partitioned by ``sheet=<tag>``. The Parquet table ``entries`` holds
the row count of each status table, and ``quarantine`` lists the rejected inputs.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.files import (
    report_needs,
    get_tagged_papers,
    find_unmet_requirements,
)
from colophon.operators.papers import LISTING_COLUMNS, build_listings
from colophon.operators.registration import (
    FLAG_COLUMNS,
    ROW_COLUMNS,
    TRACK_COLUMNS,
    count_table_entries,
    has_paper,
    summarize_statuses,
    build_status_tables,
    summarize_types,
    find_unregistered_papers,
    with_status_flags,
)
from colophon.operators.screening import filter_invalid, get_report_rules
from colophon.scaling.joins import union_by_name
from colophon.scaling.ordering import number_rows
from colophon.scaling.work import run_concurrently
from colophon.schemas import FORM_FIELDS
from colophon.sinks.cross_tables import write_crosstabs
from colophon.sinks.quarantine import write_quarantine
from colophon.sinks.sheets import rename_part_files, sheet_label, write_sheets
from colophon.sources.intake import FORMS, MANIFESTS, TOCS, Intake
from colophon.sources.uploads import (
    FORM_FILENAME,
    MANIFEST_FILENAME,
    UPLOAD_COLUMNS,
    read_files,
    read_uploads,
)
from colophon.storage.filesystem import is_file, resolve_path
from colophon.storage.releases import publish
from colophon.storage.scratch import materialize

KINDS = (MANIFESTS, TOCS, FORMS)
ENTRIES = "entries"

_CONFERENCE_KEY = ["conf_id"]
_TITLE_SORT_COLUMNS = [
    "p_title",
    *(column for column in ROW_COLUMNS if column != "p_title"),
]


def build_report_from_files(
    spark: SparkSession,
    manifest_file: str,
    form_file: str,
    output: str,
    base_folder: str = ".",
    strict: bool = False,
    flags: bool = False,
) -> DataFrame:
    """Build one conference's report, resolving relative manifest paths against ``base_folder``."""
    manifest = read_files(spark, {MANIFEST_FILENAME: manifest_file})
    # Spark needs the file paths up front, so collect them from this single manifest to the driver.
    paths = [track.listed_path for track in MANIFESTS.scan(manifest).records.collect()]
    resolved_paths = {path: resolve_path(spark, base_folder, path) for path in paths}
    existing_paths = {
        path: location
        for path, location in resolved_paths.items()
        if is_file(spark, location)
    }
    intake = Intake.of(
        {
            MANIFESTS: manifest,
            TOCS: (
                read_files(spark, existing_paths)
                if existing_paths
                else manifest.limit(0)
            ),
            FORMS: read_files(spark, {FORM_FILENAME: form_file}),
        }
    )
    with publish(spark, output) as release:
        statuses = write_reports(intake, release.folder, strict, flags)
        rename_part_files(spark, release.folder)
    return statuses


def build_reports(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Build a report for every conference in a directory of conferences or an uploads table."""
    intake = Intake.read(read_uploads(spark, source), KINDS)
    with publish(spark, output) as release:
        return write_reports(intake, release.folder, strict)


def write_reports(
    intake: Intake, folder: str, strict: bool = False, flags: bool = False
) -> DataFrame:
    """Write all report tables and return the rows of the status tables.

    A conference is skipped if any required file is missing or unreadable, because registrations
    for an unread track would be misclassified as having no paper. With ``flags``, status sheets
    include columns that flag each status as good or bad.
    """
    unmet_requirements = materialize(find_unmet_requirements(report_needs(intake)))
    complete_intake = intake.without(unmet_requirements)
    papers = get_tagged_papers(complete_intake)
    order_by = ["track_pos", "paper_pos"]
    invalid = filter_invalid(papers, get_report_rules())
    rejects = union_by_name(
        [
            unmet_requirements,
            invalid.select(
                *UPLOAD_COLUMNS, "tag", "paper_pos", "paper_title", "reason"
            ),
        ]
    )
    listings = materialize(
        build_listings(papers).select("conf_id", *order_by, *LISTING_COLUMNS)
    )
    registrations = complete_intake[FORMS].records.select("conf_id", *FORM_FIELDS)
    tracks = complete_intake[MANIFESTS].records.select(
        "conf_id", "tag", sheet_label("tag").alias("sheet")
    )
    writer = _StatusSheetWriter(folder, tracks, FLAG_COLUMNS if flags else ())
    statuses, *_ = run_concurrently(
        intake.spark,
        lambda: writer.write_statuses(build_status_tables(listings, registrations)),
        lambda: writer.write_unregistered(
            find_unregistered_papers(listings, registrations)
        ),
        lambda: write_full_list(
            number_rows(listings, _CONFERENCE_KEY, order_by, "list_pos"), folder, tracks
        ),
        lambda: write_type_summary(listings, folder),
        lambda: write_quarantine(rejects, folder, strict),
    )
    return statuses


def write_full_list(
    listings: DataFrame, folder: str, conferences: DataFrame | None = None
) -> DataFrame:
    """Write each conference's listings ordered by ``list_pos`` and return them."""
    path = f"{folder}/FullList"
    write_sheets(
        listings,
        path,
        _CONFERENCE_KEY,
        "list_pos",
        LISTING_COLUMNS,
        expected=conferences,
    )
    return listings


def write_type_summary(listings: DataFrame, folder: str) -> DataFrame:
    """Write crosstabs of track by paper type and return the counts in long format."""
    summary = summarize_types(listings)
    write_crosstabs(summary, f"{folder}/Summary_by_Types", "tag", "type", "n_papers")
    return summary


def write_status_summary(counts: DataFrame, folder: str) -> DataFrame:
    """Write crosstabs of registration status by track and return the counts in long format."""
    summary = summarize_statuses(counts)
    write_crosstabs(
        summary, f"{folder}/RegSummary_by_Tracks", "r_status", "tag", "n_entries"
    )
    return summary


class _StatusSheetWriter(NamedTuple):
    """Writes the status tables, with a sheet for each of ``tracks`` even if it has no rows."""

    folder: str
    tracks: DataFrame
    flags: Sequence[str]

    def write_statuses(self, statuses: DataFrame) -> DataFrame:
        """Write the per-track and unmatched status tables, numbering their rows in one sort."""
        order_by = [F.when(has_paper(), F.struct(*TRACK_COLUMNS)), *_TITLE_SORT_COLUMNS]
        rows = number_rows(statuses, ["conf_id", "tag"], order_by, "row_no")
        track_rows = rows.where(has_paper()).withColumn("sheet", sheet_label("tag"))
        counts = rows.withColumn("n_entries", F.lit(1))
        run_concurrently(
            rows.sparkSession,
            lambda: self._write(
                track_rows, "track_status", ["conf_id", "sheet"], TRACK_COLUMNS
            ),
            lambda: self._write(rows.where(~has_paper()), "other_status"),
            lambda: write_status_summary(counts, self.folder),
            lambda: count_table_entries(counts, self.tracks).write.parquet(
                f"{self.folder}/{ENTRIES}"
            ),
        )
        return rows.drop("row_no")

    def write_unregistered(self, rows: DataFrame) -> None:
        self._write(
            number_rows(rows, _CONFERENCE_KEY, _TITLE_SORT_COLUMNS, "row_no"),
            "Unregistered_Papers",
        )

    def _write(
        self,
        rows: DataFrame,
        table_name: str,
        sheet: Sequence[str] = _CONFERENCE_KEY,
        columns: Sequence[str] = ROW_COLUMNS,
    ) -> None:
        path = f"{self.folder}/{table_name}"
        output_columns = [*columns, *self.flags]
        write_sheets(
            with_status_flags(rows),
            path,
            sheet,
            "row_no",
            output_columns,
            expected=self.tracks,
        )
