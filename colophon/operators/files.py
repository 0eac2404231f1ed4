"""Determine which uploaded files each job requires and check that they exist and are readable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.labels import first_matching_label
from colophon.scaling.joins import null_safe_join, union_by_name
from colophon.sources.intake import (
    ALL_UPLOAD_KINDS,
    FORMS,
    MANIFESTS,
    RIGHTS_EXPORTS,
    TOCS,
    Intake,
)
from colophon.sources.uploads import (
    FORM_FILENAME,
    LOCATION_KEY,
    MANIFEST_FILENAME,
    RIGHTS_FILENAME,
    UPLOAD_COLUMNS,
    get_latest_uploads,
    is_toc,
    get_superseded_uploads,
)

ABSENT = "absent"


def export_needs(intake: Intake) -> DataFrame:
    """Return ``conf_id, path, problem`` for the export's required files: all tables of contents."""
    return intake[TOCS].files.select(*LOCATION_KEY, "problem")


def checklist_needs(intake: Intake) -> DataFrame:
    """Return the files required by the export job, plus each conference's rights export."""
    rights_files = _lookup_file_problems(
        _require_path(intake, RIGHTS_FILENAME), intake[RIGHTS_EXPORTS].files
    )
    return union_by_name([export_needs(intake), rights_files])


def get_required_tocs(intake: Intake) -> DataFrame:
    """Return the tables of contents listed in the readable manifests."""
    return _lookup_file_problems(
        _get_listed_paths(intake[MANIFESTS].records), intake[TOCS].files
    )


def report_needs(intake: Intake) -> DataFrame:
    """Return each conference's manifest, its form export and the files listed in the manifest."""
    manifest_files = _lookup_file_problems(
        _require_path(intake, MANIFEST_FILENAME), intake[MANIFESTS].files
    )
    form_files = _lookup_file_problems(
        _require_path(intake, FORM_FILENAME), intake[FORMS].files
    )
    return union_by_name([manifest_files, form_files, get_required_tocs(intake)])


def find_unmet_requirements(required_files: DataFrame) -> DataFrame:
    """Return required files that are missing or unreadable, with the problem as ``reason``."""
    return required_files.where(F.isnotnull("problem")).withColumnRenamed(
        "problem", "reason"
    )


def summarize_completeness(
    conferences: DataFrame, required_files: DataFrame
) -> DataFrame:
    """Count required, missing and unreadable files per conference, with the first failing path."""
    path_statuses = required_files.groupBy(*LOCATION_KEY).agg(
        F.bool_or(F.col("problem").eqNullSafe(ABSENT)).alias("absent"),
        F.bool_or(F.isnotnull("problem")).alias("unusable"),
    )
    is_complete = (F.col("n_needed") > 0) & F.isnull("first_problem")
    return (
        union_by_name([path_statuses, conferences.select("conf_id")])
        .groupBy("conf_id")
        .agg(
            F.count("path").cast("int").alias("n_needed"),
            F.count_if("absent").cast("int").alias("n_absent"),
            F.count_if(F.col("unusable") & ~F.col("absent"))
            .cast("int")
            .alias("n_broken"),
            F.min(F.when(F.col("unusable"), F.col("path"))).alias("first_problem"),
        )
        .withColumn("state", F.when(is_complete, "complete").otherwise("incomplete"))
    )


def get_tagged_papers(intake: Intake) -> DataFrame:
    """Return the papers in each listed file, once per manifest entry (``tag``, ``track_pos``)."""
    tracks = intake[MANIFESTS].records.select(
        "conf_id", F.col("listed_path").alias("path"), "track_pos", "tag"
    )
    return null_safe_join(intake[TOCS].records, tracks, LOCATION_KEY)


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Return the ``state`` of every upload, with ``n_records`` for those the jobs can read."""
    latest_uploads = get_latest_uploads(uploads)
    scans = {
        kind: kind.scan(latest_uploads.where(kind.selects()))
        for kind in ALL_UPLOAD_KINDS
    }
    listed_paths = _get_listed_paths(scans[MANIFESTS].records).withColumn(
        "listed", F.lit(True)
    )
    outcomes = union_by_name(
        [
            *(
                files.select(*UPLOAD_COLUMNS, "problem", "n_records")
                for files, _ in scans.values()
            ),
            get_superseded_uploads(uploads).withColumn("replaced", F.lit(True)),
        ]
    )
    state = first_matching_label(
        {
            "replaced": F.col("replaced"),
            "broken": F.isnotnull("problem"),
            "ignored": F.isnull("n_records"),
            "unlisted": is_toc() & F.isnull("listed"),
            "ok": F.lit(True),
        }
    )
    with_outcomes = uploads.select(*UPLOAD_COLUMNS).join(
        outcomes, list(UPLOAD_COLUMNS), "left"
    )
    return null_safe_join(with_outcomes, listed_paths, LOCATION_KEY, "left").select(
        *UPLOAD_COLUMNS, state.alias("state"), F.col("n_records").cast("bigint")
    )


def _require_path(intake: Intake, path: str) -> DataFrame:
    return intake.conferences.withColumn("path", F.lit(path))


def _get_listed_paths(tracks: DataFrame) -> DataFrame:
    return tracks.select("conf_id", F.col("listed_path").alias("path")).distinct()


def _lookup_file_problems(required_paths: DataFrame, files: DataFrame) -> DataFrame:
    problem = F.when(F.isnull("file_id"), ABSENT).otherwise(F.col("problem"))
    return required_paths.join(files, list(LOCATION_KEY), "left").select(
        *LOCATION_KEY, problem.alias("problem")
    )
