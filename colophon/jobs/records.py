"""Convert uploads into the record tables that the built-in queries run against."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from colophon.operators.files import (
    checklist_needs,
    report_needs,
    find_unmet_requirements,
)
from colophon.scaling.joins import null_safe_join, union_by_name
from colophon.scaling.ordering import with_monotonic_ids
from colophon.scaling.work import run_concurrently
from colophon.schemas import TABLE_SCHEMAS
from colophon.sinks.quarantine import write_quarantine
from colophon.sources.intake import (
    ALL_UPLOAD_KINDS,
    FORMS,
    MANIFESTS,
    RIGHTS_EXPORTS,
    TOCS,
    Intake,
)
from colophon.sources.tables import get_table_path
from colophon.sources.uploads import LOCATION_KEY, Aliases, read_uploads
from colophon.storage.releases import publish
from colophon.storage.scratch import materialize

LOADED_TABLES = ("tracks", "papers", "rights_records", "registrations")


def load_records(
    spark: SparkSession, source: str, output: str, aliases: Aliases | None = None
) -> str:
    """Publish the uploads at ``source`` as a directory of record tables and return its path.

    Uploads populate ``LOADED_TABLES`` and the IDs in ``conferences``; all other tables are empty.
    Generated IDs increase in manifest and file order and are not stable across loads. Missing or
    malformed files are listed in ``quarantine``; the conference's other files are still loaded.
    ``aliases`` maps XML elements and rights columns that an export names differently.
    """
    intake = Intake.read(read_uploads(spark, source), ALL_UPLOAD_KINDS, aliases)
    tocs = intake[TOCS]
    tracks = materialize(_build_tracks(intake))
    papers = null_safe_join(tocs.records, tracks.drop("preamble"), LOCATION_KEY)
    record_order = ["conf_id", "record_no"]
    loaded_tables = (
        tracks,
        with_monotonic_ids(papers, ["track_id", "paper_pos"], "paper_key"),
        with_monotonic_ids(intake[RIGHTS_EXPORTS].records, record_order, "rights_id"),
        with_monotonic_ids(intake[FORMS].records, record_order, "reg_id"),
    )
    tables = dict.fromkeys(TABLE_SCHEMAS, spark.range(0).select())
    tables.update(zip(LOADED_TABLES, loaded_tables), conferences=intake.conferences)
    rejects = find_unmet_requirements(
        union_by_name([checklist_needs(intake), report_needs(intake)])
    ).distinct()
    with publish(spark, output) as release:
        write_tasks = (
            partial(_write, release.folder, *table) for table in tables.items()
        )
        run_concurrently(
            spark, *write_tasks, partial(write_quarantine, rejects, release.folder)
        )
    return release.folder


def _build_tracks(intake: Intake) -> DataFrame:
    listed_tracks = intake[MANIFESTS].records.select(
        "conf_id", "listed_path", "track_pos", "tag"
    )
    preambles = intake[TOCS].files.select(*LOCATION_KEY, "preamble")
    tracks = null_safe_join(
        listed_tracks.withColumnRenamed("listed_path", "path"),
        preambles,
        LOCATION_KEY,
        "left",
    )
    return with_monotonic_ids(tracks, ["conf_id", "track_pos"], "track_id")


def _write(data_dir: str, name: str, rows: DataFrame) -> None:
    rows.to(StructType.fromDDL(TABLE_SCHEMAS[name])).write.parquet(
        get_table_path(data_dir, name)
    )
