"""Ingest uploads into record tables so that downstream jobs do not have to parse them again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.files import (
    get_required_tocs,
    get_tagged_papers,
    find_unmet_requirements,
)
from colophon.scaling.joins import matched
from colophon.scaling.work import run_concurrently
from colophon.sinks.quarantine import QUARANTINE_DIR, write_quarantine
from colophon.sources.intake import MANIFESTS, TOCS, Intake, UploadKind
from colophon.sources.uploads import (
    LOCATION_KEY,
    UPLOAD_COLUMNS,
    UPLOAD_SCHEMA,
    get_latest_uploads,
)
from colophon.storage.releases import publish
from colophon.storage.scratch import materialize
from colophon.storage.tables import UpsertTable


class UploadTable:
    """Parsed records from the latest uploads of one kind, with malformed uploads quarantined."""

    def __init__(self, spark: SparkSession, location: str, kind: UploadKind):
        self.spark, self.kind = spark, kind
        record_schema = (
            f"{UPLOAD_SCHEMA}, preamble STRING, {kind.position} INT, {kind.schema}"
        )
        quarantine_schema = f"{UPLOAD_SCHEMA}, reason STRING"
        self.records = UpsertTable(
            spark, f"{location}/records", record_schema, LOCATION_KEY
        )
        self.quarantine = UpsertTable(
            spark, f"{location}/{QUARANTINE_DIR}", quarantine_schema, LOCATION_KEY
        )
        self._loaded = UpsertTable(
            spark, f"{location}/loaded", UPLOAD_SCHEMA, LOCATION_KEY
        )

    def load(self, uploads: DataFrame) -> DataFrame:
        """Ingest uploads that are newer than those already loaded and return all stored records.

        Each upload replaces the existing records for its path. Uploads are marked as loaded only
        in the final step, so an interrupted load is safe to retry.
        """
        latest_uploads = get_latest_uploads(uploads.where(self.kind.selects()))
        parsed = self.kind.parse(
            self._newer(latest_uploads) if self._loaded.exists() else latest_uploads
        )
        run_concurrently(
            self.spark,
            lambda: self.records.upsert(parsed.records, clear=parsed.files),
            lambda: self.quarantine.upsert(parsed.broken, clear=parsed.files),
        )
        self._loaded.upsert(parsed.files)
        return self.records.read()

    def _newer(self, uploads: DataFrame) -> DataFrame:
        """Filter to newer uploads, comparing only IDs to avoid shuffling already loaded content."""
        loaded = self._loaded.read().withColumnRenamed("file_id", "loaded_id")
        joined = uploads.select(*UPLOAD_COLUMNS).join(
            loaded, list(LOCATION_KEY), "left"
        )
        newer_keys = joined.where(
            F.isnull("loaded_id") | (F.col("file_id") > F.col("loaded_id"))
        )
        return uploads.join(materialize(newer_keys), list(UPLOAD_COLUMNS), "left_semi")


def scan_listed_tracks(uploads: DataFrame, output: str) -> DataFrame:
    """Return the papers from files listed in the manifests, with ``tag`` and ``track_pos`` added.

    Unlisted files are not parsed. Listed files that are missing or malformed are reported in the
    quarantine at ``output``.
    """
    latest_uploads = get_latest_uploads(uploads)
    manifests = MANIFESTS.parse(latest_uploads.where(MANIFESTS.selects()))
    listed_paths = manifests.records.select(
        "conf_id", F.col("listed_path").alias("path")
    )
    tocs = TOCS.parse(
        matched(latest_uploads.where(TOCS.selects()), listed_paths, LOCATION_KEY)
    )
    intake = Intake(
        manifests.files.select("conf_id"), {MANIFESTS: manifests, TOCS: tocs}
    )
    with publish(uploads.sparkSession, output) as release:
        write_quarantine(
            find_unmet_requirements(get_required_tocs(intake)), release.folder
        )
    return get_tagged_papers(intake)
