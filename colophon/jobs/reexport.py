"""Incremental per-track exports, rewritten only when a download changes the exported content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.downloads import (
    catalog_to_records,
    downloads_to_records,
    get_latest_versions,
    get_newer_versions,
    filter_by_versions,
)
from colophon.operators.papers import EXPORT_COLUMNS, build_export_rows
from colophon.scaling.joins import matched, union_by_name
from colophon.scaling.ordering import number_rows
from colophon.sinks.sheets import write_publisher_sheets
from colophon.storage.releases import publish
from colophon.storage.scratch import materialize
from colophon.storage.tables import UpsertTable

_TRACK_KEY = ["track_id"]
_INDEX_SCHEMA = (
    "track_id BIGINT, downloaded_at TIMESTAMP, digest ARRAY<BIGINT>, folder STRING"
)


class TrackExports:
    """One CSV sheet per track, plus an index of each track's current sheet location.

    The index also stores a digest of each sheet, so change detection does not read old exports.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.index = UpsertTable(spark, f"{output}/index", _INDEX_SCHEMA, _TRACK_KEY)

    def create(self, papers: DataFrame) -> None:
        """Export every track in the catalog. Does nothing if the index already exists."""
        if not self.index.exists():
            records = catalog_to_records(papers)
            rows = _with_line_numbers(build_export_rows(records))
            versions = get_latest_versions(records)
            folder = self._send(rows, versions)
            self.index.upsert(
                _compute_digests(versions, rows).withColumn("folder", F.lit(folder))
            )

    def update(self, downloads: DataFrame) -> DataFrame:
        """Re-export the sheets changed by newer downloads and return their rows.

        A sheet that has become empty is returned as a single row with ``line_no`` 0.
        """
        current_index = self.index.read()
        versions = materialize(get_newer_versions(downloads, current_index))
        rows = _with_line_numbers(
            filter_by_versions(
                build_export_rows(downloads_to_records(downloads)), versions
            )
        )
        previous_exports = current_index.select(
            "track_id", F.col("digest").alias("sent"), "folder"
        )
        tracks = materialize(
            _compute_digests(versions, rows)
            .join(previous_exports, "track_id", "left")
            .withColumn("changed", ~F.equal_null("digest", "sent"))
        )
        changed_tracks = tracks.where("changed").select("track_id")
        new_rows = materialize(matched(rows, changed_tracks, _TRACK_KEY))
        folder = F.when(
            F.col("changed"), self._send(new_rows, changed_tracks)
        ).otherwise(F.col("folder"))
        self.index.upsert(tracks.withColumn("folder", folder))
        emptied_tracks = tracks.where(F.col("changed") & F.isnull("digest"))
        return union_by_name(
            [new_rows, emptied_tracks.select("track_id", F.lit(0).alias("line_no"))]
        )

    def sheets(self) -> DataFrame:
        """Return each ``track_id`` with the ``sheet`` directory containing its current CSV."""
        sheet_path = F.concat_ws("/track_id=", "folder", "track_id")
        return self.index.read().select("track_id", sheet_path.alias("sheet"))

    def _send(self, rows: DataFrame, tracks: DataFrame) -> str:
        with publish(self.spark, f"{self.output}/sheets") as (_, _, folder):
            write_publisher_sheets(
                rows, folder, _TRACK_KEY, "line_no", EXPORT_COLUMNS, tracks
            )
        return folder


def _with_line_numbers(rows: DataFrame) -> DataFrame:
    projected = rows.select("track_id", "record_id", *EXPORT_COLUMNS)
    numbered = number_rows(projected, _TRACK_KEY, ["record_id"], "line_no")
    return materialize(
        numbered.select("track_id", F.col("line_no").cast("int"), *EXPORT_COLUMNS)
    )


def _compute_digests(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Add a 120-bit ``digest`` of each track's numbered rows to its version; null if no rows."""
    row_hash = F.sha2(F.to_json(F.struct("line_no", *EXPORT_COLUMNS)), 256)
    hash_parts = [
        F.conv(F.substring(row_hash, start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    ]
    digests = rows.groupBy("track_id").agg(
        F.array(*map(F.bit_xor, hash_parts)).alias("digest")
    )
    return versions.join(digests, "track_id", "left")
