"""Tables that are updated incrementally from downloads of each track's table of contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.downloads import (
    catalog_to_records,
    downloads_to_records,
    get_newer_versions,
    filter_by_versions,
    title_runs,
    get_title_history,
)
from colophon.scaling.ordering import number_rows
from colophon.schemas import PAPER_AUTHORS_SCHEMA, PAPER_HEADING_SCHEMA
from colophon.storage.scratch import materialize
from colophon.storage.tables import UpsertTable, AppendOnlyTable, append_and_refresh

_TRACK_KEY = ["track_id"]
_RECORD_SCHEMA = "track_id BIGINT, downloaded_at TIMESTAMP, record_id BIGINT"


class Catalog:
    """Each track's papers from its latest download, or from the initial load if it has none."""

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{_RECORD_SCHEMA}, paper_pos INT, conf_id BIGINT, {PAPER_HEADING_SCHEMA}, {PAPER_AUTHORS_SCHEMA}"
        self._table = UpsertTable(spark, location, schema, _TRACK_KEY)

    def create(self, papers: DataFrame) -> None:
        """Initialize the catalog from ``papers``. Does nothing if it already exists."""
        if not self._table.exists():
            self._store(catalog_to_records(papers))

    def merge(self, downloads: DataFrame) -> None:
        """Upsert each track's latest download if it is newer than the stored version.

        Only the updated tracks are written, in a single atomic commit.
        """
        versions = materialize(get_newer_versions(downloads, self._table.read()))
        self._store(filter_by_versions(downloads_to_records(downloads), versions))

    def read(self) -> DataFrame:
        """Return the stored records with their ``origin`` and position within the track."""
        origin = F.when(F.isnull("downloaded_at"), "catalog").otherwise("download")
        return self._table.read().withColumn("origin", origin)

    def _store(self, records: DataFrame) -> None:
        numbered = number_rows(records, _TRACK_KEY, ["record_id"], "paper_pos")
        self._table.upsert(
            numbered.withColumn("paper_pos", F.col("paper_pos").cast("int"))
        )


class TitleHistory:
    """Type 2 slowly changing dimension (SCD) of paper titles and their validity intervals.

    Downloads can arrive out of order, so an affected track's intervals are recomputed from all of
    its versions. Other tracks are not modified.
    """

    def __init__(self, spark: SparkSession, location: str):
        version_schema = (
            f"{_RECORD_SCHEMA}, event_tracking_number STRING, paper_title STRING"
        )
        run_schema = (
            "track_id BIGINT, tracking STRING, run_no INT, paper_title STRING, "
            "valid_from TIMESTAMP, valid_to TIMESTAMP"
        )
        self._versions = AppendOnlyTable(
            spark, f"{location}/versions", version_schema, _TRACK_KEY
        )
        self._runs = UpsertTable(spark, f"{location}/runs", run_schema, _TRACK_KEY)

    def create(self, papers: DataFrame) -> None:
        """Initialize each paper with an unbounded interval. Does nothing if the history exists."""
        if not self._runs.exists():
            titles = get_title_history(
                self._versions.append(catalog_to_records(papers), once="catalog")
            )
            null_bounds = dict.fromkeys(
                ("valid_from", "valid_to"), F.lit(None).cast("timestamp")
            )
            self._runs.upsert(titles.withColumns({"run_no": F.lit(1), **null_bounds}))

    def apply(self, downloads: DataFrame) -> None:
        """Update the validity intervals from new downloads. This operation is idempotent."""
        append_and_refresh(
            downloads_to_records(downloads), self._versions, self._runs, title_runs
        )

    def read(self) -> DataFrame:
        """Return one row per paper and validity interval."""
        return self._runs.read()
