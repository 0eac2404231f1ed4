"""Maintain the latest valid version of each table of contents as uploads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.authors import author_count
from colophon.scaling.joins import matched, union_by_name
from colophon.scaling.work import run_concurrently
from colophon.schemas import PAPER_SCHEMA
from colophon.sinks.quarantine import QUARANTINE_DIR
from colophon.sources.intake import TOCS
from colophon.sources.uploads import (
    LOCATION_KEY,
    UPLOAD_COLUMNS,
    UPLOAD_SCHEMA,
    ParseResult,
)
from colophon.storage.scratch import materialize
from colophon.storage.tables import UpsertTable, AppendOnlyTable
from colophon.streaming.live import LiveTable

_STATUS_SCHEMA = (
    "conf_id BIGINT, path STRING, n_uploads BIGINT, n_broken BIGINT, live_file_id BIGINT, "
    "n_papers BIGINT, n_authors BIGINT"
)
_PAPER_SCHEMA = f"{UPLOAD_SCHEMA}, paper_pos INT, {PAPER_SCHEMA}"
_REJECT_SCHEMA = f"{UPLOAD_SCHEMA}, reason STRING"


class LiveTocs(LiveTable):
    """Upload counts and the live file (the well-formed upload with the highest ID) for each path.

    ``papers`` contains the papers from the live files, and ``quarantine`` lists malformed uploads.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.papers = UpsertTable(
            spark, f"{location}/papers", _PAPER_SCHEMA, LOCATION_KEY
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{location}/{QUARANTINE_DIR}", _REJECT_SCHEMA, LOCATION_KEY
        )
        self._status = UpsertTable(
            spark, f"{location}/status", _STATUS_SCHEMA, LOCATION_KEY
        )

    def read(self) -> DataFrame:
        return self._status.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(TOCS.selects())

    def _commit(self, batch: DataFrame, label: str) -> None:
        # The status is written last, so replaying a partial commit selects the same live files.
        if self._status.holds(label):
            return
        parsed = TOCS.parse(batch)
        status = materialize(
            _merge_statuses(self._status.rows_of(batch), _build_upload_statuses(parsed))
        )
        live_uploads = status.withColumnRenamed("live_file_id", "file_id")
        files, papers = (matched(df, live_uploads, UPLOAD_COLUMNS) for df in parsed)
        run_concurrently(
            self.spark,
            lambda: self.papers.upsert(papers, clear=files, once=label),
            lambda: self.quarantine.append(parsed.broken, label),
        )
        self._status.upsert(status, once=label)


def _build_upload_statuses(parsed: ParseResult) -> DataFrame:
    """Build one status row per upload, as if it were the only upload to its path."""
    author_counts = parsed.records.groupBy(*UPLOAD_COLUMNS).agg(
        F.sum(author_count()).alias("n_authors")
    )
    return parsed.files.join(author_counts, list(UPLOAD_COLUMNS), "left").select(
        *LOCATION_KEY,
        F.lit(1).alias("n_uploads"),
        F.isnotnull("problem").cast("int").alias("n_broken"),
        F.when(F.isnull("problem"), F.col("file_id")).alias("live_file_id"),
        F.zeroifnull("n_records").alias("n_papers"),
        F.zeroifnull("n_authors").alias("n_authors"),
    )


def _merge_statuses(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_uploads", "n_broken")]
    live_file = F.max(F.struct("live_file_id", "n_papers", "n_authors")).alias("live")
    merged = (
        union_by_name([existing, incoming])
        .groupBy(*LOCATION_KEY)
        .agg(*sum_exprs, live_file)
    )
    return merged.select(*LOCATION_KEY, "n_uploads", "n_broken", "live.*")
