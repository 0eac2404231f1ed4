"""Live tables built from the stream of registration forms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.cells import form_time
from colophon.functions.text import normalize_email
from colophon.operators.attendance import (
    DAY_KEY,
    merge_daily_counts,
    count_daily_submissions,
)
from colophon.operators.titles import (
    TITLE_KEY,
    clean_responses,
    get_responses_with_attendee,
    with_title_key,
)
from colophon.scaling.joins import union_by_name, filter_by_batch_keys, unmatched
from colophon.schemas import FORM_FIELDS, TABLE_SCHEMAS
from colophon.sinks.quarantine import QUARANTINE_DIR
from colophon.storage.scratch import materialize
from colophon.storage.tables import UpsertTable, AppendOnlyTable
from colophon.streaming.live import LiveTable, deduplicate_stream

_TRACK_KEYS = ["conf_id", "tag"]


class DeduplicatedForms(LiveTable):
    """Submissions deduplicated with no time limit, with missing values normalized to null."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = f"{TABLE_SCHEMAS['registrations']}, submitted_at TIMESTAMP"
        self._forms = AppendOnlyTable(spark, f"{location}/forms", schema, ["conf_id"])

    def read(self) -> DataFrame:
        return self._forms.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        dedup_keys = ["conf_id", *FORM_FIELDS]
        return deduplicate_stream(
            clean_responses(stream), dedup_keys, F.min("reg_id").alias("reg_id")
        )

    def _commit(self, batch: DataFrame, label: str) -> None:
        self._forms.append(
            batch.withColumn("submitted_at", form_time("submitted")), label
        )


class DailyRegistrations(LiveTable):
    """Daily submission counts per conference. Rows without a valid timestamp are quarantined."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        counts_schema = (
            "conf_id BIGINT, day DATE, n_submissions BIGINT, n_named BIGINT, "
            "first_at TIMESTAMP, last_at TIMESTAMP"
        )
        reject_schema = f"{TABLE_SCHEMAS['registrations']}, reason STRING"
        self.quarantine = AppendOnlyTable(
            spark, f"{location}/{QUARANTINE_DIR}", reject_schema, ["conf_id"]
        )
        self._counts = UpsertTable(spark, f"{location}/counts", counts_schema, DAY_KEY)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _commit(self, batch: DataFrame, label: str) -> None:
        invalid_rows = batch.where(form_time("submitted").isNull())
        self.quarantine.append(
            invalid_rows.withColumn("reason", F.lit("no_form_time")), label
        )
        batch_counts = count_daily_submissions(batch)
        self._counts.upsert(
            merge_daily_counts(self._counts.rows_of(batch_counts), batch_counts),
            once=label,
        )


class OrphanAlerts(LiveTable):
    """One alert per sender and title with no match in the conference's ``papers``."""

    def __init__(self, spark: SparkSession, location: str, papers: DataFrame):
        super().__init__(spark, location)
        schema = "conf_id BIGINT, address STRING, p_title STRING"
        self._alerts = AppendOnlyTable(spark, f"{location}/alerts", schema, ["conf_id"])
        self._papers = with_title_key(papers)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        submissions = clean_responses(stream).select(
            *TITLE_KEY, normalize_email("username").alias("address")
        )
        return deduplicate_stream(submissions.dropna(), submissions.columns)

    def _commit(self, batch: DataFrame, label: str) -> None:
        matched_papers = filter_by_batch_keys(self._papers, batch, TITLE_KEY)
        self._alerts.append(unmatched(batch, matched_papers, TITLE_KEY), label)


class TrackCoverage(LiveTable):
    """Per-track counts of ``papers`` with and without a registered attendee."""

    def __init__(self, spark: SparkSession, location: str, papers: DataFrame):
        super().__init__(spark, location)
        schema = "conf_id BIGINT, tag STRING, n_papers BIGINT, n_registered BIGINT"
        self._counts = UpsertTable(spark, f"{location}/counts", schema, _TRACK_KEYS)
        self._papers = with_title_key(papers)

    def read(self) -> DataFrame:
        return self._counts.read().withColumn(
            "n_open", F.col("n_papers") - F.col("n_registered")
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        track_counts = self._papers.groupBy(_TRACK_KEYS).agg(
            F.count("*").alias("n_papers")
        )
        self._counts.create(
            track_counts.withColumn("n_registered", F.lit(0).cast("bigint"))
        )
        return deduplicate_stream(get_responses_with_attendee(stream), TITLE_KEY)

    def _commit(self, batch: DataFrame, label: str) -> None:
        # ``filter_by_batch_keys`` materializes its result, so Spark cannot prune unused columns.
        papers = self._papers.select(*TITLE_KEY, "tag")
        # The stream is already deduplicated, so each title appears at most once in the batch.
        registered_papers = filter_by_batch_keys(papers, batch, TITLE_KEY, unique=True)
        deltas = materialize(
            registered_papers.groupBy(_TRACK_KEYS).agg(
                F.count("*").alias("n_registered")
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n_papers", "n_registered")]
        counts = (
            union_by_name([self._counts.rows_of(deltas), deltas])
            .groupBy(_TRACK_KEYS)
            .agg(*sum_exprs)
        )
        self._counts.upsert(counts, once=label)
