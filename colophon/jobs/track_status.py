"""Per-track status tables that are updated incrementally as registrations arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.status import fill_not_available
from colophon.operators.papers import LISTING_COLUMNS, build_listings
from colophon.operators.registration import TRACK_COLUMNS, track_status
from colophon.operators.titles import TITLE_KEY, clean_responses
from colophon.scaling.joins import matched
from colophon.scaling.work import split_into_batches
from colophon.schemas import string_columns_ddl
from colophon.storage.scratch import short_lived
from colophon.storage.tables import UpsertTable, AppendOnlyTable

# An untitled paper is displayed as "N/A", so it shares its rows with any paper literally titled
# "N/A". The upsert key therefore uses the displayed title.
_TITLE_KEY = ["conf_id", "shown_title"]


class TrackStatusTables:
    """Status tables for all tracks. Each batch rewrites only the rows for the titles it contains.

    Those rows are recomputed from the title's full attendee history, which removes stale
    ``not-registered`` rows and makes replaying a batch idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        attendee_schema = _build_schema("p_title", "author_r")
        self._papers = AppendOnlyTable(
            spark, f"{location}/papers", _build_schema(*LISTING_COLUMNS), _TITLE_KEY
        )
        self._attendees = AppendOnlyTable(
            spark, f"{location}/attendees", attendee_schema, _TITLE_KEY
        )
        self._rows = UpsertTable(
            spark, f"{location}/rows", _build_schema(*TRACK_COLUMNS), _TITLE_KEY
        )

    def create(self, papers: DataFrame) -> None:
        """Initialize the tables with every paper unregistered. Existing tables are not modified."""
        listings = self._papers.append(
            _with_title_key(build_listings(papers)), once="catalog"
        )
        self._rows.create(
            _with_title_key(track_status(listings, self._attendees.read()))
        )

    def merge(self, registrations: DataFrame, n_batches: int = 1) -> None:
        """Merge the registrations that match a paper, committing after each batch."""
        for batch in split_into_batches(registrations, "reg_id", n_batches):
            with short_lived(batch.sparkSession):
                self._merge_batch(
                    _with_title_key(clean_responses(batch)).select(
                        self._attendees.columns
                    )
                )

    def read(self) -> DataFrame:
        """Return the status rows for all tracks."""
        other_columns = (column for column in TRACK_COLUMNS if column != "tag")
        return self._rows.read().select("conf_id", "tag", *other_columns)

    def read_track(self, conf_id: int, tag: str) -> DataFrame:
        """Return the status rows for one track."""
        return self.read().where((F.col("conf_id") == conf_id) & (F.col("tag") == tag))

    def _merge_batch(self, batch: DataFrame) -> None:
        batch, buckets = self._attendees.stage(batch)
        listings = self._papers.rows_of(batch, buckets)
        # Attendees are only stored for titles that match a paper, so skip looking up other titles.
        existing_attendees = self._attendees.rows_of(listings, buckets)
        new_attendees = self._attendees.append(matched(batch, listings, TITLE_KEY))
        self._rows.upsert(
            _with_title_key(
                track_status(listings, existing_attendees.unionByName(new_attendees))
            )
        )


def _build_schema(*columns: str) -> str:
    return f"conf_id BIGINT, {string_columns_ddl('shown_title', *columns)}"


def _with_title_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("shown_title", fill_not_available("p_title"))
