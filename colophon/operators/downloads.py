"""Compare later downloads of a track's table of contents with the initially loaded catalog.

Each download is a full snapshot of its track, so it replaces the track's papers rather than
appending to them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import full_names, joined
from colophon.functions.labels import first_matching_label
from colophon.functions.status import EXCLUDED, INCLUDED
from colophon.functions.text import trimmed
from colophon.operators.titles import TITLE_KEY, clean_responses, with_title_key
from colophon.scaling.joins import null_safe_join, matched, union_by_name, unmatched
from colophon.scaling.ordering import number_rows

VERSION_KEY = ("track_id", "downloaded_at")

_TRACK_PAPER_KEY = ("track_id", "tracking")
_RECORD_COLUMNS = (
    "conf_id",
    "paper_type",
    "paper_title",
    "event_tracking_number",
    "authors",
)


def catalog_to_records(papers: DataFrame) -> DataFrame:
    """Convert the catalog to each track's initial version, with a null ``downloaded_at``."""
    null_downloaded_at = F.lit(None).cast("timestamp").alias("downloaded_at")
    return papers.select(
        "track_id",
        null_downloaded_at,
        F.col("paper_key").alias("record_id"),
        *_RECORD_COLUMNS,
    )


def downloads_to_records(downloads: DataFrame) -> DataFrame:
    """Convert downloads to the schema returned by ``catalog_to_records``."""
    return downloads.select(
        *VERSION_KEY, F.col("entry_id").alias("record_id"), *_RECORD_COLUMNS
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the ``VERSION_KEY`` of each track's latest download."""
    return records.groupBy("track_id").agg(
        F.max("downloaded_at").alias("downloaded_at")
    )


def get_newer_versions(downloads: DataFrame, existing_versions: DataFrame) -> DataFrame:
    """Return each track's latest version if it is newer than all of its ``existing_versions``."""
    latest_existing = get_latest_versions(existing_versions).withColumnRenamed(
        "downloaded_at", "held_at"
    )
    is_newer = F.isnull("held_at") | (F.col("downloaded_at") > F.col("held_at"))
    candidates = get_latest_versions(downloads).join(
        latest_existing, "track_id", "left"
    )
    return candidates.where(is_newer).select(*VERSION_KEY)


def filter_by_versions(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the records that belong to one of the given versions."""
    return null_safe_join(
        records, versions.select(*VERSION_KEY), VERSION_KEY, "left_semi"
    )


def diff_latest_downloads(papers: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the papers added, withdrawn or changed in each track's latest download."""
    fields = {
        "title": F.col("paper_title"),
        "type": F.col("paper_type"),
        "author": joined(full_names()),
    }
    content = F.struct(*(value.alias(name) for name, value in fields.items()))
    catalog_records, download_records = (
        _with_tracking_number(records).withColumn("content", content)
        for records in (catalog_to_records(papers), downloads_to_records(downloads))
    )
    snapshots = {
        "old": matched(catalog_records, downloads, ["track_id"]),
        "new": filter_by_versions(download_records, get_latest_versions(downloads)),
    }
    old, new = (
        records.groupBy(*_TRACK_PAPER_KEY).agg(
            _last_by_position(F.col("content")).alias(side)
        )
        for side, records in snapshots.items()
    )
    change_type = first_matching_label(
        {"added": F.isnull("old"), "withdrawn": F.isnull("new"), "changed": F.lit(True)}
    )
    diff_cols = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in fields
        for side in snapshots
    ]
    return (
        old.join(new, list(_TRACK_PAPER_KEY), "full")
        .where(~F.equal_null("old", "new"))
        .select(*_TRACK_PAPER_KEY, change_type.alias("change"), *diff_cols)
    )


def get_title_history(records: DataFrame) -> DataFrame:
    """Return each paper's title in every version that contains the paper."""
    title = _last_by_position(F.col("paper_title")).alias("paper_title")
    return _with_tracking_number(records).groupBy(*VERSION_KEY, "tracking").agg(title)


def title_runs(records: DataFrame) -> DataFrame:
    """Return each paper's runs of consecutive versions with the same title (SCD Type 2 intervals).

    ``records`` must contain every version of its tracks. Each occurrence of a title emits a start
    event at its version and an end event at the next. A start and an end for the same title and
    version cancel out. The remaining events alternate between run starts and run ends, so they
    can be paired by row number.
    """
    version_keys = records.select(*VERSION_KEY).distinct()
    versions = number_rows(version_keys, ["track_id"], ["downloaded_at"], "version")
    boundaries = (
        null_safe_join(get_title_history(records), versions, VERSION_KEY)
        .withColumn("closes", F.explode(F.lit([0, 1])))
        .withColumn("version", F.col("version") + F.col("closes"))
        .groupBy(*_TRACK_PAPER_KEY, "paper_title", "version")
        .agg(F.avg("closes").alias("closes"))
        .where(F.col("closes").isin(0, 1))
    )
    dated_boundaries = null_safe_join(
        boundaries, versions, ["track_id", "version"], "left"
    )
    start, end = (
        F.max(F.when(F.col("closes") == flag, F.col("downloaded_at")))
        for flag in (0, 1)
    )
    return (
        number_rows(
            dated_boundaries, _TRACK_PAPER_KEY, ["version", F.desc("closes")], "place"
        )
        .withColumn("run_no", F.ceil(F.col("place") / 2).cast("int"))
        .groupBy(*_TRACK_PAPER_KEY, "run_no", "paper_title")
        .agg(start.alias("valid_from"), end.alias("valid_to"))
    )


def find_affected_registrations(
    papers: DataFrame, downloads: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return registrations that gain or lose a matching paper when the latest downloads are merged."""
    retained_papers = unmatched(papers, downloads, ["track_id"])
    latest_downloads = filter_by_versions(downloads, get_latest_versions(downloads))
    snapshots = {
        "before": papers,
        "after": union_by_name([retained_papers, latest_downloads]),
    }
    status_cols = [
        F.when(F.count(side) > 0, INCLUDED).otherwise(EXCLUDED).alias(f"status_{side}")
        for side in snapshots
    ]
    changed_titles = (
        union_by_name(
            with_title_key(df).select(*TITLE_KEY, F.lit(1).alias(side))
            for side, df in snapshots.items()
        )
        .groupBy(*TITLE_KEY)
        .agg(*status_cols)
        .where(F.col("status_before") != F.col("status_after"))
    )
    responses = clean_responses(registrations).select("reg_id", *TITLE_KEY, "username")
    return null_safe_join(responses, changed_titles, TITLE_KEY)


def _with_tracking_number(records: DataFrame) -> DataFrame:
    """Add ``tracking``, which identifies a paper within its track, and drop records without one."""
    keyed_records = records.where(F.isnotnull("event_tracking_number"))
    return keyed_records.withColumn("tracking", trimmed("event_tracking_number"))


def _last_by_position(value: Column) -> Column:
    """Aggregate to the last entry's value, to deduplicate papers listed twice in one version."""
    return F.max_by(value, "record_id")
