"""Build the registration report tables, which show which papers have a registered presenter.

``listings`` is always the output of ``operators.papers.build_listings``. Tracks are handled as a
column rather than in a loop, so query plans do not grow with the number of tracks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.labels import all_matching_labels
from colophon.functions.status import (
    EXCLUDED,
    INCLUDED,
    NOT_AVAILABLE,
    NOT_REGISTERED,
    OTHER_TRACK,
    REGISTERED,
    fill_not_available,
    paper_status,
    registration_status,
    status_flag,
)
from colophon.functions.text import concat_distinct
from colophon.operators.papers import LISTING_COLUMNS
from colophon.operators.titles import (
    TITLE_KEY,
    clean_responses,
    find_orphan_registrations,
)
from colophon.scaling.joins import (
    count_rows_by_source,
    null_safe_join,
    matched,
    join_many_to_many,
    union_by_name,
)
from colophon.scaling.ordering import number_rows
from colophon.storage.scratch import materialize

# Both join sides have a type: ``type_x`` comes from the paper, ``type_y`` from the registration.
PAPER_SIDE_COLUMNS = (
    "type_x",
    "p_title",
    "author",
    "email",
    "affiliation",
    "country",
    "tag",
)
STATUS_COLUMNS = ("r_status", "p_status")
FLAG_COLUMNS = ("r_flag", "p_flag")
ROW_COLUMNS = (*PAPER_SIDE_COLUMNS, "username", "p_id", "author_r", *STATUS_COLUMNS)
TRACK_COLUMNS = (*PAPER_SIDE_COLUMNS, *STATUS_COLUMNS, "author_r")
LIST_ORDER = ("track_id", "paper_key")


def full_list(listings: DataFrame) -> DataFrame:
    """Number each conference's catalogue listings as ``list_pos``, by track then document order."""
    projected = listings.select("conf_id", *LIST_ORDER, *LISTING_COLUMNS)
    numbered = number_rows(projected, ["conf_id"], LIST_ORDER, "list_pos")
    return numbered.select("paper_key", "conf_id", "list_pos", *LISTING_COLUMNS)


def reconcile(listings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Full outer join papers and registrations on the title key and add status labels."""
    return _with_status_labels(
        join_many_to_many(listings, clean_responses(registrations), TITLE_KEY, "outer")
    )


def has_paper() -> Column:
    """Return a condition that is true for reconciled rows that have a paper."""
    return F.col("p_status") == INCLUDED


def with_status_flags(df: DataFrame) -> DataFrame:
    """Add ``r_flag`` and ``p_flag``, which mark each status as good or bad."""
    return df.withColumns(
        dict(zip(FLAG_COLUMNS, map(status_flag, map(F.col, STATUS_COLUMNS))))
    )


def find_unregistered_papers(
    listings: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return the reconciled rows that have no attendee, without computing the full join."""
    responses = clean_responses(registrations)
    counts = count_rows_by_source(
        {"n_papers": listings, "n_forms": responses}, TITLE_KEY
    )
    unmatched_keys = counts.where(F.least("n_papers", "n_forms") == 0)
    # As in ``join_many_to_many``, pad each side with a null row for every title it is missing.
    padded_papers = union_by_name(
        [listings, unmatched_keys.where("n_papers = 0").select(*TITLE_KEY)]
    )
    without_attendee = responses.where(F.isnull("author_r"))
    padded_responses = union_by_name(
        [without_attendee, unmatched_keys.where("n_forms = 0").select(*TITLE_KEY)]
    )
    return _with_status_labels(
        null_safe_join(padded_papers, padded_responses, TITLE_KEY)
    ).select("conf_id", *ROW_COLUMNS)


def other_status(listings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return one reconciled row for each registration with no matching paper."""
    null_columns = {
        column: F.lit(None).cast("string")
        for column in PAPER_SIDE_COLUMNS
        if column != "p_title"
    }
    return _with_status_labels(
        find_orphan_registrations(registrations, listings).withColumns(null_columns)
    )


def track_status(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per distinct paper and registration status, with its distinct attendees.

    ``responses`` is the output of ``clean_responses``. A paper that has responses both with and
    without an attendee gets both statuses. Both sides are deduplicated before the join, and the
    name aggregation is pruned if the caller does not select ``author_r``.
    """
    attendees_by_title = responses.groupBy(*TITLE_KEY).agg(
        concat_distinct("author_r", ", ").alias("names"),
        F.bool_or(F.isnotnull("author_r")).alias("any_named"),
        F.bool_and(F.isnotnull("author_r")).alias("all_named"),
    )
    is_unregistered = F.col("has_twin") | ~F.col("all_named").eqNullSafe(True)
    statuses = all_matching_labels(
        {REGISTERED: F.col("any_named"), NOT_REGISTERED: is_unregistered}
    )
    attendees = F.when(F.col("r_status") == REGISTERED, F.col("names"))
    return (
        null_safe_join(
            _deduplicate_listings(listings), attendees_by_title, TITLE_KEY, "left"
        )
        .withColumn("r_status", F.explode(statuses))
        .withColumns(
            {
                "type_x": F.col("type"),
                "p_status": F.lit(INCLUDED),
                "author_r": attendees,
            }
        )
        .select("conf_id", *TRACK_COLUMNS)
        .fillna(NOT_AVAILABLE)
    )


def build_status_tables(listings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return the ``ROW_COLUMNS`` of every track's status table and of the ``OTHER_TRACK`` table."""
    # Collect names only for titles that match a paper; a placeholder title can have millions of rows.
    matched_responses = matched(clean_responses(registrations), listings, TITLE_KEY)
    tables = [
        track_status(listings, matched_responses),
        other_status(listings, registrations),
    ]
    return union_by_name(tables).select("conf_id", *ROW_COLUMNS)


def count_statuses(listings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return partial counts that sum to the row counts of ``build_status_tables``.

    The columns are ``conf_id, tag, p_status, r_status, n_entries``. Each side is read once and
    pre-aggregated by title, so the join has no hot keys.
    """
    # Wrapping the join key in a struct makes the join null-safe.
    join_key = F.struct(*TITLE_KEY).alias("title")
    listings = _deduplicate_listings(listings)
    responses = clean_responses(registrations)
    paper_counts = listings.groupBy(join_key, "tag").agg(
        F.count("*").alias("n_papers"), F.count_if("has_twin").alias("n_twins")
    )
    response_counts = responses.groupBy(join_key).agg(
        F.count("author_r").alias("n_named"),
        F.count_if(F.isnull("author_r")).alias("n_nameless"),
    )
    n_papers, n_named, n_nameless = map(F.col, ("n_papers", "n_named", "n_nameless"))
    is_orphan = n_papers.isNull()
    n_unregistered = F.when(n_nameless == 0, F.col("n_twins")).otherwise(n_papers)
    counts = paper_counts.join(response_counts, "title", "outer").select(
        "title.conf_id",
        fill_not_available("tag").alias("tag"),
        F.when(is_orphan, EXCLUDED).otherwise(INCLUDED).alias("p_status"),
        F.when(is_orphan, n_named).when(n_named > 0, n_papers).alias(REGISTERED),
        F.when(is_orphan, n_nameless).otherwise(n_unregistered).alias(NOT_REGISTERED),
    )
    by_status = counts.unpivot(
        ["conf_id", "tag", "p_status"], None, "r_status", "n_entries"
    )
    return by_status.where(F.col("n_entries") > 0)


def summarize_types(listings: DataFrame) -> DataFrame:
    """Count each conference's papers by track and type in long format, excluding null types."""
    papers_with_type = listings.where(F.isnotnull("type")).withColumn(
        "n_papers", F.lit(1)
    )
    return _sum_crosstab(papers_with_type, "tag", "type", "n_papers")


def summarize_statuses(counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_statuses`` by status and track, in long format."""
    return _sum_crosstab(counts, "r_status", "tag", "n_entries")


def count_table_entries(counts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Sum the output of ``count_statuses`` by table, with zero for empty tables in ``tracks``."""
    table_tag = F.when(has_paper(), F.col("tag")).otherwise(OTHER_TRACK)
    entries = counts.select("conf_id", table_tag.alias("tag"), "n_entries")
    tables = tracks.select(
        "conf_id", F.explode(F.array("tag", F.lit(OTHER_TRACK))).alias("tag")
    )
    total = F.zeroifnull(F.sum("n_entries")).alias("entries")
    return union_by_name([entries, tables]).groupBy("conf_id", "tag").agg(total)


def _deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings that render identically in the report.

    A null title renders the same as the literal title ``N/A``, which no registration can match.
    When both occur, the row with the null title is kept and ``has_twin`` is set.
    """
    is_untitled = F.col("untitled")
    return (
        listings.withColumn("untitled", F.isnull("p_title"))
        .fillna(NOT_AVAILABLE, ["type", "p_title"])
        .groupBy("conf_id", *LISTING_COLUMNS)
        .agg(
            F.bool_or(is_untitled).alias("untitled"),
            F.bool_or(~is_untitled).alias("titled"),
        )
        .withColumn("has_twin", is_untitled & F.col("titled"))
        .withColumn("p_title", F.when(~is_untitled, F.col("p_title")))
    )


def _with_status_labels(df: DataFrame) -> DataFrame:
    statuses = {
        "r_status": registration_status("author_r"),
        "p_status": paper_status("tag"),
    }
    renamed = df.withColumnsRenamed({"type": "type_x", "p_type": "type_y"})
    return renamed.withColumns(statuses).fillna(NOT_AVAILABLE)


def _sum_crosstab(
    df: DataFrame, row_key: str, column_key: str, measure: str
) -> DataFrame:
    """Sum ``measure`` by two keys, zero-filling missing combinations within each conference."""
    counts = materialize(
        df.groupBy("conf_id", row_key, column_key).agg(F.sum(measure).alias(measure))
    )
    row_labels, column_labels = (
        counts.select("conf_id", axis).distinct() for axis in (row_key, column_key)
    )
    grid = row_labels.join(column_labels, "conf_id")
    return grid.join(counts, ["conf_id", row_key, column_key], "left").fillna(
        0, [measure]
    )
