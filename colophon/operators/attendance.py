"""Registration follow-up: reminder lists, latest responses and submission statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.authors import author_values
from colophon.functions.cells import to_utc_date
from colophon.functions.status import fill_not_available
from colophon.functions.text import (
    normalize_email,
    normalize_distinct,
    concat_distinct,
    trim_and_lower,
)
from colophon.operators.papers import explode_author_values
from colophon.operators.titles import (
    TITLE_KEY,
    clean_responses,
    get_responses_with_attendee,
    with_title_key,
)
from colophon.scaling.joins import null_safe_join, unmatched
from colophon.storage.scratch import materialize

DAY_KEY = ("conf_id", "day")

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_MICROS_PER_HOUR = 3_600_000_000


def build_reminder_list(papers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return one reminder per conference and author email, listing papers without an attendee."""
    paper_emails = with_title_key(papers).select(
        *TITLE_KEY, author_values("email_address").alias("emails")
    )
    unregistered_df = unmatched(
        paper_emails, get_responses_with_attendee(registrations), TITLE_KEY
    )
    with_lead_df = unregistered_df.withColumn(
        "lead", normalize_email(F.get("emails", 0))
    )
    return (
        explode_author_values(with_lead_df, normalize_distinct("emails"), "address")
        .groupBy("conf_id", "address")
        .agg(
            F.count("*").alias("n_papers"),
            F.count_if(F.col("lead") == F.col("address")).alias("n_as_lead"),
            concat_distinct(fill_not_available("p_title"), " | ").alias("titles"),
        )
    )


def get_latest_responses(registrations: DataFrame) -> DataFrame:
    """Return the latest submission per sender and title. Rows without a sender are all kept."""
    latest = F.max(F.struct("submitted_at", "reg_id", "p_id", "author_r"))
    return (
        clean_responses(registrations)
        .withColumn("address", normalize_email("username"))
        .groupBy(*TITLE_KEY, "address", F.when(F.isnull("address"), F.col("reg_id")))
        .agg(latest.alias("newest"), F.count("*").alias("n_submissions"))
        .select(
            "newest.reg_id",
            "conf_id",
            "address",
            "p_title",
            "newest.p_id",
            "newest.author_r",
            "newest.submitted_at",
            "n_submissions",
        )
    )


def count_daily_submissions(registrations: DataFrame) -> DataFrame:
    """Count submissions per conference and UTC submission date. Also supports streaming input."""
    return (
        clean_responses(registrations)
        .where(F.isnotnull("submitted_at"))
        .groupBy("conf_id", to_utc_date("submitted_at").alias("day"))
        .agg(
            F.count("*").alias("n_submissions"),
            F.count("author_r").alias("n_named"),
            F.min("submitted_at").alias("first_at"),
            F.max("submitted_at").alias("last_at"),
        )
    )


def merge_daily_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``count_daily_submissions`` results into one row per conference and day."""
    return (
        left.unionByName(right)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("n_submissions").alias("n_submissions"),
            F.sum("n_named").alias("n_named"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def build_coverage_timeline(papers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Count newly covered, cumulatively covered and remaining papers per conference and day.

    A paper is covered from the day its first attendee is registered.
    """
    first_registration_dates = (
        get_responses_with_attendee(registrations)
        .groupBy(*TITLE_KEY)
        .agg(to_utc_date(F.min("submitted_at")).alias("day"))
    )
    # Both windows run over one row per day. Papers never covered have a null day, which sorts last.
    conference_window = Window.partitionBy("conf_id")
    running_total = F.sum("n_new").over(
        conference_window.orderBy(F.asc_nulls_last("day"))
    )
    return (
        null_safe_join(
            with_title_key(papers), first_registration_dates, TITLE_KEY, "left"
        )
        .groupBy("conf_id", "day")
        .agg(F.count("*").alias("n_new"))
        .withColumn("n_covered", running_total)
        .withColumn(
            "n_remaining", F.sum("n_new").over(conference_window) - F.col("n_covered")
        )
        .where(F.isnotnull("day"))
    )


def compute_lead_time_quantiles(
    registrations: DataFrame, conferences: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quantiles of the hours from registration to deadline, per conference.

    The relative rank error is ``1 / accuracy``.
    """
    lead_time_hours = (
        F.unix_micros("deadline") - F.unix_micros("submitted_at")
    ) / _MICROS_PER_HOUR
    quantiles = F.percentile_approx("lead", list(_QUANTILES.values()), accuracy)
    return (
        null_safe_join(
            clean_responses(registrations),
            conferences.select("conf_id", "deadline"),
            ["conf_id"],
        )
        .select("conf_id", lead_time_hours.alias("lead"))
        .groupBy("conf_id")
        .agg(
            F.count("lead").alias("n"),
            F.count_if(F.col("lead") < 0).alias("n_late"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
        .where(F.col("n") > 0)
    )


def find_frequent_titles(
    registrations: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return normalized titles with a relative frequency of at least ``min_support``, with counts.

    Most titles are rare, and counting each would shuffle them all. A heavy-hitters sketch first
    selects at most ``2 / min_support`` candidates with no false negatives; only those are counted.
    """
    titles = (
        clean_responses(registrations)
        .select(trim_and_lower("p_title").alias("title"))
        .dropna()
    )
    candidates = titles.freqItems(["title"], min_support / 2).select(
        F.explode("title_freqItems").alias("candidate")
    )
    counts = materialize(
        titles.join(
            F.broadcast(candidates), F.col("title") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("title"))
        .agg(F.count("*").alias("approx_count"))
    )
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(
        F.isnotnull("title") & (F.col("approx_count") / total >= min_support)
    )
