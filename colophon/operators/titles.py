"""Title-based joins between a conference's papers, rights records and registrations.

Paper numbers are not unique across tracks and each system spells paper types differently, so the
exact title is the only shared join key. A registration with a null title matches papers with a
null title; a rights record with a null title matches nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.cells import null_if_missing, form_time
from colophon.functions.rights import clean_title, extract_paper_type
from colophon.scaling.joins import null_safe_join, union_by_name, unmatched
from colophon.schemas import FORM_FIELDS

TITLE_KEY = ("conf_id", "p_title")


def with_title_key(papers: DataFrame) -> DataFrame:
    """Rename ``paper_title`` to ``p_title`` so that papers can be joined on ``TITLE_KEY``."""
    return papers.withColumnRenamed("paper_title", "p_title")


def clean_responses(registrations: DataFrame) -> DataFrame:
    """Convert missing form values to null and parse ``submitted`` into ``submitted_at``."""
    cleaned_cols = {
        name: null_if_missing(name)
        for name in registrations.columns
        if name in FORM_FIELDS
    }
    if "submitted" in cleaned_cols:
        cleaned_cols["submitted_at"] = form_time("submitted")
    return registrations.withColumns(cleaned_cols)


def get_responses_with_attendee(registrations: DataFrame) -> DataFrame:
    """Return the cleaned responses that name an attendee."""
    return clean_responses(registrations).where(F.isnotnull("author_r"))


def clean_rights_records(rights: DataFrame) -> DataFrame:
    """Add the cleaned ``p_title`` and ``rights_type``, and convert missing DOIs to null."""
    return rights.withColumns(
        {
            "p_title": clean_title("title"),
            "rights_type": extract_paper_type("rights_granted"),
            "doi": null_if_missing("doi"),
        }
    )


def get_granted_dois(rights: DataFrame) -> DataFrame:
    """Return the cleaned rights records that have both a title and a DOI."""
    return clean_rights_records(rights).where(
        F.isnotnull("p_title") & F.isnotnull("doi")
    )


def find_orphan_registrations(registrations: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the cleaned responses whose title matches no paper in their conference."""
    return unmatched(clean_responses(registrations), with_title_key(papers), TITLE_KEY)


def with_title_flags(papers: DataFrame, **lookups: DataFrame) -> DataFrame:
    """Add a Boolean column per lookup table indicating whether it contains the paper's title.

    The result has ``paper_title`` renamed to ``p_title``. The lookups are aggregated to one row per
    title before the join, so duplicate titles cannot cause fan-out.
    """
    occurrences = union_by_name(
        df.select(*TITLE_KEY, F.lit(True).alias(flag)) for flag, df in lookups.items()
    )
    flags = occurrences.groupBy(*TITLE_KEY).agg(
        *(F.max(flag).alias(flag) for flag in lookups)
    )
    return null_safe_join(with_title_key(papers), flags, TITLE_KEY, "left").fillna(
        False, list(lookups)
    )


def with_registered_flag(papers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add a ``registered`` flag, true if any registration names an attendee for the paper."""
    return with_title_flags(
        papers, registered=get_responses_with_attendee(registrations)
    )
