"""Flatten nested paper records into the schema each job needs.

Authors stay in an array and are concatenated in place, because exploding and regrouping them would
require a shuffle. Columns that a function does not reference pass through, so each function works
on catalogue rows, downloads and newly parsed files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import (
    author_count,
    author_values,
    coauthor_values,
    distinct_emails,
    distinct_countries,
    full_names,
    joined,
    lead_author_value,
    names_with_affiliations,
)
from colophon.functions.tracking import extract_paper_number
from colophon.operators.screening import (
    filter_valid,
    get_contact_rules,
    get_export_rules,
    get_report_rules,
    with_preambles,
)

EXPORT_COLUMNS = ("paper_type", "paper_title", "authors", "lead_email", "other_emails")
SUBMISSION_COLUMNS = ("id", "type", "p_title", "author", "email")
LISTING_COLUMNS = (
    "type",
    "p_title",
    "author",
    "email",
    "affiliation",
    "country",
    "tag",
)

_SHEET_COLUMN_ALIASES = {"paper_type": "type", "paper_title": "p_title"}


def build_export_rows(papers: DataFrame) -> DataFrame:
    """Build non-null ``EXPORT_COLUMNS`` for papers that pass the publisher's validation rules."""
    empty_string = F.lit("")
    return filter_valid(papers, get_export_rules()).withColumns(
        {
            "paper_type": F.coalesce("paper_type", empty_string),
            "paper_title": F.coalesce("paper_title", empty_string),
            "authors": joined(names_with_affiliations()),
            "lead_email": F.coalesce(lead_author_value("email_address"), empty_string),
            "other_emails": joined(coauthor_values("email_address")),
        }
    )


def build_submissions(papers: DataFrame, tracks: DataFrame | None = None) -> DataFrame:
    """Build the ``SUBMISSION_COLUMNS`` for papers that are valid for the checklist.

    ``preamble`` is looked up in ``tracks`` if provided; otherwise ``papers`` must have that column.
    """
    flattened = (
        filter_valid(papers, get_contact_rules())
        .withColumns(_build_contact_columns())
        .drop("authors")
    )
    return (
        (flattened if tracks is None else with_preambles(flattened, tracks))
        .withColumn("id", extract_paper_number("event_tracking_number", "preamble"))
        .where(F.isnotnull("id"))
        .withColumnsRenamed(_SHEET_COLUMN_ALIASES)
    )


def build_listings(papers: DataFrame) -> DataFrame:
    """Build the ``LISTING_COLUMNS`` for papers that are valid for the registration report.

    ``papers`` must have a ``tag`` column.
    """
    affiliation_columns = {
        "affiliation": joined(author_values("affiliation")),
        "country": joined(distinct_countries()),
    }
    return (
        filter_valid(papers, get_report_rules())
        .withColumns({**_build_contact_columns(), **affiliation_columns})
        .withColumnsRenamed(_SHEET_COLUMN_ALIASES)
        .drop("authors")
    )


def explode_authors(
    papers: DataFrame, *fields: str, **extra_arrays: Column
) -> DataFrame:
    """Return one row per author entry, with a 1-based ``author_pos`` and the given author fields.

    Each of ``extra_arrays`` holds one value per author and becomes an additional column.
    """
    arrays = {**{field: author_values(field) for field in fields}, **extra_arrays}
    entries = F.arrays_zip(*(values.alias(name) for name, values in arrays.items()))
    exploded = explode_author_values(papers, entries, "entry")
    return exploded.select("*", (F.col("at") + 1).alias("author_pos"), "entry.*").drop(
        "at", "entry"
    )


def explode_author_addresses(papers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per paper and distinct author email ``address``, with the given columns."""
    return explode_author_values(papers, distinct_emails(), "address").select(
        *columns, "address"
    )


def explode_author_values(papers: DataFrame, values: Column, name: str) -> DataFrame:
    """Explode an array derived from ``authors``, adding its index as ``at`` and dropping ``authors``.

    Passing the expression directly to ``explode`` would make Spark read every author field, so it
    is projected first. The outer explode avoids an inferred filter that would evaluate the
    expression two more times.
    """
    projected = papers.withColumn("_values", values).drop("authors")
    exploded = projected.select("*", F.posexplode_outer("_values").alias("at", name))
    return exploded.where(F.isnotnull("at")).drop("_values")


def build_authorships(papers: DataFrame) -> DataFrame:
    """Return one row per paper and author, numbered in author list order."""
    return explode_authors(
        papers.withColumn("n_authors", author_count()),
        "country",
        full_name=full_names(),
        name_affiliation=names_with_affiliations(),
        email=author_values("email_address"),
    ).select(
        "paper_key",
        "author_pos",
        "full_name",
        "name_affiliation",
        "email",
        "country",
        (F.col("author_pos") == 1).alias("is_lead"),
        "n_authors",
    )


def _build_contact_columns() -> dict[str, Column]:
    return {
        "author": joined(full_names()),
        "email": joined(author_values("email_address")),
    }
