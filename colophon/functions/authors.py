"""Column expressions for a paper's nested ``authors`` column.

If a paper has multiple author blocks, only the last is used. Each expression selects the fields
it needs before applying a lambda, so Spark can prune the other nested fields from the Parquet scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.text import normalize_distinct

LIST_SEPARATOR = ";"
AFFILIATION_SEPARATOR = ":"

# Sentinel value that the submission system writes for a missing country.
NO_COUNTRY = "None"


def author_values(field: str) -> Column:
    """Return ``field`` for each author, preserving order and nulls; empty if there are no authors."""
    return F.expr(f"coalesce(try_element_at(authors, -1).author.{field}, array())")


def author_count() -> Column:
    """Return the number of authors."""
    return F.size(author_values("last_name"))


def lead_author_value(field: str) -> Column:
    """Return ``field`` for the lead author: the first one listed, regardless of other fields."""
    return F.get(author_values(field), 0)


def coauthor_values(field: str) -> Column:
    """Return ``field`` for every author except the lead."""
    values = author_values(field)
    return F.slice(values, 2, F.size(values))


def full_names() -> Column:
    """Return each author's first, middle and last name joined by spaces, skipping null parts."""
    parts = [
        author_values(f"{part}_name").alias(part)
        for part in ("first", "middle", "last")
    ]
    return F.transform(
        F.arrays_zip(*parts),
        lambda name: F.concat_ws(" ", name.first, name.middle, name.last),
    )


def names_with_affiliations() -> Column:
    """Return an unescaped ``name:affiliation`` per author, or null where the affiliation is null."""
    return F.zip_with(
        full_names(),
        author_values("affiliation"),
        lambda name, affiliation: F.concat(
            name, F.lit(AFFILIATION_SEPARATOR), affiliation
        ),
    )


def distinct_countries() -> Column:
    """Return the authors' distinct countries, sorted and excluding missing values."""
    return F.sort_array(
        F.array_except(author_values("country"), F.lit([NO_COUNTRY, None]))
    )


def distinct_emails() -> Column:
    """Return the authors' normalized, deduplicated email addresses."""
    return normalize_distinct(author_values("email_address"))


def stated_country(country: Column | str) -> Column:
    """Return the country, replacing the ``NO_COUNTRY`` sentinel with null."""
    return F.nullif(country, F.lit(NO_COUNTRY))


def joined(values: Column) -> Column:
    """Join an array into a delimited string, keeping duplicates so a paper's lists stay aligned."""
    return F.array_join(values, LIST_SEPARATOR)


def first_position(values: Column, target: str | bool) -> Column:
    """Return the 1-based index of the first occurrence of ``target``, or null if not found."""
    return F.nullifzero(F.array_position(values, target)).cast("int")
