"""Extract values from the composite fields of the publisher's rights export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.authors import AFFILIATION_SEPARATOR, LIST_SEPARATOR
from colophon.functions.cells import null_if_missing
from colophon.functions.text import (
    TOKEN_PATTERN,
    null_if_empty,
    rtrim_whitespace,
    trimmed,
)

# The export appends typesetting macros to each title, followed by link captions.
MACRO_START = "\\"
LINK_CAPTIONS = "full strip notes"

# Marker that follows the paper type in the rights field once the form is signed.
SIGNED_MARKER = "pdf"

_SIGNING_DATE_PATTERN = (
    rf"(?s)\A(?>.*?{SIGNED_MARKER}) (\d\d-[A-Z][a-z][a-z]-(?!0000)\d{{4}})"
)
_PRINTED_DOI_PATTERN = r"(?s)\A(?>.*?\\pubDOI\{)([^}]*+)\}"
_VALID_DOI_PATTERN = rf"\A10\.[0-9]{{4,9}}/{TOKEN_PATTERN}\z"


def clean_title(title: Column | str) -> Column:
    """Strip appended macros and link captions from a title; null if the value is missing.

    A title that itself contains a backslash is also truncated there and will not match any paper.
    """
    before_macros = F.substring_index(null_if_missing(title), MACRO_START, 1)
    return rtrim_whitespace(F.substring_index(before_macros, LINK_CAPTIONS, 1))


def extract_paper_type(rights_granted: Column | str) -> Column:
    """Extract the paper type from the start of the rights field."""
    return rtrim_whitespace(
        F.substring_index(null_if_missing(rights_granted), SIGNED_MARKER, 1)
    )


def signed_on(rights_granted: Column | str) -> Column:
    """Return the date the rights form was signed, or null if it is missing or invalid."""
    return F.try_to_date(
        F.regexp_extract(rights_granted, _SIGNING_DATE_PATTERN, 1), "dd-MMM-yyyy"
    )


def extract_contact_email(email: Column | str) -> Column:
    """Extract and lower-case the leading email address, dropping any free text after it."""
    return null_if_empty(
        F.lower(F.regexp_extract(null_if_missing(email), TOKEN_PATTERN, 0))
    )


def extract_author_names(author: Column | str) -> Column:
    """Extract the names from a ``name:affiliation;...`` field.

    Segments without a colon are skipped: they continue an affiliation that contains a semicolon.
    """
    segments = F.split(F.coalesce(author, F.lit("")), LIST_SEPARATOR)
    return F.transform(
        F.filter(segments, lambda segment: segment.contains(AFFILIATION_SEPARATOR)),
        lambda segment: F.substring_index(segment, AFFILIATION_SEPARATOR, 1),
    )


def normalize_doi(doi: Column | str) -> Column:
    """Trim and lower-case a DOI and strip its resolver URL; null if the value is missing."""
    return F.regexp_replace(
        F.lower(trimmed(null_if_missing(doi))), r"\Ahttps?://[^/]+/", ""
    )


def is_well_formed_doi(normalized_doi: Column | str) -> Column:
    """Return whether a normalized DOI matches ``10.<registrant>/<suffix>``."""
    return F.regexp_like(normalized_doi, F.lit(_VALID_DOI_PATTERN))


def extract_printed_doi(title: Column | str) -> Column:
    """Extract the DOI printed on the paper from the title's ``pubDOI`` macro; null if absent."""
    return F.lower(
        trimmed(F.get(F.regexp_extract_all(title, F.lit(_PRINTED_DOI_PATTERN), 1), 0))
    )
