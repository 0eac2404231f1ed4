"""Parse paper numbers from the submission system and the registration form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.text import null_if_empty, trimmed


def has_preamble(tracking_number: Column | str, preamble: Column | str) -> Column:
    """Return whether the tracking number contains the literal, non-empty preamble. Never null."""
    return F.coalesce(
        F.contains(tracking_number, null_if_empty(preamble)), F.lit(False)
    )


def extract_paper_number(
    tracking_number: Column | str, preamble: Column | str
) -> Column:
    """Extract the 32-bit integer after the literal preamble (7 in ``conf-p007``), or null."""
    return _extract_int(
        F.split_part(tracking_number, preamble, F.lit(2)), r"\A[+-]?[0-9]+\z"
    )


def parse_paper_number(text: Column | str) -> Column:
    """Parse a user-entered paper number; null unless the trimmed text is all digits."""
    return _extract_int(text, r"\A[0-9]+\z")


def parse_page_number(text: Column | str) -> Column:
    """Parse a positive page number using ``parse_paper_number``; null if zero or invalid."""
    return F.nullifzero(parse_paper_number(text))


def _extract_int(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(trimmed(text), pattern, 0).try_cast("int")
