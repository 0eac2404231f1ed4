"""Normalize whitespace, email addresses and accents so manually entered text can be compared."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the four ASCII separators U+001C to U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Patterns for runs of whitespace and non-whitespace. Java matches the named Unicode property
# much faster than an explicit character class.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
TOKEN_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"

# Spark has no SQL function for Unicode normalization, but it bundles ICU for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def rtrim_whitespace(text: Column | str) -> Column:
    """Strip trailing whitespace."""
    return F.rtrim(text, F.lit(WHITESPACE_CHARS))


def single_spaced(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, WHITESPACE_PATTERN, " "))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def trim_and_lower(text: Column | str) -> Column:
    """Trim and lower-case the text, returning null if the result is empty."""
    return null_if_empty(F.lower(trimmed(text)))


def normalize_distinct(texts: Column | str) -> Column:
    """Trim, lower-case and deduplicate an array of strings, dropping null and empty values."""
    normalized = F.transform(texts, lambda text: F.lower(trimmed(text)))
    return F.array_except(normalized, F.lit(["", None]))


def normalize_email(email: Column | str) -> Column:
    """Normalize an email address for comparison, returning null if it is blank."""
    return trim_and_lower(email)


def extract_email_domain(email: Column | str) -> Column:
    """Extract the domain of the first address in ``email``, or null if there is none."""
    return null_if_empty(F.regexp_extract(F.lower(email), r"@([\p{L}\p{N}.-]+)", 1))


def parent_domain(domain: Column | str) -> Column:
    """Drop the domain's first label, often leaving a country suffix; null if nothing remains."""
    return null_if_empty(F.regexp_extract(domain, r"\.(.+)", 1))


def words(text: Column | str) -> Column:
    """Tokenize the text into lower-case alphanumeric words with accents removed.

    Null input yields an empty array. Spark treats ``java_method`` as non-deterministic, so project
    the result to a column before joining or aggregating on it.
    """
    text = F.coalesce(text, F.lit(""))
    decomposed = F.java_method(
        F.lit(_NORMALIZER_CLASS), F.lit("decompose"), text, F.lit(True)
    )
    is_ascii = F.octet_length(text) == F.length(text)
    normalized = F.lower(
        F.when(is_ascii, text).otherwise(F.regexp_replace(decomposed, r"\p{M}+", ""))
    )
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def folded(text: Column | str) -> Column:
    """Fold case and accents by joining the text's ``words`` with spaces; empty if there are none."""
    return F.array_join(words(text), " ")


def concat_distinct(value: Column | str, separator: str) -> Column:
    """Aggregate a group's distinct values into a delimited string, sorted by code point."""
    return F.array_join(F.sort_array(F.collect_set(value)), separator)
