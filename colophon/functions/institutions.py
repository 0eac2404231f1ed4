"""Normalize affiliations into comparable institution names."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.text import folded, trimmed

# Regex for a term's case- and accent-folded variants -> its canonical form.
_CANONICAL_TERMS = {
    r"uni|univ|universit(?:y|e|at|a|eit|et)|universidade?": "university",
    r"inst|institut[eo]?|istituto": "institute",
    r"labs?|laborator(?:y|ies)": "laboratory",
    r"ctr|centre": "center",
    r"natl": "national",
    r"research (?:and )?(?:design|development)|r and d": "r d",
    r"(?:institute of )?tech\z|institute of technology": "institute technology",
}

# Articles, conjunctions and legal suffixes, which do not help distinguish institutions.
_STOP_WORDS = (
    "and at de del der di for fur of the ag corp corporation gmbh inc llc ltd".split()
)

# Prefixes and suffixes that identify a subunit of an institution.
_SUBUNIT_PATTERN = r"\A(?:chair|department|dept|division|faculty|school)\b|\b(?:department|dept|group|team)\z"


def split_institutions(affiliation: Column | str) -> Column:
    """Split an affiliation on semicolons into trimmed, non-empty institution names."""
    return F.array_remove(F.transform(F.split(affiliation, ";"), trimmed), "")


def institution_parts(institution: Column | str) -> Column:
    """Split an institution name on commas, colons and parentheses, and normalize each part.

    Subunits are dropped unless every part is a subunit. Both
    ``Dept. of Physics, Univ. of Oz`` and ``UNIVERSITY OF OZ`` yield ``university oz``.
    """
    raw_parts = F.split(institution, r"[,:()]")
    parts = F.array_remove(F.transform(raw_parts, _normalize_part), "")
    # Bind the parts to a lambda argument so they are evaluated once rather than three times.
    return F.transform(F.array(parts), _drop_subunits)[0]


def _drop_subunits(parts: Column) -> Column:
    main_parts = F.filter(parts, lambda part: ~part.rlike(_SUBUNIT_PATTERN))
    return F.when(F.size(main_parts) > 0, main_parts).otherwise(parts)


def _normalize_part(piece: Column) -> Column:
    canonical = reduce(
        lambda text, term: F.regexp_replace(text, rf"\b(?:{term[0]})\b", term[1]),
        _CANONICAL_TERMS.items(),
        folded(piece),
    )
    return F.trim(
        F.regexp_replace(canonical, rf"\b(?:{'|'.join(_STOP_WORDS)})(?: |\z)", "")
    )
