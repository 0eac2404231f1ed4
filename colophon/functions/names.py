"""Parse attendee names from the registration form's free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.text import single_spaced

# Honorifics, degrees and suffixes to strip from names.
_TITLES = "Dr Jr Mr Mrs Ms Mx MSc PhD Ph\\.D Prof Professor Sr".split()

# Placeholders that registrants enter when the attendee is not yet known.
_PLACEHOLDER_NAMES = [
    "nobody",
    "none",
    "tba",
    "tbc",
    "tbd",
    "to be announced",
    "to be decided",
    "unknown",
]

# Particles that may precede the main word of a family name.
_PARTICLES = "al bin da das de del della den der di do dos du el la le st ten ter van von".split()

_FAMILY_NAME_PATTERN = rf"(?iU)\A(?:(?:{'|'.join(_PARTICLES)})\.? )*\S+\z"
_REMARK_PATTERN = r"\([^()]*+\)|\[[^\[\]]*+]|<[^<>]*+>"
_TITLE_PATTERN = rf"(?iU)(?<![\w'’-])(?:{'|'.join(_TITLES)})(?![\w'’-])\.?"
_PERSON_SEPARATOR_PATTERN = r"(?iU)[;&/+|\r\n]|\sand\s"
_NAME_PATTERN = rf"(?i)\A(?!(?:{'|'.join(_PLACEHOLDER_NAMES)})\z).*\p{{L}}"


def split_name_phrases(text: Column | str) -> Column:
    """Split text into phrases on unambiguous person separators, then split each phrase on commas.

    Titles and bracketed remarks are removed.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(text, _REMARK_PATTERN, " "), _TITLE_PATTERN, " "
    )
    return F.transform(F.split(cleaned, _PERSON_SEPARATOR_PATTERN), _split_name_parts)


def candidate_name_parses(parts: Column) -> Column:
    """Return two parses of a phrase's ``names``: one person per part, and ``Cole, Ann`` pairs.

    ``is_usual`` marks the second parse if every pair starts with what looks like a bare family
    name, and the first parse otherwise.
    """
    family_names = F.filter(parts, lambda _, index: index % 2 == 0)
    given_names = F.filter(parts, lambda _, index: index % 2 == 1)
    has_even_size = F.size(parts) % 2 == 0
    reordered = F.zip_with(
        given_names, family_names, lambda given, family: F.concat_ws(" ", given, family)
    )
    is_inverted = has_even_size & F.forall(
        family_names, lambda family: family.rlike(_FAMILY_NAME_PATTERN)
    )
    parses = (parts, ~is_inverted), (F.when(has_even_size, reordered), is_inverted)
    return F.array(
        *(
            F.struct(names.alias("names"), is_usual.alias("is_usual"))
            for names, is_usual in parses
        )
    )


def name_variants(name: Column | str) -> Column:
    """Return a folded name plus its variants with given-name initials or without middle names."""
    parts = (
        F.regexp_extract(name, r"\A(\S* )?(.* )?(\S*)\z", group) for group in (1, 2, 3)
    )
    first, middle, last = parts
    variants = (
        F.concat(first_variant, middle_variant, last)
        for first_variant in (first, _initials(first))
        for middle_variant in (middle, _initials(middle), F.lit(""))
    )
    return F.array_distinct(F.array(*variants))


def _split_name_parts(phrase: Column) -> Column:
    parts = F.transform(F.split(phrase, ","), single_spaced)
    return F.filter(parts, lambda part: part.rlike(_NAME_PATTERN))


def _initials(words: Column) -> Column:
    return F.regexp_replace(words, r"(\S)\S*", "$1")
