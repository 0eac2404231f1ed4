"""Resolve the spelling variants of each institution to one canonical display name.

Spellings are first normalized to standard tokens, with organizational units and any trailing
country removed. The remaining variants are resolved using author email domains as a blocking key:
a name is merged with the majority name of its own majority domain if the two are similar. Campuses
with similar names have different domains and stay separate. Each name is compared with at most one
candidate, which avoids an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import distinct_countries
from colophon.functions.institutions import institution_parts, split_institutions
from colophon.functions.text import (
    normalize_distinct,
    extract_email_domain,
    null_if_empty,
    trim_and_lower,
    trimmed,
)
from colophon.graph.components import with_connected_components
from colophon.operators.papers import explode_authors, explode_author_values
from colophon.scaling.joins import null_safe_join, matched
from colophon.storage.scratch import materialize

_MAX_EDIT_DISTANCE = 2


def canonicalize_affiliations(papers: DataFrame) -> DataFrame:
    """Return each raw affiliation with its ``canonical_name`` and mention and institution counts.

    Each institution uses its most frequent spelling, preferring those that have no unit or country
    and are not all uppercase. Multiple institutions are deduplicated and joined with ``; `` in
    their original order.
    """
    affiliation_counts = (
        explode_authors(papers, "affiliation", "email_address")
        .where(trim_and_lower("affiliation").isNotNull())
        .groupBy("affiliation", extract_email_domain("email_address").alias("domain"))
        .agg(F.count("*").alias("n"))
    )
    mentions = materialize(
        affiliation_counts.select(
            "*",
            F.posexplode_outer(split_institutions("affiliation")).alias(
                "at", "spelling"
            ),
        )
    ).withColumn("spelling", F.coalesce("spelling", trimmed("affiliation")))
    spelling_positions = mentions.groupBy("affiliation", "at", "spelling").agg(
        F.sum("n").alias("n_mentions")
    )
    display_names = F.array_distinct(
        F.sort_array(F.collect_list(F.struct("at", "printed"))).printed
    )
    return (
        null_safe_join(
            spelling_positions, _select_display_names(mentions, papers), ["spelling"]
        )
        .groupBy("affiliation")
        .agg(
            F.array_join(display_names, "; ").alias("canonical_name"),
            F.max("n_mentions").alias("n_mentions"),
            F.size(display_names).alias("n_institutions"),
        )
    )


def _select_display_names(mentions: DataFrame, papers: DataFrame) -> DataFrame:
    """Map each single-institution ``spelling`` to its display name, ``printed``."""
    spellings = materialize(_standardize_names(mentions, papers))
    edges = _build_variant_edges(
        null_safe_join(mentions, spellings.select("spelling", "name"), ["spelling"])
    )
    clustered = with_connected_components(spellings, "name", edges)
    is_uppercase = F.col("spelling") == F.upper("spelling")
    sort_key = F.struct("has_extras", is_uppercase, -F.col("n_mentions"), "spelling")
    display_names = clustered.groupBy("component").agg(
        F.min(sort_key).spelling.alias("printed")
    )
    return null_safe_join(clustered, display_names, ["component"]).select(
        "spelling", "printed"
    )


def _standardize_names(mentions: DataFrame, papers: DataFrame) -> DataFrame:
    """Return each spelling with its standardized ``name``; ``has_extras`` flags additional text."""
    spellings = mentions.groupBy("spelling").agg(F.sum("n").alias("n_mentions"))
    part_cols = {
        "parts": institution_parts(F.coalesce("without_country", "spelling")),
        "opening": institution_parts(F.substring_index("spelling", ",", 1)),
    }
    name = F.coalesce(null_if_empty(F.array_join("parts", ",")), "spelling")
    starts_with_unit = ~F.equal_null(F.get("opening", 0), F.get("parts", 0))
    has_extras = (
        starts_with_unit
        | F.isnotnull("without_country")
        | F.col("spelling").contains(":")
    )
    return (
        spellings.join(_strip_country_suffixes(spellings, papers), "spelling", "left")
        .withColumns(part_cols)
        .select(*spellings.columns, name.alias("name"), has_extras.alias("has_extras"))
    )


def _strip_country_suffixes(spellings: DataFrame, papers: DataFrame) -> DataFrame:
    """Return spellings that end in a country stated by any author, with the text before it.

    Country names can contain commas, so every comma is tried as a split point.
    """
    segments = F.split(F.regexp_extract("spelling", r"\A[^:]*", 0), ",")
    prefix = F.array_join(F.slice("pieces", 1, F.col("cut")), ",")
    suffix = F.array_join(F.slice("pieces", F.col("cut") + 1, F.size("pieces")), ",")
    candidate_splits = (
        spellings.withColumn("pieces", segments)
        .select("*", F.posexplode("pieces").alias("cut", "piece"))
        .where(F.col("cut") > 0)
        .select(
            "spelling", prefix.alias("before"), trim_and_lower(suffix).alias("country")
        )
    )
    countries = explode_author_values(
        papers, normalize_distinct(distinct_countries()), "country"
    )
    shortest_prefix = F.min("before").alias("without_country")
    return (
        matched(candidate_splits, countries, ["country"])
        .groupBy("spelling")
        .agg(shortest_prefix)
    )


def _build_variant_edges(mentions: DataFrame) -> DataFrame:
    """Build edges from each email domain's majority name to similar names mostly used with it."""
    counts = (
        mentions.dropna(subset="domain")
        .groupBy("name", "domain")
        .agg(F.sum("n").alias("n"))
    )
    majority_domains = _get_majority_values(counts, "name", "domain").withColumnRenamed(
        "name", "b"
    )
    majority_names = _get_majority_values(counts, "domain", "name").withColumnRenamed(
        "name", "a"
    )
    a, b = (F.substring_index(col_name, ",", 1) for col_name in "ab")
    is_within_edit_distance = F.levenshtein("a", "b", _MAX_EDIT_DISTANCE) >= 0
    is_similar = (
        (a == b) | (_initials(a) == b) | (_initials(b) == a) | is_within_edit_distance
    )
    candidate_pairs = null_safe_join(
        majority_domains, majority_names, ["domain"]
    ).where(F.col("a") != F.col("b"))
    return candidate_pairs.where(is_similar).select("a", "b")


def _get_majority_values(counts: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the value with more than half of each key's mentions, dropping keys without one."""
    majority_value = F.when(2 * F.max("n") > F.sum("n"), F.max_by(value_col, "n"))
    return counts.groupBy(key_col).agg(majority_value.alias(value_col)).dropna()


def _initials(name: Column) -> Column:
    return F.regexp_replace(name, r"(\S)\S* ?", "$1")
