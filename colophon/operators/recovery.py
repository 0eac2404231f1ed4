"""Fallback and fuzzy matching for records that the exact title join leaves unmatched."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import distinct_emails
from colophon.functions.cells import null_if_missing
from colophon.functions.labels import first_matching_label
from colophon.functions.rights import MACRO_START, extract_contact_email
from colophon.functions.text import normalize_email, folded, rtrim_whitespace, words
from colophon.functions.tracking import extract_paper_number, parse_paper_number
from colophon.operators.papers import explode_author_addresses
from colophon.operators.screening import with_preambles
from colophon.operators.similarity import jaccard_join, edit_distance_join
from colophon.operators.titles import (
    TITLE_KEY,
    clean_responses,
    find_orphan_registrations,
    clean_rights_records,
    with_title_key,
)
from colophon.scaling.joins import null_safe_join, unmatched
from colophon.storage.scratch import materialize


def suggest_papers(
    registrations: DataFrame, papers: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Suggest a paper for each orphan registration.

    Matches on normalized ``title`` first, then falls back to paper ``number`` and submitter email.
    """
    match_summary = F.struct(
        F.count("*").alias("n_candidates"), F.min("paper_key").alias("paper_key")
    )
    by_title = (
        papers.select("conf_id", "paper_key", folded("paper_title").alias("folded"))
        .where(F.col("folded") != "")
        .groupBy("conf_id", "folded")
        .agg(match_summary.alias("by_title"))
    )
    numbered = with_preambles(papers, tracks).withColumn(
        "number", extract_paper_number("event_tracking_number", "preamble")
    )
    by_number = (
        explode_author_addresses(
            numbered.where(F.isnotnull("number")), "conf_id", "paper_key", "number"
        )
        .groupBy("conf_id", "number", "address")
        .agg(match_summary.alias("by_number"))
    )
    orphan_keys = find_orphan_registrations(registrations, papers).select(
        "reg_id",
        "conf_id",
        folded("p_title").alias("folded"),
        parse_paper_number("p_id").alias("number"),
        normalize_email("username").alias("address"),
    )
    matches = null_safe_join(orphan_keys, by_title, ["conf_id", "folded"], "left")
    matches = null_safe_join(
        matches, by_number, ["conf_id", "number", "address"], "left"
    )
    rule = first_matching_label(
        {
            "title": F.isnotnull("by_title"),
            "number": F.isnotnull("by_number"),
            "none": F.lit(True),
        }
    )
    best_match = F.coalesce("by_title", "by_number")
    return matches.select(
        "reg_id",
        "conf_id",
        rule.alias("rule"),
        F.zeroifnull(best_match.n_candidates).alias("n_candidates"),
        best_match.paper_key.alias("paper_key"),
    )


def find_nearest_titles(
    registrations: DataFrame, papers: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Find the nearest paper in the same conference for each unmatched registration title.

    Uses case-insensitive edit distance, up to ``max_edits``.
    """
    accepted_titles = materialize(
        with_title_key(papers)
        .where(F.isnotnull("p_title"))
        .groupBy(*TITLE_KEY)
        .agg(F.min("paper_key").alias("id"))
    )
    registration_titles = (
        clean_responses(registrations)
        .where(F.isnotnull("p_title"))
        .groupBy(*TITLE_KEY)
        .agg(F.min("reg_id").alias("id"), F.count("*").alias("n_registrations"))
    )
    orphan_titles = materialize(
        unmatched(registration_titles, accepted_titles, TITLE_KEY, unique=True)
    )
    sides = (
        side.withColumn("text", F.lower("p_title"))
        for side in (orphan_titles, accepted_titles)
    )
    nearest = (
        edit_distance_join(*sides, ["conf_id"], max_edits)
        .groupBy(F.col("left_id").alias("id"))
        .agg(
            F.min(F.struct("distance", F.col("right_id").alias("paper_key"))).alias(
                "nearest"
            )
        )
        .select("id", "nearest.*")
    )
    return (
        null_safe_join(
            nearest, papers.select("paper_key", "paper_title"), ["paper_key"]
        )
        .join(orphan_titles, "id")
        .select(*TITLE_KEY, "paper_key", "paper_title", "distance", "n_registrations")
    )


def find_misfiled_registrations(
    registrations: DataFrame,
    papers: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    min_words: int = 5,
) -> DataFrame:
    """Match orphan registrations to papers in other conferences by Jaccard similarity of titles.

    Titles are deduplicated before comparison, and only the reported pairs are expanded back to
    individual registrations and papers.
    """

    def with_word_sets(df: DataFrame, key: str) -> DataFrame:
        word_set = F.sort_array(F.array_distinct(words("p_title"))).alias("words")
        return materialize(
            df.select(key, "conf_id", word_set)
            .where(F.size("words") >= min_words)
            .withColumn("id", F.unhex(F.sha1(F.array_join("words", " "))))
        )

    orphan_words = with_word_sets(
        find_orphan_registrations(registrations, papers), "reg_id"
    )
    paper_words = with_word_sets(with_title_key(papers), "paper_key")
    pairs = jaccard_join(
        *(s.select("id", "words").distinct() for s in (orphan_words, paper_words)),
        threshold
    )
    orphan_ids = orphan_words.select("id", "conf_id", "reg_id").toDF(
        "left_id", "conf_id", "reg_id"
    )
    paper_ids = paper_words.select("id", "conf_id", "paper_key").toDF(
        "right_id", "paper_conf_id", "paper_key"
    )
    pairs = null_safe_join(pairs, orphan_ids.drop("reg_id").distinct(), ["left_id"])
    pairs = null_safe_join(pairs, paper_ids.drop("paper_key").distinct(), ["right_id"])
    pairs = pairs.where(F.col("conf_id") != F.col("paper_conf_id"))
    pairs = null_safe_join(pairs, orphan_ids, ["left_id", "conf_id"])
    pairs = null_safe_join(pairs, paper_ids, ["right_id", "paper_conf_id"])
    return pairs.select("reg_id", "paper_key", "paper_conf_id", "similarity")


def suggest_dois(papers: DataFrame, rights: DataFrame) -> DataFrame:
    """Suggest an unmatched rights record for each paper that has none.

    Candidates match on normalized ``title`` or, failing that, on an author's email as their
    ``contact``. The lowest ``rights_id`` is chosen. Records matched by title are excluded from
    contact matching. If a contact matches papers with different titles, its record is suggested
    for none of them, and their rule is ``ambiguous`` unless another contact resolves the match.
    """
    records = clean_rights_records(rights).withColumn(
        "contact", extract_contact_email("email")
    )
    keyed_papers = with_title_key(papers).select(
        "paper_key", *TITLE_KEY, distinct_emails().alias("contact")
    )
    unmatched_records = unmatched(
        records, keyed_papers.dropna(subset="p_title"), TITLE_KEY
    )
    unmatched_records = materialize(
        unmatched_records.select(
            "conf_id", "rights_id", "doi", "contact", folded("p_title").alias("title")
        )
    )
    unmatched_papers = unmatched(
        keyed_papers, records.dropna(subset="p_title"), TITLE_KEY
    )
    unmatched_papers = materialize(
        unmatched_papers.withColumn("title", folded("p_title"))
    )

    def aggregate_candidates(records: DataFrame, key: str) -> DataFrame:
        first_record = F.min(F.struct("rights_id", "doi")).alias("first")
        summary = F.struct(F.count("*").alias("n"), first_record)
        return (
            records.where(F.col(key) != "")
            .groupBy("conf_id", key)
            .agg(summary.alias("offer"))
        )

    title_keys = ["conf_id", "title"]
    contact_keys = ["conf_id", "contact"]
    title_matches = null_safe_join(
        unmatched_papers,
        aggregate_candidates(unmatched_records, "title"),
        title_keys,
        "left",
    )
    remaining_records = unmatched(
        unmatched_records, unmatched_papers.where(F.col("title") != ""), title_keys
    )
    # Papers with the same title count as duplicates; each untitled paper is treated as distinct.
    dedup_key = F.struct(
        "title", F.when(F.col("title") == "", F.col("paper_key")).alias("key")
    )
    contacts = title_matches.where(F.isnull("offer")).select(
        "paper_key",
        "conf_id",
        dedup_key.alias("identity"),
        F.explode("contact").alias("contact"),
    )
    contact_matches = materialize(
        null_safe_join(
            contacts, aggregate_candidates(remaining_records, "contact"), contact_keys
        )
    )
    uniqueness_flags = contact_matches.groupBy(contact_keys).agg(
        (F.min("identity") == F.max("identity")).alias("sole")
    )
    first_unambiguous = F.min(F.when(F.col("sole"), F.col("offer.first"))).alias(
        "first"
    )
    fallback = F.struct(F.sum("offer.n").alias("n"), first_unambiguous).alias(
        "fallback"
    )
    fallbacks = (
        null_safe_join(contact_matches, uniqueness_flags, contact_keys)
        .groupBy("paper_key")
        .agg(fallback)
    )
    rules = {
        "title": F.isnotnull("offer"),
        "contact": F.isnotnull("fallback.first"),
        "ambiguous": F.isnotnull("fallback"),
        "none": F.lit(True),
    }
    best_match = F.coalesce("offer", "fallback")
    return title_matches.join(fallbacks, "paper_key", "left").select(
        "paper_key",
        "conf_id",
        first_matching_label(rules).alias("rule"),
        F.zeroifnull(best_match.n).alias("n_candidates"),
        best_match.first.rights_id.alias("rights_id"),
        best_match.first.doi.alias("doi"),
    )


def match_dois_by_title_prefix(papers: DataFrame, rights: DataFrame) -> DataFrame:
    """Match each paper whose title has a backslash to rights records that start with that title.

    The prefix match is implemented as an equi-join: each record emits one prefix per distinct
    length of the paper titles that share its conference and its text before the first backslash.
    """
    macro_papers = papers.where(F.col("paper_title").contains(MACRO_START)).select(
        "paper_key", "conf_id", rtrim_whitespace("paper_title").alias("opening")
    )
    lengths = macro_papers.select(
        "conf_id", _title_prefix("opening"), F.length("opening").alias("length")
    )
    records = rights.where(F.col("title").contains(MACRO_START)).select(
        "*", _title_prefix("title")
    )
    by_prefix = (
        null_safe_join(records, lengths.distinct(), ["conf_id", "stem"])
        .where(F.length("title") >= F.col("length"))
        .groupBy("conf_id", F.left("title", "length").alias("opening"))
        .agg(
            F.count("*").alias("n_candidates"),
            F.min("rights_id").alias("rights_id"),
            F.min_by(null_if_missing("doi"), "rights_id").alias("doi"),
        )
    )
    matches = null_safe_join(macro_papers, by_prefix, ["conf_id", "opening"], "left")
    return matches.drop("opening").fillna(0, ["n_candidates"])


def _title_prefix(title: str) -> Column:
    return F.substring_index(title, MACRO_START, 1).alias("stem")
