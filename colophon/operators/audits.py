"""Data quality checks that flag invalid records before the proceedings are printed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import (
    AFFILIATION_SEPARATOR,
    LIST_SEPARATOR,
    author_values,
    distinct_emails,
    first_position,
    full_names,
    lead_author_value,
)
from colophon.functions.cells import to_utc_date
from colophon.functions.labels import all_matching_labels, first_matching_label
from colophon.functions.rights import (
    normalize_doi,
    extract_contact_email,
    is_well_formed_doi,
    extract_author_names,
    extract_printed_doi,
    signed_on,
)
from colophon.functions.status import fill_not_available
from colophon.functions.text import normalize_email, folded, words
from colophon.functions.tracking import parse_page_number
from colophon.operators.papers import explode_authors, explode_author_values
from colophon.operators.titles import (
    TITLE_KEY,
    clean_responses,
    get_responses_with_attendee,
    clean_rights_records,
    with_title_key,
)
from colophon.scaling.joins import null_safe_join, union_by_name
from colophon.scaling.ordering import with_previous_maximum
from colophon.storage.scratch import materialize

# Characters reserved by the publisher's list syntax, per exported field.
_DELIMITERS = {
    "name": LIST_SEPARATOR + AFFILIATION_SEPARATOR,
    "affiliation": LIST_SEPARATOR + AFFILIATION_SEPARATOR,
    "email": LIST_SEPARATOR,
}


def pending_rights_forms(rights: DataFrame, conferences: DataFrame) -> DataFrame:
    """Return rights forms that are ``unsigned`` or were signed ``late``, with a contact email."""
    deadlines = conferences.select("conf_id", to_utc_date("deadline").alias("due"))
    state = first_matching_label(
        {"unsigned": F.isnull("signed_on"), "late": F.col("days_late") > 0}
    )
    forms = clean_rights_records(rights).withColumns(
        {
            "contact": extract_contact_email("email"),
            "signed_on": signed_on("rights_granted"),
        }
    )
    return (
        null_safe_join(forms, deadlines, ["conf_id"], "left")
        .withColumn("days_late", F.datediff("signed_on", "due"))
        .withColumn("state", state)
        .where(F.isnotnull("state"))
        .select(
            "rights_id",
            "conf_id",
            "p_title",
            "contact",
            "state",
            "signed_on",
            "days_late",
        )
    )


def find_doi_problems(rights: DataFrame) -> DataFrame:
    """Return one row per rights record and DOI problem: missing, malformed, shared or misprinted."""
    records = clean_rights_records(rights).select(
        "rights_id",
        *TITLE_KEY,
        normalize_doi("doi").alias("bare_doi"),
        extract_printed_doi("title").alias("printed"),
    )
    is_well_formed = is_well_formed_doi("bare_doi")
    shared_dois = (
        records.select("bare_doi", *TITLE_KEY)
        .distinct()
        .groupBy("bare_doi")
        .agg(F.count("*").alias("n_holders"))
        .where(F.col("n_holders") > 1)
    )
    problems = all_matching_labels(
        {
            "missing": F.isnull("bare_doi"),
            "malformed": ~is_well_formed,
            "shared": is_well_formed & F.isnotnull("n_holders"),
            "misprinted": is_well_formed & (F.col("printed") != F.col("bare_doi")),
        }
    )
    return null_safe_join(records, shared_dois, ["bare_doi"], "left").select(
        "rights_id", F.explode(problems).alias("problem"), "conf_id", "bare_doi"
    )


def find_duplicate_titles(
    papers: DataFrame, rights: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return titles shared by multiple papers or rights records, with their join fan-out.

    Pair counts are computed by multiplying row counts, without running the joins.
    """
    title_occurrences = union_by_name(
        [
            with_title_key(papers).select(*TITLE_KEY, "tag"),
            clean_rights_records(rights).select(*TITLE_KEY, F.lit(1).alias("record")),
            clean_responses(registrations).select(*TITLE_KEY, F.lit(1).alias("answer")),
        ]
    )
    n_papers = F.col("n_papers")
    n_rights = F.col("n_rights")
    return (
        title_occurrences.where(F.isnotnull("p_title"))
        .groupBy(*TITLE_KEY)
        .agg(
            F.count("tag").alias("n_papers"),
            F.count_distinct("tag").alias("n_tags"),
            F.count("record").alias("n_rights"),
            F.count("answer").alias("n_registrations"),
        )
        .where((n_papers > 1) | (n_rights > 1))
        .withColumn("checklist_pairs", n_papers * n_rights)
        .withColumn("registration_pairs", n_papers * F.col("n_registrations"))
    )


def find_author_list_mismatches(rights: DataFrame, papers: DataFrame) -> DataFrame:
    """Return matched rights records and papers whose authors differ in ``names`` or ``order``."""
    rights_authors = (
        clean_rights_records(rights)
        .where(F.isnotnull("p_title"))
        .select(
            "rights_id",
            *TITLE_KEY,
            _normalize_names(extract_author_names("author")).alias("theirs"),
        )
    )
    paper_authors = with_title_key(papers).select(
        "paper_key", *TITLE_KEY, _normalize_names(full_names()).alias("ours")
    )
    n_only_rights = F.size(F.array_except("theirs", "ours"))
    n_only_paper = F.size(F.array_except("ours", "theirs"))
    return (
        null_safe_join(rights_authors, paper_authors, TITLE_KEY)
        .where(F.col("theirs") != F.col("ours"))
        .select(
            "rights_id",
            "paper_key",
            F.when(n_only_rights + n_only_paper > 0, "names")
            .otherwise("order")
            .alias("difference"),
            n_only_rights.alias("n_only_rights"),
            n_only_paper.alias("n_only_paper"),
        )
    )


def find_delimiter_conflicts(papers: DataFrame) -> DataFrame:
    """Return author values containing a publisher list delimiter, which cannot be escaped."""
    field_checks = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("field_value"),
            F.regexp_count(field, F.lit(f"[{delimiters}]")).alias("n_delimiters"),
        )
        for field, delimiters in _DELIMITERS.items()
    ]
    return (
        explode_authors(
            papers,
            "affiliation",
            name=full_names(),
            email=author_values("email_address"),
        )
        .select("paper_key", "author_pos", F.inline(F.array(*field_checks)))
        .where(F.col("n_delimiters") > 0)
    )


def find_lead_author_mismatches(papers: DataFrame) -> DataFrame:
    """Return papers whose first listed author is not the contact author or not first in sequence."""
    contact_flags = author_values("contact_author")
    emails = author_values("email_address")
    contact_pos = first_position(contact_flags, "Y")
    sequence_pos = first_position(author_values("sequence_no"), "1")
    is_lead_consistent = contact_pos.eqNullSafe(1) & sequence_pos.eqNullSafe(1)
    return papers.where((F.size(contact_flags) > 0) & ~is_lead_consistent).select(
        "paper_key",
        contact_pos.alias("contact_pos"),
        sequence_pos.alias("sequence_pos"),
        lead_author_value("email_address").alias("lead_email"),
        F.try_element_at(emails, contact_pos).alias("contact_email"),
        F.size(F.filter(contact_flags, lambda flag: flag == "Y")).alias("n_contacts"),
    )


def find_page_range_problems(papers: DataFrame, proofs: DataFrame) -> DataFrame:
    """Return paginated papers with a page range ``problem``, using the latest proof if there is one.

    A range may be ``unreadable`` or ``reversed``, or it may ``overlap`` or leave a ``gap`` after
    ``previous_end``, the highest page of the preceding valid ranges in its track's page order.
    """
    page_range = F.struct("start_page", "end_page")
    latest_proofs = proofs.groupBy("paper_key").agg(
        F.max_by(page_range, "proof_id").alias("proof")
    )
    current_pages = papers.join(latest_proofs, "paper_key", "left").withColumns(
        {
            col_name: F.coalesce("proof", page_range)[col_name]
            for col_name in ("start_page", "end_page")
        }
    )
    paginated = current_pages.dropna(
        how="all", subset=["start_page", "end_page"]
    ).select(
        "paper_key",
        "conf_id",
        "track_id",
        parse_page_number("start_page").alias("first_page"),
        parse_page_number("end_page").alias("last_page"),
    )
    first_page = F.col("first_page")
    last_page = F.col("last_page")
    with_valid_end = paginated.withColumn(
        "end", F.when(first_page <= last_page, last_page)
    )
    problem = first_matching_label(
        {
            "unreadable": first_page.isNull() | last_page.isNull(),
            "reversed": first_page > last_page,
            "overlap": first_page <= F.col("previous_end"),
            "gap": first_page - 1 > F.col("previous_end"),
        }
    )
    return (
        with_previous_maximum(
            with_valid_end, ["track_id"], ["first_page", "paper_key"], "end"
        )
        .select(*paginated.columns, "previous_end", problem.alias("problem"))
        .where(F.isnotnull("problem"))
    )


def repeat_publications(papers: DataFrame, conferences: DataFrame) -> DataFrame:
    """Return papers that share a normalized title and at least one author with an earlier paper.

    Papers are ordered by conference year, then deadline (both nulls last), then paper key.
    Each is reported once, against its earliest match: as a ``duplicate`` if that match is from the
    same conference, otherwise as ``republished``.
    """
    match_cols = (
        folded("paper_title").alias("folded"),
        distinct_emails().alias("addresses"),
    )
    titled_papers = papers.select("paper_key", "conf_id", *match_cols).where(
        F.col("folded") != ""
    )
    date_cols = ("edition_year", "deadline")
    sort_key = F.struct(
        *(
            part
            for date_col in date_cols
            for part in (F.isnull(date_col).alias(f"no_{date_col}"), date_col)
        ),
        F.col("paper_key").alias("first_paper_key"),
        F.col("conf_id").alias("first_conf_id"),
    )
    dated_papers = null_safe_join(
        titled_papers, conferences.select("conf_id", *date_cols), ["conf_id"], "left"
    )
    authorships = materialize(
        explode_author_values(dated_papers, F.col("addresses"), "address").select(
            "paper_key", "conf_id", "folded", "address", sort_key.alias("turn")
        )
    )
    first_publications = authorships.groupBy("folded", "address").agg(
        F.min("turn").alias("first"), F.count("*").alias("n")
    )
    is_same_conference = F.equal_null("conf_id", "first.first_conf_id")
    kind = (
        F.when(is_same_conference, "duplicate").otherwise("republished").alias("kind")
    )
    return (
        null_safe_join(
            authorships, first_publications.where(F.col("n") > 1), ["folded", "address"]
        )
        .where(F.col("turn") > F.col("first"))
        .groupBy("paper_key", "conf_id")
        .agg(F.min("first").alias("first"))
        .select(
            "paper_key", "conf_id", "first.first_paper_key", "first.first_conf_id", kind
        )
    )


def build_type_crosswalk(papers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Count how often each type spelling on the form matches each type in the tables of contents.

    Both sides are pre-aggregated by title and their counts multiplied, to avoid join fan-out.
    """

    def count_by_title_and_type(
        df: DataFrame, source_col: str, output_col: str
    ) -> DataFrame:
        return (
            df.where(F.isnotnull("p_title"))
            .groupBy(*TITLE_KEY, fill_not_available(source_col).alias(output_col))
            .agg(F.count("*").alias(f"n_{output_col}"))
        )

    pairs = null_safe_join(
        count_by_title_and_type(clean_responses(registrations), "p_type", "form_type"),
        count_by_title_and_type(with_title_key(papers), "paper_type", "paper_type"),
        TITLE_KEY,
    )
    counts = pairs.groupBy("form_type", "paper_type").agg(
        F.sum(F.col("n_form_type") * F.col("n_paper_type")).alias("n_pairs")
    )
    totals = counts.groupBy("form_type").agg(
        F.sum("n_pairs").alias("n_all"),
        F.min(F.struct(-F.col("n_pairs"), "paper_type")).paper_type.alias("usual"),
    )
    return null_safe_join(counts, totals, ["form_type"]).select(
        *counts.columns,
        (F.col("n_pairs") / F.col("n_all")).alias("share"),
        (F.col("paper_type") == F.col("usual")).alias("is_usual"),
    )


def match_registrants_to_authors(
    papers: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Match each registration's attendee and sender against the authors of its paper.

    Registrations without an attendee are skipped. An author counts as named if all tokens of their
    first and last name occur in the attendee field, in any order.
    """
    name_tokens = F.zip_with(
        F.transform(author_values("first_name"), words),
        F.transform(author_values("last_name"), words),
        lambda first, last: F.when(
            F.least(F.size(first), F.size(last)) > 0, F.concat(first, last)
        ),
    )
    paper_authors = with_title_key(papers).select(
        "paper_key",
        *TITLE_KEY,
        name_tokens.alias("names"),
        distinct_emails().alias("addresses"),
    )
    responses = get_responses_with_attendee(registrations).select(
        "reg_id",
        *TITLE_KEY,
        words("author_r").alias("typed"),
        normalize_email("username").alias("sender"),
    )
    named_flags = F.transform(
        "names", lambda name: F.array_size(F.array_except(name, "typed")) == 0
    )
    sender_is_author = F.array_contains("addresses", F.col("sender"))
    return (
        null_safe_join(responses, paper_authors, TITLE_KEY)
        .withColumn("named", named_flags)
        .select(
            "reg_id",
            "paper_key",
            F.size(F.filter("named", lambda is_named: is_named)).alias("n_named"),
            first_position(F.col("named"), True).alias("first_named_pos"),
            sender_is_author.eqNullSafe(True).alias("sender_is_author"),
        )
    )


def _normalize_names(names: Column) -> Column:
    return F.array_remove(F.transform(names, folded), "")
