"""Graph analyses of the co-authorship network, following paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import distinct_emails
from colophon.functions.text import normalize_email, folded, null_if_empty
from colophon.graph.components import build_star_edges, with_connected_components
from colophon.graph.ranking import compute_random_walk_scores
from colophon.graph.search import find_nearest_sources
from colophon.operators.papers import explode_author_addresses, explode_authors
from colophon.operators.titles import get_responses_with_attendee, with_registered_flag
from colophon.scaling.joins import (
    count_rows_by_source,
    null_safe_join,
    matched,
    unmatched,
)
from colophon.storage.scratch import materialize

_IDENTITY_FIELDS = ("first_name", "last_name", "affiliation")


def resolve_author_identities(papers: DataFrame, max_last_names: int = 3) -> DataFrame:
    """Map each email address to a ``person``, identified by their smallest address.

    Addresses are linked if they share a publisher account, or a normalized name and affiliation.
    Those with more than ``max_last_names`` distinct last names are excluded as placeholders.
    """
    authors = materialize(
        explode_authors(papers, "email_address", "profile_id", *_IDENTITY_FIELDS)
        .select(
            normalize_email("email_address").alias("address"),
            "profile_id",
            *_IDENTITY_FIELDS
        )
        .dropna(subset="address")
        .distinct()
    )
    last_name_counts = authors.groupBy("address").agg(
        F.count_distinct("last_name").alias("n")
    )
    valid_authors = unmatched(
        authors, last_name_counts.where(F.col("n") > max_last_names), ["address"]
    )
    match_keys = F.array(
        F.array(null_if_empty("profile_id")), F.array(*map(folded, _IDENTITY_FIELDS))
    )
    address_keys = materialize(
        valid_authors.select("address", match_keys.alias("marks"))
        .select("address", F.explode("marks").alias("mark"))
        .select(
            "address", F.when(F.forall("mark", lambda part: part != ""), F.col("mark"))
        )
        .toDF("address", "mark")
    )
    valid_keys = address_keys.dropna().withColumn("mark", F.to_json("mark"))
    addresses = with_connected_components(
        address_keys.select("address").distinct(),
        "address",
        build_star_edges(valid_keys, "address", ["mark"]),
    )
    identities = addresses.groupBy("component").agg(
        F.min("address").alias("person"), F.count("*").alias("n_addresses")
    )
    return null_safe_join(addresses, identities, ["component"]).drop("component")


def group_papers_by_shared_authors(papers: DataFrame) -> DataFrame:
    """Group each conference's papers into connected components linked by shared authors."""
    authorships = explode_author_addresses(papers, "conf_id", "paper_key")
    clustered = with_connected_components(
        papers.select("paper_key", "conf_id", "tag"),
        "paper_key",
        build_star_edges(authorships, "paper_key", ["conf_id", "address"]),
    )
    component_stats = clustered.groupBy("component").agg(
        F.min("paper_key").alias("group_key"),
        F.count("*").alias("n_papers"),
        F.count_distinct("tag").alias("n_tags"),
    )
    return null_safe_join(clustered, component_stats, ["component"]).drop(
        "component", "tag"
    )


def compute_author_centrality(
    papers: DataFrame, n_steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each email address's centrality in the co-authorship graph. The scores sum to 1."""
    return compute_random_walk_scores(
        explode_author_addresses(papers, "paper_key"), n_steps, damping
    )


def find_substitute_presenters(
    papers: DataFrame, registrations: DataFrame
) -> DataFrame:
    """For each paper without a registered attendee, find the nearest paper with one, if any."""
    flagged_papers = materialize(
        with_registered_flag(papers, registrations).select(
            "paper_key", "conf_id", "registered", distinct_emails().alias("addresses")
        )
    )
    source_key = F.when(F.col("registered"), F.col("paper_key")).alias("via")
    authorships = flagged_papers.select(
        "conf_id", "paper_key", source_key, F.explode("addresses").alias("address")
    )
    return (
        flagged_papers.where(~F.col("registered"))
        .join(find_nearest_sources(authorships), "paper_key", "left")
        .select("paper_key", "conf_id", "hops", F.col("via").alias("via_paper_key"))
    )


def get_attending_authors(papers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return ``conf_id, paper_key, address`` for each author who has registered an attendee."""
    senders = get_responses_with_attendee(registrations).select(
        "conf_id", normalize_email("username").alias("address")
    )
    authors = explode_author_addresses(papers, "conf_id", "paper_key")
    return matched(authors.hint("merge"), senders, ["conf_id", "address"])


def summarize_presenter_coverage(
    papers: DataFrame, attending_authors: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count papers per conference: in total, with an attending author, and with one assigned."""
    sources = {
        "n_papers": papers,
        "n_coverable": attending_authors.select("conf_id", "paper_key").distinct(),
        "n_covered": assignments,
    }
    return count_rows_by_source(sources, ["conf_id"])
