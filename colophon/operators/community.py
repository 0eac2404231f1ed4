"""Publication statistics by author, institution and country across conferences and years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.functions.authors import (
    author_values,
    distinct_countries,
    full_names,
    stated_country,
)
from colophon.functions.status import fill_not_available
from colophon.functions.text import normalize_email, normalize_distinct, trim_and_lower
from colophon.operators.papers import (
    explode_author_addresses,
    explode_authors,
    explode_author_values,
)
from colophon.scaling.joins import null_safe_join, union_by_name

_EDITION_KEY = ("series", "edition_year")
_AUTHOR_GROUPING_SETS = {
    "cell": ["year", "country"],
    "year": ["year"],
    "country": ["country"],
    "all": [],
}

# 2**14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def country_participation(papers: DataFrame, conferences: DataFrame) -> DataFrame:
    """Compute total papers, international papers and fractional credit per year and country."""
    edition_years = conferences.select("conf_id", "edition_year").dropna()
    with_country_count = papers.withColumn("n", F.size(distinct_countries()))
    paper_countries = explode_author_values(
        with_country_count, distinct_countries(), "country"
    )
    paper_counts = paper_countries.groupBy("conf_id", "country", "n").count()
    return (
        paper_counts.join(edition_years, "conf_id")
        .groupBy("edition_year", "country")
        .agg(
            F.sum("count").alias("n_papers"),
            F.sum(F.when(F.col("n") > 1, F.col("count")).otherwise(0)).alias(
                "n_international"
            ),
            F.sum(F.col("count") / F.col("n")).alias("credit"),
        )
    )


def top_affiliations(papers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each conference's ``top_n`` affiliations (trimmed, lowercased) by paper count."""
    # Spark also applies the rank limit before the shuffle, so no task receives a whole conference.
    rank_window = Window.partitionBy("conf_id").orderBy(
        F.desc("n_papers"), "affiliation"
    )
    affiliations = papers.select(
        "conf_id", author_values("affiliation").alias("listed")
    )
    with_lead_affiliation = affiliations.withColumn(
        "lead", trim_and_lower(F.get("listed", 0))
    )
    return (
        explode_author_values(
            with_lead_affiliation, normalize_distinct("listed"), "affiliation"
        )
        .groupBy("conf_id", "affiliation")
        .agg(
            F.count("*").alias("n_papers"),
            F.count_if(F.col("lead") == F.col("affiliation")).alias("n_lead"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("conf_id", "place", "affiliation", "n_papers", "n_lead")
    )


def returning_authors(papers: DataFrame, conferences: DataFrame) -> DataFrame:
    """Count all authors, new authors and those retained from the previous edition, per series and year.

    Each window partition holds at most one row per year.
    """
    editions = conferences.select("conf_id", *_EDITION_KEY).dropna()
    author_editions = null_safe_join(
        explode_author_addresses(papers, "conf_id"), editions, ["conf_id"]
    )
    author_window = Window.partitionBy("series", "address").orderBy("edition_year")
    series_window = Window.partitionBy("series").orderBy("edition_year")
    # last_seen is never later than the previous edition, so only the latest cohort can be retained.
    n_retained = F.when(
        F.col("latest.last_seen") == F.col("previous_year"), F.col("latest.count")
    )
    return (
        author_editions.select(*_EDITION_KEY, "address")
        .distinct()
        .withColumn("last_seen", F.lag("edition_year").over(author_window))
        .groupBy(*_EDITION_KEY, "last_seen")
        .count()
        .groupBy(*_EDITION_KEY)
        .agg(
            F.sum("count").alias("n_authors"),
            F.sum(F.when(F.isnull("last_seen"), F.col("count")).otherwise(0)).alias(
                "n_new"
            ),
            F.max(F.struct("last_seen", "count")).alias("latest"),
        )
        .withColumn("previous_year", F.lag("edition_year").over(series_window))
        .withColumn("n_retained", F.zeroifnull(n_retained))
        .drop("latest")
    )


def author_directory(papers: DataFrame) -> DataFrame:
    """Return each email address with its most common name and affiliation and publication counts."""
    field_map = F.create_map(F.lit("name"), "name", F.lit("affiliation"), "affiliation")
    common_spellings = (
        _with_valid_address(
            explode_authors(papers, "email_address", "affiliation", name=full_names())
        )
        .select("address", F.explode(field_map).alias("field", "spelling"))
        .where(F.isnotnull("spelling"))
        .groupBy("address", "field", "spelling")
        .count()
        .groupBy("address")
        .agg(
            _most_common_spelling("name"),
            _most_common_spelling("affiliation"),
            F.count_if(F.col("field") == "name").alias("n_names"),
        )
    )
    publication_counts = (
        explode_author_addresses(papers, "conf_id")
        .groupBy("address")
        .agg(
            F.count("*").alias("n_papers"),
            F.count_distinct("conf_id").alias("n_conferences"),
        )
    )
    return common_spellings.join(publication_counts, "address")


def estimate_distinct_authors(papers: DataFrame, conferences: DataFrame) -> DataFrame:
    """Estimate distinct email addresses per year and country; ``*`` marks a rolled-up dimension.

    Builds one HyperLogLog sketch per year and country. Rollups merge the sketches instead of
    re-aggregating the addresses.
    """
    authors = _with_valid_address(explode_authors(papers, "email_address", "country"))
    sketches = (
        null_safe_join(
            authors, conferences.select("conf_id", "edition_year"), ["conf_id"], "left"
        )
        .groupBy(
            fill_not_available(F.col("edition_year").cast("string")).alias("year"),
            fill_not_available(stated_country("country")).alias("country"),
        )
        .agg(
            F.count("*").alias("n_mentions"),
            F.hll_sketch_agg("address", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    rollups = union_by_name(
        sketches.groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("n_mentions")).alias("n_mentions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_authors"),
        )
        .select(F.lit(level).alias("level"), "*")
        for level, keys in _AUTHOR_GROUPING_SETS.items()
    )
    return rollups.fillna("*")


def _with_valid_address(authors: DataFrame) -> DataFrame:
    return authors.withColumn("address", normalize_email("email_address")).where(
        F.isnotnull("address")
    )


def _most_common_spelling(field: str) -> Column:
    sort_key = F.when(F.col("field") == field, F.struct(-F.col("count"), "spelling"))
    return F.min(sort_key).spelling.alias(field)
