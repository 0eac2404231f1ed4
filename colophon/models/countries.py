"""Predict an author's country from their institution and email domain.

The model is a decision list: it maps each feature value to its most frequently stated country and
a confidence. An author's highest-confidence rule determines the prediction. The list grows with
the data, so it is stored as a table and joined rather than loaded into memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.authors import stated_country
from colophon.functions.institutions import institution_parts, split_institutions
from colophon.functions.text import extract_email_domain, parent_domain
from colophon.models.classifier import is_held_out
from colophon.operators.papers import explode_authors
from colophon.scaling.joins import null_safe_join
from colophon.storage.releases import get_current_release_path, publish
from colophon.storage.scratch import materialize

# Colleagues share these values, so features are computed per workplace rather than per author.
_WORKPLACE_COLUMNS = ["affiliation", "domain"]

_GLOBAL_PRIOR_KEY = "anyone"
_RULE_SCHEMA = (
    "clue STRING, value STRING, guess STRUCT<confidence DOUBLE, country STRING>"
)


def build_features(papers: DataFrame) -> DataFrame:
    """Return one row per author with their ``stated_country``, affiliation and email domain."""
    return explode_authors(papers, "country", "affiliation", "email_address").select(
        "paper_key",
        "author_pos",
        stated_country("country").alias("stated_country"),
        "affiliation",
        extract_email_domain("email_address").alias("domain"),
    )


def train(authors: DataFrame, model_path: str) -> None:
    """Train on author features with a stated country and publish the model to ``model_path``."""
    # Add 1 to the denominator as smoothing, so a single observation does not give full confidence.
    prediction = F.struct(
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        F.min(F.struct(-F.col("count"), "stated_country")).stated_country.alias(
            "country"
        ),
    )
    country_counts = (
        authors.dropna(subset="stated_country")
        .groupBy(*_WORKPLACE_COLUMNS, "stated_country")
        .count()
    )
    rules = (
        _explode_features(country_counts, **{_GLOBAL_PRIOR_KEY: F.lit("")})
        .groupBy("clue", "value", "stated_country")
        .agg(F.sum("count").alias("count"))
        .groupBy("clue", "value")
        .agg(prediction.alias("guess"))
    )
    with publish(authors.sparkSession, model_path) as release:
        rules.write.parquet(release.folder)


def score(authors: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_country`` and its ``confidence`` to the author features.

    Authors with no matching rule fall back to the most common country overall.
    """
    spark = authors.sparkSession
    rules = spark.read.schema(_RULE_SCHEMA).parquet(
        get_current_release_path(spark, model_path)
    )
    features_df = _explode_features(authors.select(_WORKPLACE_COLUMNS).distinct())
    rules_by_workplace = null_safe_join(features_df, rules, ["clue", "value"]).groupBy(
        _WORKPLACE_COLUMNS
    )
    scored_df = null_safe_join(
        authors,
        rules_by_workplace.agg(F.max("guess").alias("own")),
        _WORKPLACE_COLUMNS,
        "left",
    )
    prediction = F.coalesce(
        "own", rules.where(F.col("clue") == _GLOBAL_PRIOR_KEY).select("guess").scalar()
    )
    return scored_df.select(
        *authors.columns,
        prediction.country.alias("predicted_country"),
        F.zeroifnull(prediction.confidence).alias("confidence"),
    )


def evaluate(papers: DataFrame, model_path: str) -> DataFrame:
    """Train on authors with a stated country outside the holdout set, and score all others."""
    authors = materialize(build_features(papers))
    is_training = F.isnotnull("stated_country") & ~is_held_out("paper_key")
    train(authors.where(is_training), model_path)
    return score(authors.where(~is_training), model_path).drop(*_WORKPLACE_COLUMNS)


def _explode_features(workplaces: DataFrame, **extra_features: Column) -> DataFrame:
    """Unpivot workplaces to one row per feature name (``clue``) and non-null ``value``."""
    institution_names = F.transform(
        split_institutions("affiliation"), lambda x: F.get(institution_parts(x), 0)
    )
    scalar_features = {
        "mail_domain": F.col("domain"),
        "region": parent_domain("domain"),
        **extra_features,
    }
    features = {"institution": F.array_distinct(institution_names)} | {
        c: F.array(v) for c, v in scalar_features.items()
    }
    unpivoted_df = workplaces.withColumns(features).unpivot(
        workplaces.columns, list(features), "clue", "value"
    )
    return unpivoted_df.withColumn("value", F.explode("value")).dropna(subset="value")
