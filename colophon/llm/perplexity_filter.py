"""Filter documents by perplexity, with per-language thresholds estimated from trusted text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colophon.llm.corpus import DOC_KEY, doc_key_columns
from colophon.llm.kneser_ney import compute_log_perplexities, train_language_model
from colophon.scaling.joins import null_safe_join, matched
from colophon.storage.scratch import materialize, drop_materialized

# Perplexity is biased low on training data, so each fold is scored by a model of the other folds.
_NUM_FOLDS = 5

# Histogram resolution for log perplexity. Quantiles are exact at this resolution.
_BINS_PER_NAT = 1000


def apply_perplexity_filter(
    docs: DataFrame,
    trusted: DataFrame,
    quantiles: tuple[float, float] = (0.002, 0.995),
    order: int = 3,
) -> DataFrame:
    """Return ``doc_id, text_key, lang, perplexity, lowest, highest, kept`` for each document.

    ``trusted`` is the subset of ``docs`` used to train a Kneser-Ney model. A document is kept if
    its perplexity is between ``lowest`` and ``highest``, the ``quantiles`` of the trusted documents
    with the same ``lang``. Gibberish scores above this range and highly repetitive text below it.
    Scoring is out-of-fold, so all trusted texts contribute to the thresholds. The thresholds are
    widened by a margin that is larger for smaller samples.

    Only languages with no trusted text fall back to thresholds pooled over all languages, and a
    null ``lang`` is treated as its own language. A threshold with no supporting data is null and
    rejects nothing. Texts with no words are never kept.
    """
    model = train_language_model(trusted, order, _NUM_FOLDS)
    has_words = F.coalesce(F.ltrim("text", F.lit(" \t\n\v\f\r")) != "", F.lit(False))
    doc_metadata = docs.select(
        *doc_key_columns(), F.col("lang").cast("string"), has_words.alias("has_words")
    )
    scores = materialize(
        null_safe_join(doc_metadata, compute_log_perplexities(docs, model), DOC_KEY)
    )
    drop_materialized(*model.tables)

    bin_index = F.floor(F.col("log_perplexity") * _BINS_PER_NAT).alias("step")
    trusted_scores = matched(
        scores.where("has_words").distinct(),
        trusted.select(*doc_key_columns()),
        DOC_KEY,
    )
    histogram = materialize(trusted_scores.groupBy("lang", bin_index).count())
    lang_thresholds = _compute_thresholds(histogram, quantiles)
    pooled = _compute_thresholds(
        histogram.withColumn("lang", F.lit("")), quantiles
    ).first()
    low, high = (
        F.coalesce(bound, F.lit(pooled and pooled[bound])) for bound in ("low", "high")
    )
    in_range = bin_index.between(
        F.coalesce(low, bin_index), F.coalesce(high, bin_index)
    )
    return null_safe_join(scores, lang_thresholds, ["lang"], "left").select(
        *DOC_KEY,
        "lang",
        F.exp("log_perplexity").alias("perplexity"),
        F.exp(low / _BINS_PER_NAT).alias("lowest"),
        F.exp((high + 1) / _BINS_PER_NAT).alias("highest"),
        (F.col("has_words") & in_range).alias("kept"),
    )


def _compute_thresholds(
    histogram: DataFrame, quantiles: tuple[float, float]
) -> DataFrame:
    """Return each language's ``low`` and ``high`` bin. Windows run over bins, not documents.

    For an exponential tail, the most extreme of ``n`` samples falls short of the quantile with tail
    probability ``tail_prob`` by about ``log(1 / (n * tail_prob))`` times the scale. The margin is a
    smoothed form of this gap that tends to zero as ``n`` grows. The scale is the mean excess beyond
    the quartile, with a pseudo-observation of one nat so that even a single sample gets a margin.
    """
    lang_window = Window.partitionBy("lang")
    bin_index = F.col("step")
    count = F.col("count")
    one = F.lit(1)

    def quantile_bin(quantile: float) -> Column:
        cumulative = F.sum(count).over(lang_window.orderBy(bin_index))
        total = F.sum(count).over(lang_window)
        return F.min(F.when(cumulative >= quantile * total, bin_index)).over(
            lang_window
        )

    def margin(excess: Column, tail_prob: float) -> Column:
        tail_count = F.when(excess > 0, count).otherwise(0)
        scale = (F.sum(tail_count * excess) + _BINS_PER_NAT) / (F.sum(tail_count) + 1)
        return (
            F.floor(scale * F.log1p(1 / (F.sum(count) * tail_prob)))
            if tail_prob
            else F.lit(0)
        )

    levels = {"low": quantiles[0], "first": 0.25, "third": 0.75, "high": quantiles[1]}
    with_quantiles = histogram.withColumns(
        {name: quantile_bin(quantile) for name, quantile in levels.items()}
    )
    # Log perplexity is non-negative, so the lower margin is multiplicative to avoid crossing zero.
    shrink_factor = F.exp(
        -margin(F.col("first") - bin_index, quantiles[0])
        / F.greatest(F.min("first"), one)
    )
    return with_quantiles.groupBy("lang").agg(
        F.floor(F.min("low") * shrink_factor).alias("low"),
        (F.min("high") + margin(bin_index - F.col("third"), 1 - quantiles[1])).alias(
            "high"
        ),
    )
