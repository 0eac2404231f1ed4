"""Quality rules based on text counts and the likelihood ratio of trusted text to the corpus.

Unigrams and bigrams of words and punctuation runs are hashed into a fixed number of buckets. One
multinomial over the buckets is fitted to the trusted text and one to the whole corpus (Xie et al.,
2023), and a document's score is the mean log ratio of the two over its n-grams.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import RaggedArray, hash_to_bucket
from colophon.llm.corpus import (
    Batches,
    Columns,
    chunks,
    annotate_rows,
    map_batches,
    valid_utf8_text,
)
from colophon.llm.text_counts import COUNTS_SCHEMA, count_features
from colophon.llm.words import Words, split_words, hash_windows

_NGRAM_ORDERS = (1, 2)


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = 1 << 13
) -> np.ndarray:
    """Fit each bucket's log ratio of trusted to corpus probability, using all texts in both inputs.

    The trusted counts are smoothed towards the corpus, so without trusted text every ratio is 1.
    """
    corpus_counts, trusted_counts = (
        _count_buckets(df, n_buckets) for df in (docs, trusted)
    )
    corpus_probs = (corpus_counts + 1) / (corpus_counts.sum() + n_buckets)
    trusted_probs = (trusted_counts + n_buckets * corpus_probs) / (
        trusted_counts.sum() + n_buckets
    )
    return np.log(trusted_probs / corpus_probs)


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = -0.15,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, the ``text_counts`` features and ``score, base_failed, kept``.

    ``base_failed`` flags texts with fewer than ``min_words`` words (including null texts) or with
    more than ``max_repeat_percent`` of their words in repeated windows. Any other text is kept if
    its ``score`` is at least ``min_score``. Scores are in nats per n-gram, or 0 with no n-grams.
    """
    schema = f"{COUNTS_SCHEMA}, score double"
    scored = annotate_rows(
        docs, valid_utf8_text(), partial(_score_texts, log_ratios), schema, carry
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (F.col("score") >= min_score)
    return scored.withColumns({"base_failed": base_failed, "kept": is_kept})


def _hash_ngrams(words: Words, n_buckets: int) -> Iterator[RaggedArray]:
    """Yield the hash buckets of each text's n-grams, one array per n-gram order."""
    pad_punctuation = partial(
        pc.replace_substring_regex, pattern=r"[^\pL\pM\pN]+", replacement=r" \0 "
    )
    tokens = words.respelled(pad_punctuation).hashes()
    for order in _NGRAM_ORDERS:
        ngrams = hash_windows(tokens, range(order))
        yield ngrams.holding(hash_to_bucket(ngrams.values, n_buckets))


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in chunks(batches):
            for buckets in _hash_ngrams(split_words(chunk["text"]), n_buckets):
                counts += np.bincount(buckets.values, minlength=n_buckets)
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select(valid_utf8_text()), count_partition, "bucket long, count long"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _score_texts(log_ratios: np.ndarray, texts: pa.Array) -> Columns:
    words = split_words(texts)
    total, n_ngrams = 0.0, 0
    for buckets in _hash_ngrams(words, len(log_ratios)):
        total += buckets.through(log_ratios).sums(np.float64)
        n_ngrams += buckets.lengths
    return {**count_features(texts, words), "score": total / np.maximum(n_ngrams, 1)}
