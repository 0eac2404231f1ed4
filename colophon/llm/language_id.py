"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts up to a maximum order, with next-byte counts for each
context. A byte is encoded in the longest context in which it was observed, after an escape from
each longer one. Escapes use method C with full exclusion (Moffat, 1990). Counts are not updated
during scoring, and the predicted language is the one with the shortest code length.

A context and its next byte are packed into one integer n-gram: a leading 1 followed by the bytes.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.llm.arrays import (
    RaggedArray,
    is_run_start,
    sliding_uint64,
    lookup_sorted,
    run_lengths,
)
from colophon.llm.corpus import (
    Batches,
    Columns,
    chunks,
    annotate_rows,
    map_batches,
    valid_utf8_text,
)
from colophon.llm.words import index_words
from colophon.scaling.joins import null_safe_join
from colophon.storage.scratch import materialize, drop_materialized

UNDETERMINED = "und"


class ContextTree:
    """N-gram counts for one language. ``ngrams`` must be sorted and include all their suffixes."""

    def __init__(self, order: int, ngrams: np.ndarray, counts: np.ndarray):
        self._order = order
        self._grams = ngrams
        self._counts = counts
        is_context_start = is_run_start(ngrams >> 8)
        starts = np.flatnonzero(is_context_start)
        lengths = np.searchsorted(1 << 8 * np.arange(1, 8), ngrams, "right")
        self._contexts = ngrams[starts] >> 8
        # Per-context statistics (zero for an unseen context): total count, number of distinct next
        # bytes, and the count of those bytes in the next shorter context, where they are excluded.
        self._totals = np.append(np.add.reduceat(counts, starts), 0)
        self._kinds = np.append(run_lengths(is_context_start), 0)
        suffix_counts = lookup_sorted(
            ngrams, counts, _ngram_suffix(ngrams, lengths - 1)
        )
        self._excluded = np.append(np.add.reduceat(suffix_counts, starts), 0)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probabilities = np.ones(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        excluded_counts, n_excluded = np.zeros((2, len(ngrams)), np.int64)
        context_ids = np.arange(len(self._contexts))
        for length in range(self._order + 1, 0, -1):
            rows = np.flatnonzero(pending & (ngrams >> 8 * length > 0))
            suffixes = _ngram_suffix(ngrams[rows], length)
            context = lookup_sorted(self._contexts, context_ids, suffixes >> 8, -1)
            counts = lookup_sorted(self._grams, self._counts, suffixes)
            n_distinct = self._kinds[context]
            escapes = (n_distinct - n_excluded[rows]) * (n_distinct < 256)
            denominator = self._totals[context] - excluded_counts[rows] + escapes
            # Escaping from a context with no bytes left after exclusion costs zero bits.
            numerator = np.where(counts > 0, counts, escapes)
            probabilities[rows] *= np.maximum(numerator, 1) / np.maximum(denominator, 1)
            pending[rows] = counts == 0
            excluded_counts[rows], n_excluded[rows] = (
                self._excluded[context],
                n_distinct,
            )
        probabilities[pending] /= 256 - n_excluded[pending]
        return -np.log2(probabilities)


class LanguageTrees(NamedTuple):
    """Context trees for all trained languages, keyed by language name in ascending order."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, with one row per language."""
        values, offsets = _byte_ngrams(texts, self.order)
        distinct, codes = index_words(pa.array(values), offsets)
        ngrams, inverse = np.unique(distinct.to_numpy(), return_inverse=True)
        bits = (tree.code_lengths(ngrams)[inverse] for tree in self.trees.values())
        return np.array([codes.through(table).sums(np.float64) for table in bits])


def train_language_trees(
    docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageTrees:
    """Train one context tree per non-null ``lang``, using contexts of up to ``order`` bytes.

    The trees are sent to every task, so their total size is capped at ``max_nodes``, split equally
    between languages. A tree over its budget is pruned to its most frequent nodes, leaving it deep
    for common contexts and shallow for rare ones.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")
    labelled = docs.select(F.col("lang").cast("string"), valid_utf8_text()).dropna(
        subset="lang"
    )
    partial_counts = map_batches(
        labelled, partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    total = F.sum("count").alias("count")
    ngram = F.col("gram")
    markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.array(
        *(F.when(ngram >= marker, ngram % marker + marker) for marker in markers)
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(total)
    suffix_counts = ngram_counts.withColumn(
        "gram", F.explode(F.array_compact(suffixes))
    )
    nodes = materialize(suffix_counts.groupBy("lang", "gram").agg(total))
    pruned = _prune_by_frequency(nodes, max_nodes).toArrow().sort_by("gram")
    drop_materialized(nodes)
    trees = {}
    for lang in sorted(pruned["lang"].unique().to_pylist()):
        lang_nodes = pruned.filter(pc.equal(pruned["lang"], lang))
        trees[lang] = ContextTree(
            order, lang_nodes["gram"].to_numpy(), lang_nodes["count"].to_numpy()
        )
    return LanguageTrees(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageTrees, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns the ``carry`` columns and ``lang_pred, score, bits_per_byte``. ``score`` is the
    posterior probability of the predicted language under a uniform prior, and ties are broken by
    language name. A text with no letters, or a model with no languages, gives ``und`` with score 0.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return annotate_rows(
        docs, valid_utf8_text(), partial(_predict_languages, model), schema, carry
    )


def _ngram_suffix(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    marker = 1 << 8 * length
    return ngrams & (marker - 1) | marker


def _byte_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Pack each byte and up to ``order`` preceding bytes of the same text into an n-gram."""
    text_bytes = RaggedArray.of_bytes(texts)
    words = sliding_uint64(np.append(np.zeros(order, np.uint8), text_bytes.values))
    ngrams = (words[: len(text_bytes.values)] >> np.uint64(56 - 8 * order)).view(
        np.int64
    )
    ngrams |= 1 << 8 * (order + 1)
    for position in range(order):
        indices = text_bytes.offsets[:-1][text_bytes.lengths > position] + position
        ngrams[indices] = _ngram_suffix(ngrams[indices], position + 1)
    return text_bytes.holding(ngrams)


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for chunk in chunks([batch.filter(pc.equal(batch["lang"], lang))]):
                chunk_ngrams = _byte_ngrams(chunk["text"], order).values
                ngrams, counts = np.unique(chunk_ngrams, return_counts=True)
                yield {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }


def _prune_by_frequency(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Drop the nodes below a per-language minimum count so that each tree fits its budget.

    A suffix is at least as frequent as its n-gram, so the remaining nodes still form a tree.
    """
    budget = max_nodes // max(nodes.select("lang").distinct().count(), 1)
    histogram = nodes.groupBy("lang", "count").agg(F.count("*").alias("n_nodes"))
    cumulative_nodes = F.sum("n_nodes").over(
        Window.partitionBy("lang").orderBy(F.desc("count"))
    )
    within_budget = histogram.withColumn("size", cumulative_nodes).where(
        F.col("size") <= budget
    )
    min_counts = within_budget.groupBy("lang").agg(F.min("count").alias("least"))
    return (
        null_safe_join(nodes, min_counts, ["lang"])
        .where(F.col("count") >= F.col("least"))
        .drop("least")
    )


def _predict_languages(model: LanguageTrees, texts: pa.Array) -> Columns:
    bits = model.code_lengths(texts) if model.trees else np.zeros((1, len(texts)))
    is_identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(False) & bool(
        model.trees
    )
    labels = pa.array([*model.trees, UNDETERMINED])
    min_bits = bits.min(axis=0)
    n_bytes = np.maximum(pc.binary_length(texts).to_numpy(), 1)
    return {
        "lang_pred": labels.take(
            np.where(is_identifiable, bits.argmin(axis=0), len(model.trees))
        ),
        "score": is_identifiable / np.exp2(min_bits - bits).sum(axis=0),
        "bits_per_byte": pa.array(min_bits / n_bytes, mask=~is_identifiable),
    }
