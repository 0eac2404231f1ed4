"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) as Spark tables.

Every training word is a distinct token with a 64-bit id. Out-of-vocabulary words map to a single
unknown token, and also incur a spelling cost under a byte bigram model.

The log probability of a text is a sum of weights: the log gain of each observed n-gram of each
order, and the log interpolation weight of each context. Materializing all of them would take many
times the size of the training text. Instead, n-grams are sharded by context, and each shard's
weights are computed in the same task that scores n-grams against them.

Only counts that span shards are aggregated, joined and stored: the unigrams, and the bigrams whose
context is a hot key. The vocabulary is never collected to the driver or broadcast.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import RaggedArray, is_run_start, mix64, hash_to_bucket
from colophon.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Batches,
    Columns,
    decode_utf8,
    chunks,
    batch_to_columns,
    select_keyed_bytes,
    select_keyed_texts,
    take_doc_keys,
    map_batches,
    choose_task_count,
    total_text_bytes,
)
from colophon.llm.exchange import (
    exchange,
    find_hot_keys,
    coalesce_batches,
    relay,
    materialize_packets,
    read_packets,
)
from colophon.llm.gram_shards import (
    END,
    START,
    Grams,
    ShardLayout,
    TaskWave,
    iter_context_tokens,
    small_chunks,
    plan_waves,
)
from colophon.llm.words import count_byte_pairs, unpack_tokens
from colophon.scaling.joins import null_safe_join, union_by_name
from colophon.storage.scratch import materialize, drop_materialized

# Weights are integer multiples of this many nats, so their sum does not depend on the partitioning.
_LOG_WEIGHT_SCALE = 2.0**-16

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Discounts are estimated from the counts of counts, for n-gram counts below this limit.
_COUNT_OF_COUNTS_BINS = 5

# A task streams the text that it scores, but keeps its share of the training n-grams in memory.
_TEXT_BYTES_PER_SHARD = 64 << 20
_IN_MEMORY_COST_FACTOR = 12
_SCORING_BATCH_BYTES = 2 << 20

_store = partial(materialize, compression="zstd")


class LanguageModel(NamedTuple):
    """One model for each fold of the training ``texts``.

    ``base`` is the weight added for every token, and ``spelling`` holds the byte bigram weights.
    ``discounts`` is indexed by order, model and count. ``weights`` has one table for unigrams and
    one for bigrams with a hot context, holding their tokens in reverse order and their weight in
    each model that observed them. ``lower`` holds their probabilities, replicated to each shard
    whose higher-order n-grams end in them. The weights are stored by shard, so a wave reads only
    its own shards. ``tables`` lists all materialized tables.
    """

    base: np.ndarray
    spelling: np.ndarray
    discounts: np.ndarray
    layout: ShardLayout
    texts: DataFrame
    weights: list[DataFrame]
    lower: list[DataFrame]
    tables: list[DataFrame]


def train_language_model(
    docs: DataFrame, order: int = 3, n_folds: int = 1
) -> LanguageModel:
    """Train the model on all n-grams in ``docs``. With no texts, only the spelling model applies.

    With multiple folds, texts are assigned to folds by hash, and each fold's model is trained on
    all other folds. No text is then scored by a model that was trained on it.
    """
    if order < 2 or n_folds < 1:
        raise ValueError("The order must be 2 or more, and there must be a fold.")
    texts = _store(select_keyed_texts(docs).drop("doc_id"))
    weight_cols = _indexed_column_names("weight", n_folds)
    n_bytes = total_text_bytes(texts)
    spelling = _fit_byte_bigram_weights(texts, n_folds)
    n_shards = choose_task_count(
        texts, n_bytes * _IN_MEMORY_COST_FACTOR, _TEXT_BYTES_PER_SHARD
    )
    layout = ShardLayout(
        n_shards, find_hot_keys(texts, n_bytes, _last_context_tokens, n_shards)
    )
    wave_counts = [
        _store(_count_wave(texts, order, n_folds, layout, wave))
        for wave in plan_waves(np.ones(n_shards, np.int64), n_bytes)
    ]
    partial_counts = union_by_name(wave_counts).where(F.isnull("tallied"))
    partial_counts = [
        partial_counts.where(F.col("length") == length) for length in (1, 2)
    ]
    levels = _merge_cross_shard_counts(*partial_counts, n_folds)
    discounts = _estimate_discounts(union_by_name(wave_counts), levels, order, n_folds)
    weights, lower, intermediates, prev_level = [], [], [], None
    for length, (counts, shard_counts) in enumerate(zip(levels, partial_counts), 1):
        gram = _indexed_column_names("token", length)
        level, context_stats = _apply_discounts(counts, gram, discounts[length - 1])
        if prev_level is None:
            empty_context = context_stats.first()
            uniform = [
                1 / (empty_context[name] + 1)
                for name in _indexed_column_names("n_followers", n_folds)
            ]
            backoff = [
                empty_context[name] or 1
                for name in _indexed_column_names("passed_on", n_folds)
            ]
            base = np.rint(
                np.log(np.multiply(uniform, backoff)) / _LOG_WEIGHT_SCALE
            ).astype(np.int64)
            level = level.withColumns(
                dict(zip(_indexed_column_names("lower", n_folds), map(F.lit, uniform)))
            )
        else:
            context_weights = context_stats.select(
                *gram[1:],
                *map(_log_weight_column, _indexed_column_names("passed_on", n_folds)),
            )
            weights[-1] = weights[-1].union(context_weights)
            level = null_safe_join(level, prev_level.drop(*weight_cols), gram[:-1])
        prev_level = _store(_interpolate(level, gram, n_folds))
        drop_materialized(counts)
        weights.append(prev_level.select(*gram, *weight_cols))
        lower.append(
            _store(
                null_safe_join(
                    shard_counts.select("shard", *gram),
                    prev_level.drop(*weight_cols),
                    gram,
                )
            )
        )
        intermediates += context_stats, prev_level
    weights = [
        materialize_packets(table, partial(_assign_weight_shards, layout))
        for table in weights
    ]
    drop_materialized(*wave_counts, *intermediates)
    tables = [texts, *weights, *lower]
    return LanguageModel(
        base, spelling, discounts, layout, texts, weights, lower, tables
    )


def compute_log_perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, text_key, log_perplexity`` for each distinct document, in nats per token.

    The end of a text counts as a token, so an empty text has a perplexity. ``docs`` is read once
    per wave of shards, so materialize it first if it is expensive to compute.
    """
    texts = select_keyed_bytes(docs)
    n_bytes = total_text_bytes(docs)
    n_tasks = choose_task_count(docs, n_bytes, _TEXT_BYTES_PER_SHARD)
    hot_shards = find_hot_keys(texts, n_bytes, model.layout.visits, n_tasks)
    aggregations = [F.sum(name).alias(name) for name in ("weight", "n_tokens")]
    prev_totals = []
    for wave in plan_waves(
        hot_shards.spread(np.arange(model.layout.n_shards)), n_bytes
    ):
        partial_scores = union_by_name(
            [_score_wave(texts, model, wave, n_tasks), *prev_totals]
        )
        totals = materialize(partial_scores.groupBy(*DOC_KEY).agg(*aggregations))
        drop_materialized(*prev_totals)
        prev_totals = [totals]
    log_perplexity = -F.col("weight") / F.col("n_tokens") * _LOG_WEIGHT_SCALE
    return totals.select(*DOC_KEY, log_perplexity.alias("log_perplexity"))


class _Counts(NamedTuple):
    """A shard's n-grams of one length, with a row of ``counts`` for each model."""

    tokens: list[np.ndarray]
    counts: np.ndarray

    def summed(self) -> "_Counts":
        """Merge duplicate n-grams, summing their counts."""
        codes, keys = pd.factorize(_ngram_hash(self.tokens))
        unique_indices = np.empty(len(keys), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        counts = _sum_by_code(codes, self.counts, len(keys))
        return _Counts([token[unique_indices] for token in self.tokens], counts)

    def shortened(self) -> "_Counts":
        """Return the continuation counts for the next lower order.

        An n-gram's continuation count is the number of distinct tokens that precede it. N-grams
        that begin with ``START`` keep their raw counts, since nothing can precede them.
        """
        counts = np.where(self.tokens[-2] == START, self.counts, self.counts > 0)
        return _Counts(self.tokens[:-1], counts).summed()

    def where(self, mask: np.ndarray) -> "_Counts":
        return _Counts([token[mask] for token in self.tokens], self.counts[:, mask])


class _Values(NamedTuple):
    """A lookup table with a row per model, a column per key, and a zero column for missing keys."""

    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "_Values":
        padded = np.zeros((len(values), len(keys) + 1), values[0].dtype)
        np.stack(values, out=padded[:, :-1])
        return cls(pd.Index(keys), padded)

    def columns(self, keys: np.ndarray) -> np.ndarray:
        """Return the column index of each key, or -1 if the key is missing."""
        return self.keys.get_indexer(keys)

    def at(self, columns: np.ndarray, folds: np.ndarray) -> np.ndarray:
        # With flat indexing, column -1 reads the previous row's padding, which is also zero.
        return self.values.take(folds * np.int64(self.values.shape[1]) + columns)


def _indexed_column_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{index}" for index in range(count)]


def _assign_folds(batch: pa.RecordBatch, n_folds: int) -> np.ndarray:
    return batch["text_key"].to_numpy() % n_folds


def _last_context_tokens(texts: Batches) -> Iterator[np.ndarray]:
    return (last for last, _ in iter_context_tokens(texts))


def _suffix_hashes(tokens: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Hash each n-gram's suffixes: its last token, its last two tokens, and so on."""
    return list(
        accumulate(tokens, lambda acc, token: mix64(acc).view(np.int64) + token)
    )


def _ngram_hash(tokens: Iterable[np.ndarray]) -> np.ndarray:
    return _suffix_hashes(tokens)[-1]


def _read_indexed_columns(batch: pa.RecordBatch, prefix: str) -> list[np.ndarray]:
    """Return the columns whose names start with ``prefix``, converting nulls to NaN."""
    return [
        batch[name].to_numpy(False)
        for name in batch.column_names
        if name.startswith(prefix)
    ]


def _to_indexed_columns(
    prefix: str, arrays: Iterable[np.ndarray]
) -> dict[str, np.ndarray]:
    return {f"{prefix}_{index}": values for index, values in enumerate(arrays)}


def _sum_by_code(
    codes: np.ndarray, values_by_model: np.ndarray, n_codes: int
) -> np.ndarray:
    sums = np.empty((len(values_by_model), n_codes), np.int64)
    for row, values in zip(sums, values_by_model):
        row[:] = np.bincount(codes, values, n_codes)
    return sums


def _byte_bigrams(words: RaggedArray) -> RaggedArray:
    """Return the byte bigrams of each word, after padding it with a space on both sides."""
    padded = np.insert(words.values, words.offsets, ord(" ")).astype(np.int32)
    return RaggedArray(
        padded[:-1] << 8 | padded[1:], words.offsets + np.arange(len(words.offsets))
    )


def _counts_by_model(count: Column, n_folds: int) -> list[Column]:
    """Return a row's count per model: zero for its own ``fold``, unless there is only one fold."""
    return [
        F.when((F.col("fold") != fold) | F.lit(n_folds == 1), count)
        .otherwise(0)
        .alias(name)
        for fold, name in enumerate(_indexed_column_names("count", n_folds))
    ]


def _totals(rows: DataFrame, keys: list[str], n_folds: int) -> DataFrame:
    return rows.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in _indexed_column_names("count", n_folds))
    )


def _fit_byte_bigram_weights(texts: DataFrame, n_folds: int) -> np.ndarray:
    """Estimate each model's byte bigram log weights, with add-one smoothing."""

    def count_bigrams(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros((n_folds, 1 << 16), np.int64)
        for chunk in chunks(batches):
            folds = _assign_folds(chunk, n_folds)
            for fold in np.unique(folds):
                counts[fold] += count_byte_pairs(chunk["text"].filter(folds == fold))
        fold, pair = np.nonzero(counts)
        yield {"fold": fold, "pair": pair, "count": counts[fold, pair]}

    fold_counts = map_batches(texts, count_bigrams, "fold int, pair int, count long")
    model_counts = fold_counts.select(
        "pair", *_counts_by_model(F.col("count"), n_folds)
    )
    totals = _totals(model_counts, ["pair"], n_folds).toArrow()
    counts = np.ones((n_folds, 256, 256))
    for table, name in zip(counts, _indexed_column_names("count", n_folds)):
        table.flat[totals["pair"].to_numpy()] += totals[name].to_numpy()
    return (
        np.log(counts / counts.sum(axis=2, keepdims=True)).reshape(n_folds, -1)
        / _LOG_WEIGHT_SCALE
    )


def _count_wave(
    texts: DataFrame, order: int, n_folds: int, layout: ShardLayout, wave: TaskWave
) -> DataFrame:
    """Compute the statistics that must be aggregated across shards, for each shard in the wave.

    A row with a non-null ``tallied`` gives the number of n-grams of that ``length`` with that
    count. Other rows hold the shard's partial count of a unigram, or of a bigram with a hot context.
    """
    schema = "shard int, length int, tallied int, token_0 long, token_1 long"
    schema += "".join(
        f", {name} long" for name in _indexed_column_names("count", n_folds)
    )
    sources = [(texts, partial(_route_training_ngrams, order, n_folds, layout, wave))]
    return exchange(
        sources, len(wave.tasks), partial(_count_shard, order, n_folds, layout), schema
    )


def _merge_cross_shard_counts(
    words: DataFrame, bigrams: DataFrame, n_folds: int
) -> list[DataFrame]:
    """Sum and materialize the partial counts of unigrams and of bigrams with a hot context."""
    gram = _indexed_column_names("token", 2)
    count_cols = _indexed_column_names("count", n_folds)
    bigrams = _store(_totals(bigrams, gram, n_folds))
    continuations = bigrams.withColumns(
        {name: F.least(name, F.lit(1)) for name in count_cols}
    )
    return [
        _store(_totals(union_by_name([words, continuations]), gram[:1], n_folds)),
        bigrams,
    ]


def _estimate_discounts(
    counted: DataFrame, cross_shard_counts: list[DataFrame], order: int, n_folds: int
) -> np.ndarray:
    """Estimate the discounts for counts 0 to 3, for each order and model."""
    count_cols = _indexed_column_names("count", n_folds)
    counts_of_counts = np.zeros((order, n_folds, _COUNT_OF_COUNTS_BINS), np.int64)
    shard_totals = _totals(
        counted.dropna(subset="tallied"), ["length", "tallied"], n_folds
    )
    for length, count, *n_grams in shard_totals.collect():
        counts_of_counts[length - 1, :, count] = n_grams
    histograms = [
        F.array([F.count_if(F.col(name) == k) for k in range(_COUNT_OF_COUNTS_BINS)])
        for name in count_cols
    ]
    counts_of_counts[:2] += np.array(
        [counts.agg(*histograms).first() for counts in cross_shard_counts]
    )
    return np.array(
        [
            [(0, *_discounts_from_counts(n)) for n in level]
            for level in counts_of_counts.tolist()
        ]
    )


def _discounts_from_counts(n: list[int]) -> tuple[float, ...]:
    """Compute the discounts for counts of 1, 2, and 3 or more from the counts of counts ``n``."""
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _apply_discounts(
    counts: DataFrame, gram: list[str], discounts: np.ndarray
) -> tuple[DataFrame, DataFrame]:
    """Return each n-gram's discounted probability (``own``) and materialized per-context statistics.

    ``passed_on`` is the backoff weight: the probability mass left for lower-order n-grams. A context
    may have any number of n-grams, so its aggregates are joined back to them, since a join, unlike
    a window, can be split across tasks. The broadcast is small because only hot words are contexts
    here, and there are fewer of them than shards.
    """
    aggregations, discounted_probs = [], {}
    for fold, fold_discounts in enumerate(discounts.tolist()):
        count = F.col(f"count_{fold}")
        discount = F.lit(fold_discounts)[F.least(count, F.lit(3)).cast("int")]
        aggregations += [
            F.sum(count).alias(f"total_{fold}"),
            F.try_divide(F.sum(discount), F.sum(count)).alias(f"passed_on_{fold}"),
        ]
        if len(gram) == 1:
            aggregations.append(F.count_if(count > 0).alias(f"n_followers_{fold}"))
        discounted_probs[f"own_{fold}"] = F.when(
            count > 0, (count - discount) / F.col(f"total_{fold}")
        )
    context_stats = materialize(counts.groupBy(*gram[1:]).agg(*aggregations))
    broadcast_stats = F.broadcast(context_stats)
    joined = (
        null_safe_join(counts, broadcast_stats, gram[1:])
        if gram[1:]
        else counts.crossJoin(broadcast_stats)
    )
    return joined.withColumns(discounted_probs), context_stats


def _interpolate(level: DataFrame, gram: list[str], n_folds: int) -> DataFrame:
    """Return each n-gram's log gain as ``weight`` and its probability as the next order's ``lower``."""
    columns = []
    for fold in range(n_folds):
        backoff_prob = F.col(f"passed_on_{fold}") * F.col(f"lower_{fold}")
        prob = F.col(f"own_{fold}") + backoff_prob
        columns += _log_weight_column(prob / backoff_prob).alias(
            f"weight_{fold}"
        ), prob.alias(f"lower_{fold}")
    return level.select(*gram, *columns)


def _log_weight_column(factor: Column | str) -> Column:
    return F.rint(F.log(factor) / _LOG_WEIGHT_SCALE).cast("int")


def _log_weight_array(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) / _LOG_WEIGHT_SCALE).astype(np.int32)


def _score_wave(
    texts: DataFrame, model: LanguageModel, wave: TaskWave, n_tasks: int
) -> DataFrame:
    """Compute each document's partial ``weight`` and ``n_tokens`` over the shards in the wave."""
    (order, n_folds, _), layout = model.discounts.shape, model.layout
    weights = (
        table.where(F.col("target").between(*wave.shard_range))
        for table in model.weights
    )
    in_wave = F.col("shard").between(*wave.shard_range)
    sources = [
        *((table, partial(_route_weights, wave)) for table in weights),
        *(
            (table.where(in_wave), partial(_route_stored_weights, wave))
            for table in model.lower
        ),
        (model.texts, partial(_route_training_ngrams, order, n_folds, layout, wave)),
        (texts, partial(_route_scoring_ngrams, order, model.spelling, layout, wave)),
    ]
    score = partial(
        _score_shard, model.base, model.spelling, model.discounts, layout, n_tasks
    )
    partial_scores = relay(sources, len(wave.tasks), score)
    return exchange(
        [partial_scores],
        n_tasks,
        _sum_partial_scores,
        f"{DOC_KEY_SCHEMA}, weight long, n_tokens long",
    )


def _document_salts(batch: pa.RecordBatch) -> np.ndarray:
    doc_ids = (
        batch["doc_id"].fill_null(0) if batch["doc_id"].null_count else batch["doc_id"]
    )
    return mix64(doc_ids.to_numpy() ^ batch["text_key"].to_numpy())


def _score_byte_bigrams(
    spelling: np.ndarray, words: RaggedArray, folds: np.ndarray
) -> np.ndarray:
    bigrams = _byte_bigrams(words)
    weights = spelling.take(np.repeat(folds << 16, bigrams.lengths) | bigrams.values)
    return np.rint(bigrams.holding(weights).sums(float)).astype(np.int64)


def _assign_weight_shards(layout: ShardLayout, rows: Batches) -> Batches:
    """Shard stored weights as contexts, since each is applied one token after its n-gram occurs."""
    for batch in rows:
        tokens = _read_indexed_columns(batch, "token")
        if len(tokens) == 1:
            indices, shards = layout.runs(*tokens)
        else:
            indices = np.arange(len(batch))
            shards = layout.shards(*tokens)
        yield batch.take(indices).append_column("shard", pa.array(shards))


def _route_weights(wave: TaskWave, parcels: Batches) -> Batches:
    return _route_stored_weights(wave, read_packets(parcels))


def _route_stored_weights(wave: TaskWave, rows: Batches) -> Batches:
    for batch in coalesce_batches(rows, _SCORING_BATCH_BYTES):
        indices, tasks = wave.to_all(np.arange(len(batch)), batch["shard"].to_numpy())
        yield batch.drop_columns("shard").take(indices).append_column(
            "shard", pa.array(tasks)
        )


def _route_training_ngrams(
    order: int, n_folds: int, layout: ShardLayout, wave: TaskWave, rows: Batches
) -> Batches:
    for chunk in small_chunks(rows):
        ngrams = Grams.of(chunk["text"], order)
        shards = layout.shards(*ngrams.tokens[1:3])
        indices = wave.served(shards)
        indices = indices[ngrams.tokens[0][indices] != START]
        indices, tasks = wave.to_all(indices, shards[indices])
        folds = _assign_folds(chunk, n_folds)[ngrams.owners(indices)]
        tokens = _to_indexed_columns(
            "token", (token[indices] for token in ngrams.tokens)
        )
        if len(indices):
            yield pa.record_batch({"fold": folds, **tokens, "shard": tasks})


def _route_scoring_ngrams(
    order: int, spelling: np.ndarray, layout: ShardLayout, wave: TaskWave, rows: Batches
) -> Batches:
    """Route each document's n-grams, plus one extra n-gram whose context ends in ``END``.

    A context that ends in a hashed word includes that word's spelling weight, which is applied if
    the word is out of vocabulary.
    """
    for chunk in small_chunks(rows):
        ngrams = Grams.of(decode_utf8(chunk["text"]), order)
        predicted, last, second_last, *_ = ngrams.tokens
        shards = layout.shards(last, second_last)
        indices = wave.served(shards)
        indices = indices[(predicted[indices] != START) | (last[indices] == END)]
        indices, tasks = wave.to_one(
            indices, shards[indices], _document_salts(chunk)[ngrams.owners(indices)]
        )
        if not len(indices):
            continue
        doc_indices = ngrams.owners(indices)
        hashed = np.flatnonzero(last[indices] < 0)
        spelling_weights = np.zeros(len(indices), np.int64)
        folds = _assign_folds(chunk, len(spelling))[doc_indices[hashed]]
        spelling_weights[hashed] = _score_byte_bigrams(
            spelling, ngrams.last_words(indices[hashed]), folds
        )
        tokens = _to_indexed_columns(
            "token", (token[indices] for token in ngrams.tokens)
        )
        columns = {
            **take_doc_keys(chunk, doc_indices),
            **tokens,
            "spelled": spelling_weights,
            "shard": tasks,
        }
        yield pa.record_batch(columns)


def _count_levels(
    order: int, n_folds: int, layout: ShardLayout, parcels: Batches
) -> tuple[int, _Counts, list[_Counts]]:
    """Return a shard's id, its partial counts of hot-context bigrams, and its local counts by order."""
    levels = []
    for batch in coalesce_batches(parcels):
        tokens = _read_indexed_columns(batch, "token")
        train_mask = (batch["fold"].to_numpy() != np.arange(n_folds)[:, None]) | (
            n_folds == 1
        )
        ngrams, counts = zip(*levels, _Counts(tokens[:order], train_mask))
        levels = [
            _Counts(list(map(np.concatenate, zip(*ngrams))), np.hstack(counts)).summed()
        ]
    while len(levels) < order - 1:
        levels.insert(0, levels[0].shortened())
    bigrams, *higher_orders = levels
    is_hot = layout.hot.spread(bigrams.tokens[1]) > 1
    [shard] = layout.shards(tokens[1][:1], tokens[2][:1])
    return shard, bigrams.where(is_hot), [bigrams.where(~is_hot), *higher_orders]


def _count_shard(
    order: int, n_folds: int, layout: ShardLayout, parcels: Batches
) -> Iterator[Columns]:
    shard, hot_bigrams, levels = _count_levels(order, n_folds, layout, parcels)

    def build_rows(length: int, counts: np.ndarray, **columns: np.ndarray) -> Columns:
        n_rows = counts.shape[1]
        null_columns = dict.fromkeys(
            ("tallied", "token_0", "token_1"), pa.nulls(n_rows)
        )
        key_columns = {
            "shard": np.full(n_rows, shard),
            "length": np.full(n_rows, length),
        }
        return {
            **null_columns,
            **key_columns,
            **columns,
            **_to_indexed_columns("count", counts),
        }

    for tokens, counts in (levels[0].shortened(), hot_bigrams):
        yield build_rows(len(tokens), counts, **_to_indexed_columns("token", tokens))
    for tokens, counts in levels:
        counts_of_counts = [
            np.bincount(
                row[row < _COUNT_OF_COUNTS_BINS], minlength=_COUNT_OF_COUNTS_BINS
            )
            for row in counts
        ]
        yield build_rows(
            len(tokens),
            np.array(counts_of_counts),
            tallied=np.arange(_COUNT_OF_COUNTS_BINS),
        )


def _estimate_level(
    level: _Counts, discounts: np.ndarray, lower_probs: np.ndarray
) -> tuple[_Values, _Values, _Values]:
    """Return the contexts' log backoff weights, and the n-grams' log gains and probabilities."""
    codes, keys = pd.factorize(_ngram_hash(level.tokens[1:]))

    def estimate_fold(
        counts: np.ndarray, fold_discounts: np.ndarray, fold_lower_probs: np.ndarray
    ) -> tuple:
        ngram_discounts = fold_discounts.take(counts, mode="clip")
        totals, discount_totals = (
            np.bincount(codes, values, len(keys))
            for values in (counts, ngram_discounts)
        )
        backoff = np.divide(
            discount_totals, totals, out=np.ones(len(keys)), where=totals > 0
        )
        backoff_prob = backoff[codes] * fold_lower_probs
        prob = (counts - ngram_discounts) / np.maximum(totals, 1)[codes] + backoff_prob
        ratios = np.divide(
            prob, backoff_prob, out=np.ones(len(prob)), where=backoff_prob > 0
        )
        return _log_weight_array(backoff), _log_weight_array(ratios), prob

    weights, gains, probs = zip(
        *map(estimate_fold, level.counts, discounts, lower_probs)
    )
    ngram_keys = _ngram_hash(level.tokens)
    return (
        _Values.of(keys, weights),
        _Values.of(ngram_keys, gains),
        _Values.of(ngram_keys, probs),
    )


class _ModelShard:
    """One shard of the models, as lookup tables indexed by n-gram length."""

    def __init__(self, order: int):
        self.stored, self.lower = (
            {length: [] for length in range(1, order + 1)} for _ in range(2)
        )
        self.counted: dict[int, tuple[_Values, _Values]] = {}

    def add_stored(self, rows: pa.RecordBatch) -> None:
        tokens = _read_indexed_columns(rows, "token")
        weights = _read_indexed_columns(rows, "weight")
        if weights:
            codes, keys = pd.factorize(_ngram_hash(tokens))
            sums = _sum_by_code(codes, np.nan_to_num(weights), len(keys))
            is_seen = _sum_by_code(codes, ~np.isnan(weights), len(keys)) > 0
            self.stored[len(tokens)].append(
                (_Values.of(keys, sums), _Values.of(keys, is_seen))
            )
        else:
            probs = np.nan_to_num(_read_indexed_columns(rows, "lower"))
            self.lower[len(tokens)].append(_Values.of(_ngram_hash(tokens), probs))

    def add_counted(self, levels: list[_Counts], discounts: np.ndarray) -> None:
        for length, level in enumerate(levels, 2):
            suffix_keys = _ngram_hash(level.tokens[:-1])
            lower_probs = np.zeros(level.counts.shape)
            for table in self.lower.pop(length - 1):
                lower_probs += table.values.take(table.columns(suffix_keys), axis=1)
            weights, gains, probs = _estimate_level(
                level, discounts[length - 1], lower_probs
            )
            self.counted[length] = weights, gains
            self.lower[length].append(probs)
        self.lower.clear()

    def score(
        self, ngrams: pa.RecordBatch, base: np.ndarray, spelling: np.ndarray
    ) -> Columns:
        """Sum n-gram weights per document, looking up an n-gram only if its context was observed."""
        tokens = _read_indexed_columns(ngrams, "token")
        folds = _assign_folds(ngrams, len(base))
        is_predicted = tokens[0] != START
        context_keys = _suffix_hashes(tokens[1:])
        scores = base[folds] * is_predicted
        is_oov = np.ones(len(ngrams), bool)
        for length, keys in enumerate(context_keys, 1):
            for weights, seen in self.stored[length]:
                columns = weights.columns(keys)
                scores += weights.at(columns, folds)
                if length == 1:
                    is_oov &= ~seen.at(columns, folds)
        scores += ngrams["spelled"].to_numpy() * is_oov
        packed_oov = np.flatnonzero(is_oov & (tokens[1] > END))
        scores[packed_oov] += _score_byte_bigrams(
            spelling, unpack_tokens(tokens[1][packed_oov]), folds[packed_oov]
        )
        for length, (weights, gains) in self.counted.items():
            columns = weights.columns(context_keys[length - 2])
            scores += weights.at(columns, folds)
            known = np.flatnonzero(columns >= 0)
            columns = gains.columns(
                _ngram_hash(token[known] for token in tokens[:length])
            )
            scores[known] += gains.at(columns, folds[known])
        doc_ids = ngrams["doc_id"]
        key_columns = doc_ids.fill_null(0), doc_ids.is_null(), ngrams["text_key"]
        doc_starts = np.flatnonzero(
            is_run_start(*(column.to_numpy(False) for column in key_columns))
        )
        return {
            **take_doc_keys(ngrams, doc_starts),
            "weight": np.add.reduceat(scores, doc_starts),
            "n_tokens": np.add.reduceat(is_predicted, doc_starts, dtype=np.int64),
        }


def _score_shard(
    base: np.ndarray,
    spelling: np.ndarray,
    discounts: np.ndarray,
    layout: ShardLayout,
    n_tasks: int,
    parcels: Batches,
) -> Batches:
    """Load the shard's model data, which arrives first, then score the n-grams as a stream."""
    order, n_folds, _ = discounts.shape
    shard = _ModelShard(order)
    for columns, batches in groupby(parcels, lambda batch: batch.column_names):
        if "spelled" in columns:
            for ngrams in coalesce_batches(batches, _SCORING_BATCH_BYTES):
                scores = pa.record_batch(shard.score(ngrams, base, spelling))
                yield scores.append_column(
                    "shard", pa.array(hash_to_bucket(_document_salts(scores), n_tasks))
                )
        elif "fold" in columns:
            shard.add_counted(
                _count_levels(order, n_folds, layout, batches)[-1], discounts
            )
        else:
            shard.add_stored(pa.concat_batches(list(batches)))


def _sum_partial_scores(parcels: Batches) -> Iterator[Columns]:
    sum_cols = "weight", "n_tokens"
    for partial_scores in coalesce_batches(parcels):
        by_document = pa.table(partial_scores).group_by(
            list(DOC_KEY), use_threads=False
        )
        for sums in by_document.aggregate(
            [(name, "sum") for name in sum_cols]
        ).to_batches():
            yield {
                **batch_to_columns(sums),
                **{name: sums[f"{name}_sum"] for name in sum_cols},
            }
