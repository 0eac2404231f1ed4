"""Test the language model against a reference Kneser-Ney, and the filter on synthetic junk text."""

import gc
from collections import Counter, defaultdict
from itertools import pairwise
from math import log
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from colophon.llm import gram_shards, kneser_ney
from colophon.llm.corpus import decode_utf8, map_batches, valid_utf8_text
from colophon.llm.exchange import HotKeys, read_packets
from colophon.llm.kneser_ney import (
    END,
    START,
    compute_log_perplexities,
    train_language_model,
)
from colophon.llm.perplexity_filter import apply_perplexity_filter
from colophon.llm.words import count_byte_pairs, locate_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_rows

COLUMNS_WITH_LANG = ("doc_id", "text", "lang")


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sentences, order, n_tokens):
        self.order, self.n_tokens = order, n_tokens
        raw_counts = Counter(
            ngram[i:]
            for tokens in sentences
            for ngram in self.grams(tokens)
            for i in range(order)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in raw_counts.items():
            adjusted_count = (
                count
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = adjusted_count
            counts_of_counts[len(ngram) - 1][adjusted_count] += 1
        self.discounts = {
            length: self.estimate(n) for length, n in counts_of_counts.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, tokens):
        padded = (*[START] * (self.order - 1), *tokens, END)
        return [padded[i : i + self.order] for i in range(len(tokens) + 1)]

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.n_tokens
        )
        if not (token_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = self.discounts[len(ngram) - 1]
        count = token_counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(n, 3)] for n in token_counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(token_counts.values())


def build_spelling_model(sentences):
    """Return a function that computes a word's log probability under a byte bigram model."""

    def get_byte_pairs(word):
        return pairwise(f" {word} ".encode())

    pair_counts = Counter(
        pair for words in sentences for word in words for pair in get_byte_pairs(word)
    )
    context_counts = Counter(first for first, _ in pair_counts.elements())
    return lambda word: sum(
        log((pair_counts[a, b] + 1) / (context_counts[a] + 256))
        for a, b in get_byte_pairs(word)
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_join_matches_reference_model(spark, monkeypatch, order):
    # Use enough shards that the most frequent token bigrams become hot keys.
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_SHARD", 20_000)
    rng = Random(order)
    training_rows = [
        (doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(120)
    ]
    unseen_rows = [(200 + i, generate_text(rng, 40).title() + " x$$") for i in range(5)]
    scoring_rows = [
        *training_rows[:40],
        *unseen_rows,
        *((doc_id, "ka") for doc_id in range(300, 700)),
        *EDGE_CASE_ROWS,
    ]
    model = train_language_model(make_documents_df(spark, training_rows), order)

    sentences = [split_words(text) for _, text in training_rows]
    vocab = {word for words in sentences for word in words}
    tokens = [*vocab, END, None]
    reference = ReferenceKneserNey(sentences, order, len(tokens))
    spelling_log_prob = build_spelling_model(sentences)
    assert reference.discounts[1] != [0, 0.5, 1, 1.5]
    for context in list(reference.followers)[:10]:
        probabilities = (reference.probability((*context, token)) for token in tokens)
        assert sum(probabilities) == pytest.approx(1)

    expected = []
    for doc_id, text in dict.fromkeys(scoring_rows):
        words = split_words(text)
        ngram_counts = Counter(reference.grams(words))
        oov_log_prob = sum(
            spelling_log_prob(word) for word in words if word not in vocab
        )
        log_prob = oov_log_prob + sum(
            n * log(reference.probability(ngram)) for ngram, n in ngram_counts.items()
        )
        expected.append((str(doc_id), -log_prob / (len(words) + 1)))
    actual = collect_rows(
        compute_log_perplexities(make_documents_df(spark, scoring_rows), model),
        "doc_id",
        "log_perplexity",
    )
    actual = sorted((str(doc_id), score) for doc_id, score in actual)
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-4)) for doc_id, score in sorted(expected)
    ]


def test_rare_words_keep_counts_and_contexts_in_large_vocabulary(spark):
    common_text = " ".join(f"w{number}" for number in range(5000))
    training_texts = [common_text] * 21 + ["rare pair"] * 20
    texts = ["rare pair", "pair rare", "rair pare", f"rair pa{'re' * 20}"]
    model = train_language_model(
        make_documents_df(spark, list(enumerate(training_texts)))
    )
    scores_df = compute_log_perplexities(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    seen, swapped, unseen, longer_unseen = (
        row[-1] for row in sorted(collect_rows(scores_df))
    )
    assert seen < swapped < unseen < longer_unseen


def test_per_language_thresholds_reject_junk(spark):
    rng = Random(0)
    syllables = {
        "plain": "ka lo",
        "rich": "ber dun fil gos hap jun kem lit mos nur pax",
    }
    clean_rows = [
        (doc_id, generate_text(rng, 80, syllables[lang]), lang)
        for doc_id, lang in enumerate(["plain", "rich"] * 400)
    ]
    junk_rows = [
        (1001, generate_text(rng, 80, "ka lo").replace(" ", "$$ "), "plain"),
        (1002, generate_text(rng, 80, syllables["rich"]).upper(), "rich"),
        (1003, generate_text(rng, 80, syllables["rich"]), "plain"),
        (1004, "ber " * 80, "rich"),
    ]
    unlabelled_rows = [
        (1005, clean_rows[701][1], None),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    docs = make_documents_df(
        spark, [*clean_rows, *junk_rows, *unlabelled_rows], COLUMNS_WITH_LANG
    )
    scored_df = apply_perplexity_filter(docs, docs.where("doc_id BETWEEN 0 AND 599"))
    rows = collect_rows(scored_df, "doc_id", "kept", "highest")
    kept_ids = {doc_id for doc_id, is_kept, _ in rows if is_kept}
    upper_bounds = {doc_id: bound for doc_id, _, bound in rows}
    assert len(rows) == len(clean_rows) + len(junk_rows) + len(unlabelled_rows)
    assert len(kept_ids & set(range(600, 800))) >= 190
    assert kept_ids.isdisjoint(doc_id for doc_id, *_ in junk_rows)
    assert kept_ids.isdisjoint(
        doc_id for doc_id, text in EDGE_CASE_ROWS[2:] if not split_words(text)
    )
    assert upper_bounds[0] < upper_bounds[1] and 1005 in kept_ids


def test_out_of_fold_scores_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_SHARD", 1000)
    rng = Random(0)
    records = [(doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(100)]
    docs = make_documents_df(spark, records)
    rows = collect_rows(
        compute_log_perplexities(docs, train_language_model(docs, n_folds=5))
    )
    assert len(rows) == len(records)
    for doc_id, text_key, score in rows:
        sentences = [
            split_words(records[other_id][1])
            for other_id, other_key, _ in rows
            if (other_key - text_key) % 5
        ]
        vocab, words = {word for words in sentences for word in words}, split_words(
            records[doc_id][1]
        )
        reference, spelling_log_prob = ReferenceKneserNey(
            sentences, 3, len(vocab) + 2
        ), build_spelling_model(sentences)
        log_prob = sum(
            log(reference.probability(ngram)) for ngram in reference.grams(words)
        )
        log_prob += sum(spelling_log_prob(word) for word in words if word not in vocab)
        assert score == pytest.approx(-log_prob / (len(words) + 1), abs=1e-4)


def test_language_with_few_trusted_documents_has_its_own_thresholds(spark):
    rng = Random(0)
    rich_syllables = "ber dun fil gos hap jun kem lit mos nur pax"
    trusted_rows = [
        (doc_id, generate_text(rng, 80, rich_syllables), "rich")
        for doc_id in range(200)
    ]
    trusted_rows += [
        (doc_id, generate_text(rng, 80, "ka lo"), "rare") for doc_id in range(200, 212)
    ]
    trusted_rows += [(212, generate_text(rng, 80, rich_syllables), "single")]
    clean_rows = [
        (doc_id, generate_text(rng, 80, "ka lo"), "rare") for doc_id in range(300, 350)
    ]
    clean_rows += [
        (350, generate_text(rng, 80, rich_syllables), "single"),
        (351, generate_text(rng, 80, rich_syllables), "new"),
    ]
    # Synthetic data: ordinary text in one language, labelled as another.
    mislabelled_row = (400, generate_text(rng, 80, rich_syllables), "rare")
    docs = make_documents_df(
        spark, [*trusted_rows, *clean_rows, mislabelled_row], COLUMNS_WITH_LANG
    )
    kept_by_id = dict(
        collect_rows(
            apply_perplexity_filter(docs, docs.where("doc_id < 300")), "doc_id", "kept"
        )
    )
    assert not kept_by_id[400] and all(kept_by_id[doc_id] for doc_id, *_ in clean_rows)


@pytest.mark.parametrize("records", [[], [(1, "some words", "en"), (2, None, None)]])
def test_drops_only_blank_documents_without_trusted_text(spark, records):
    scored_df = apply_perplexity_filter(
        make_documents_df(spark, records, COLUMNS_WITH_LANG),
        make_documents_df(spark, []),
    )
    assert sorted(collect_rows(scored_df, "doc_id", "kept")) == [
        (doc_id, bool(text)) for doc_id, text, _ in records
    ]


def test_model_does_not_store_one_row_per_ngram(spark):
    rng = Random(0)
    words = [f"w{number}" for number in range(100)]
    records = [(doc_id, " ".join(rng.choices(words, k=500))) for doc_id in range(100)]
    model = train_language_model(make_documents_df(spark, records), n_folds=5)
    assert sum(table.count() for table in model.tables) < 100 * 500 / 20


def test_words_share_a_token_only_if_equal():
    # Synthetic data: words of every length that differ by one byte.
    affixes = ["", "\x00", "\x01", "b", "\xe9"]
    texts = [
        f"{'a' * n}{affix}\t{affix}{'a' * n}" for n in range(35) for affix in affixes
    ]
    texts += [text or "" for _, text in EDGE_CASE_ROWS]
    tokens = locate_words(pa.array(texts)).tokens()
    words = [word for text in texts for word in split_words(text)]
    assert tokens.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, tokens.values)))
        == len(set(words))
        == len(set(tokens.values))
    )


def test_each_wave_shuffles_a_subset_of_shards_without_changing_scores(
    spark, monkeypatch
):
    def spy_exchange(sources, n_shards, combine, schema, original=kneser_ney.exchange):
        if combine is not kneser_ney._sum_partial_scores:
            shard_counts.append(n_shards)
        return original(sources, n_shards, combine, schema)

    def spy_relay(sources, n_shards, combine, original=kneser_ney.relay):
        shard_counts.append(n_shards)
        return original(sources, n_shards, combine)

    rng, shard_counts = Random(0), []
    records = [
        (doc_id, generate_text(rng, 30) + " of the" * 20) for doc_id in range(60)
    ]
    training_df = make_documents_df(spark, records)
    docs = make_documents_df(spark, [*records, (60, "ka " * 20_000)])
    monkeypatch.setattr(kneser_ney, "exchange", spy_exchange)
    monkeypatch.setattr(kneser_ney, "relay", spy_relay)
    single_wave_scores = collect_rows(
        compute_log_perplexities(docs, train_language_model(training_df, n_folds=2))
    )
    monkeypatch.setattr(gram_shards, "_TEXT_BYTES_PER_WAVE", 10_000)
    multi_wave_scores = collect_rows(
        compute_log_perplexities(docs, train_language_model(training_df, n_folds=2))
    )
    assert sorted(multi_wave_scores) == sorted(single_wave_scores)
    assert (
        sum(shard_counts[2:]) == sum(shard_counts[:2])
        and max(shard_counts[2:]) <= min(shard_counts[:2]) / 2
    )


def test_filter_does_not_materialize_one_row_per_ngram(spark, monkeypatch):
    def spy_parquet(writer, path, original=DataFrameWriter.parquet, **options):
        original(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    rng = Random(0)
    words = [f"w{number}" for number in range(100)]
    row_counts = []
    records = [
        (doc_id, " ".join(rng.choices(words, k=500)), "en") for doc_id in range(100)
    ]
    docs = make_documents_df(spark, records, COLUMNS_WITH_LANG)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert apply_perplexity_filter(docs, docs).count() == 100
    assert max(row_counts) < 100 * 500 / 20


def test_skips_ngram_lookup_for_unseen_context(monkeypatch):
    def spy_get_indexer(index, keys, original=pd.Index.get_indexer):
        lookup_sizes.append(len(keys))
        return original(index, keys)

    def make_text_batches(text):
        return [pa.record_batch({"doc_id": [1], "text_key": [0], "text": [text]})]

    layout = gram_shards.ShardLayout(
        1, HotKeys(np.zeros(0, np.int64), np.zeros(0, np.int64))
    )
    [wave], spelling, lookup_sizes = (
        gram_shards.plan_waves(np.ones(1, np.int64), 1),
        np.zeros((1, 1 << 16)),
        [],
    )
    batches = [
        pa.record_batch({"token_0": [END], "weight_0": [1]}),
        pa.record_batch({"token_0": [END], "lower_0": [0.5]}),
        *kneser_ney._route_training_ngrams(
            3, 1, layout, wave, make_text_batches("ka lo ka")
        ),
        *kneser_ney._route_scoring_ngrams(
            3, spelling, layout, wave, make_text_batches("ber dun " * 500)
        ),
    ]
    monkeypatch.setattr(pd.Index, "get_indexer", spy_get_indexer)
    base = np.zeros(1, np.int64)
    discounts = np.tile([0, 0.5, 1, 1.5], (3, 1, 1))
    [scored_batch] = kneser_ney._score_shard(
        base, spelling, discounts, layout, 1, batches
    )
    assert scored_batch["n_tokens"].to_pylist() == [1001]
    assert sum(lookup_sizes) < 3.1 * 1001


def test_byte_pairs_are_counted_within_words_only():
    texts = [
        "ka  lo\tka\r\n",
        "\x08\x0e \x1f!",
        "",
        *(text or "" for _, text in EDGE_CASE_ROWS),
    ]
    padded_words = (
        f" {word} ".encode() for text in texts for word in split_words(text)
    )
    counts = count_byte_pairs(pa.array(texts))
    actual = {
        divmod(pair, 256): counts[pair] for pair in np.flatnonzero(counts).tolist()
    }
    assert actual == Counter(pair for word in padded_words for pair in pairwise(word))


def test_decode_utf8_matches_spark_on_invalid_input(spark):
    # Synthetic data: stray, truncated, overlong and surrogate sequences mixed with valid UTF-8.
    rng = Random(0)
    alphabet = bytes.fromhex("2061808f909fa0bfc0c2dfe0e1edeff0f1f4f5ff")
    texts = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(20_000)]
    data = pa.array(texts)
    repaired_df = spark.createDataFrame(pa.table({"text": data})).select(
        valid_utf8_text()
    )
    assert decode_utf8(data).to_pylist() == [
        text for (text,) in collect_rows(repaired_df)
    ]


def test_wave_can_select_shards_without_reading_one_row_per_word(spark):
    rng = Random(0)
    words = [f"w{number}" for number in range(1000)]
    records = [(doc_id, " ".join(rng.choices(words, k=2000))) for doc_id in range(100)]
    model = train_language_model(make_documents_df(spark, records), n_folds=5)
    weight_tables = [df.toArrow() for df in model.weights]
    assert sum(map(len, weight_tables)) < len(words) / 10
    n_records = sum(
        len(batch)
        for table in weight_tables
        for batch in read_packets(table.to_batches())
    )
    assert len(words) < n_records < 100 * 2000 / 20


def test_worker_gc_does_not_scan_imported_modules_after_each_task(spark):
    def check_gc_scans_numpy(batches):
        for _ in batches:
            yield {"searched": [any(obj is vars(np) for obj in gc.get_objects())]}

    assert set(
        collect_rows(
            map_batches(spark.range(8), check_gc_scans_numpy, "searched boolean")
        )
    ) == {(False,)}
