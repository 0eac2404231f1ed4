"""Test exactly-once delivery in the batched shuffle, and document joins with and without broadcast."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from colophon.llm import corpus, exchange
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings


@pytest.mark.parametrize("fan_out", [exchange.FAN_OUT, 2])
def test_shard_receives_its_records_in_source_order(spark, monkeypatch, fan_out):
    def route(batches):
        for batch in batches:
            yield batch.append_column("shard", pa.array(batch["id"].to_numpy() % 5))

    def combine(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        yield {
            "ids": [sorted(ids)],
            "in_order": [bool((np.diff(ids // 100) >= 0).all())],
        }

    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    sources = [(spark.range(start, start + 100), route) for start in (0, 100)]
    result_df = exchange.exchange(
        sources, 5, combine, "ids array<long>, in_order boolean"
    )
    assert sorted(collect_rows(result_df)) == [
        (list(range(shard, 200, 5)), True) for shard in range(5)
    ]


def test_hot_key_is_spread_across_shards_in_proportion_to_its_frequency(spark):
    skewed_df = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(-7)
    )
    hot_keys = exchange.find_hot_keys(
        skewed_df, 1, lambda batches: (batch[0].to_numpy() for batch in batches), 30
    )
    assert hot_keys.spread(np.array([-7, 1, 5000])).tolist() == [10, 1, 1]


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (1, False)])
def test_anti_join_broadcasts_only_within_row_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", limit)
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    dropped_rows = [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[5], EDGE_CASE_ROWS[7]]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        remaining_df = corpus.without(
            docs, corpus.select_keyed_texts(make_documents_df(spark, dropped_rows))
        )
        assert ("Broadcast" in get_physical_plan(remaining_df)) == broadcast
    assert remaining_df.columns == docs.columns
    assert_same_rows(
        remaining_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row not in dropped_rows],
    )


def test_trusted_documents_require_positive_labels_and_no_negative_label(spark):
    label_rows = [
        (1, 1, 0),
        (1, 1, None),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    docs = make_documents_df(
        spark, [(doc_id, "text") for doc_id in (1, 2, 3, 4, 5, None)]
    )
    assert collect_rows(corpus.filter_trusted_documents(docs, labels_df), "doc_id") == [
        (1,)
    ]
