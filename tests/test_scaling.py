"""Test that the skew-handling utilities match naive results while distributing the work."""

import re
from fractions import Fraction
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from colophon.operators import similarity
from colophon.operators.similarity import jaccard_join, edit_distance_join
from colophon.scaling.joins import (
    null_safe_join,
    matched,
    join_many_to_many,
    filter_by_batch_keys,
    unmatched,
)
from colophon.scaling.ordering import (
    number_rows,
    with_previous_maximum,
    with_previous_values,
)
from colophon.scaling.work import split_into_batches
from colophon.sinks import sheets
from colophon.storage.scratch import (
    materialize,
    drop_materialized,
    get_shared_folder,
    short_lived,
)
from tests import plain
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
    sum_shuffle_metric,
)


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling auto-broadcast and lowering the skew threshold to 4 KB.

    None of the library's recommended join settings are in effect.
    """
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        },
    ):
        yield


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a skewed DataFrame in which a third of the rows have a null key."""
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 500)
    value = F.when(F.col("id") % 1000 < 10, F.col("id"))
    columns = {"key": key, "order": F.xxhash64("id"), "value": value}
    return spark.range(9000, numPartitions=8).withColumns(columns)


def test_number_rows_handles_group_spanning_partitions(skewed):
    window = Window.partitionBy("key").orderBy(F.desc("order"))
    numbered_df = number_rows(skewed, ["key"], [F.desc("order")], "place")
    assert len(numbered_df.inputFiles()) == 16
    assert_same_rows(
        numbered_df, skewed.withColumn("place", F.row_number().over(window))
    )


def test_previous_values_propagate_across_partitions(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumn("previous", F.last("value", True).over(window))
    assert_same_rows(
        with_previous_values(skewed, ["key"], ["id"], ["value"]), expected_df
    )


def test_previous_maximum_propagates_across_partitions(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumn("previous", F.max("value").over(window))
    assert_same_rows(
        with_previous_maximum(skewed, ["key"], ["order"], "value"), expected_df
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(skewed):
    joined_df = null_safe_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 9000
    assert "skew=true" in get_physical_plan(joined_df)


def test_hot_key_is_split_when_batch_is_joined_to_filtered_table(spark, skewed):
    batch_df = skewed.fillna({"key": 0})
    target_df = spark.range(500).toDF("key")
    joined_df = null_safe_join(
        batch_df, filter_by_batch_keys(target_df, batch_df, ["key"]), ["key"], "left"
    )
    assert len(joined_df.collect()) == 9000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("match", [matched, unmatched])
def test_unique_keys_are_shuffled_once_and_hot_key_is_still_split(spark, skewed, match):
    keys_df = spark.createDataFrame([(None,), (1,), (2,), (777,)], "key BIGINT")
    result_df = match(skewed, keys_df, ["key"], unique=True)
    assert_same_rows(result_df.collect(), match(skewed, keys_df, ["key"]))
    assert sum_shuffle_metric(result_df, "shuffleRecordsWritten") == 9000 + 4
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("hot_side", [1, -1])
def test_outer_join_splits_hot_key_on_either_side(spark, skewed, hot_side):
    keys_df = spark.range(400, 601).select(F.nullif("id", F.lit(600)).alias("key"))
    joined_df = join_many_to_many(*[skewed, keys_df][::hot_side], ["key"], "outer")
    assert len(joined_df.collect()) == 9100
    assert "skew=true" in get_physical_plan(joined_df)


def test_outer_join_shuffles_each_side_once(spark, skewed):
    right_df = spark.range(400, 600).select(
        F.col("id").alias("key"), F.hash("id").alias("payload")
    )
    joined_df = join_many_to_many(skewed, right_df, ["key"], "outer")
    joined_df.collect()
    final_plan = get_physical_plan(joined_df).partition("Initial Plan")[0]
    # One shuffle per side, plus one for the key counts that both sides reuse.
    assert len(re.findall(r"- Exchange", final_plan)) == 3


def test_sheet_part_files_are_independent_of_other_partitions(spark, tmp_path):
    small_df, large_df = (
        spark.range(1, n + 1).withColumn("size", F.lit(n)) for n in (5000, 200_000)
    )
    for name, df in {"alone": small_df, "beside": small_df.union(large_df)}.items():
        sheets.write_sheets(
            df, f"{tmp_path}/{name}", ["size"], "id", ["id"], None, 30_000
        )
    [standalone_part], [union_part] = (
        list(tmp_path.glob(f"{subdir}/size=5000/*")) for subdir in ("alone", "beside")
    )
    assert standalone_part.read_bytes() == union_part.read_bytes()
    parts = sorted(tmp_path.glob("beside/size=200000/*"))
    assert len(parts) == 7 and len({part.name.split("-")[1] for part in parts}) > 1
    assert [part.read_text().split() for part in parts] == [
        ["id", *map(str, range(1, 200_001)[start : start + 30_000])]
        for start in range(0, 200_000, 30_000)
    ]


@pytest.mark.parametrize(
    "keys", [[5], [7, 7, 7, 8], [-(2**63), -1, 2**62 + 1, 2**63 - 1]]
)
def test_batches_contain_each_row_exactly_once(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key BIGINT")
    assert [
        key
        for batch in split_into_batches(df, "key", 3)
        for (key,) in sorted(collect_rows(batch))
    ] == keys


def test_short_lived_scope_removes_only_its_own_tables(spark):
    def all_exist(files):
        return all(Path(file.removeprefix("file:")).exists() for file in files)

    outer_files = materialize(spark.range(3)).inputFiles()
    with short_lived(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
        assert all_exist(scoped_files)
    assert all_exist(outer_files) and not all_exist(scoped_files)


def test_drop_materialized_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(spark.range(3))
    drop_materialized(external_df, materialized_df.limit(1))
    assert external_df.count() == materialized_df.count() == 3
    drop_materialized(materialized_df)
    assert not Path(
        materialized_df.inputFiles()[0].removeprefix("file:")
    ).parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("most_direct_pairs", [0, 10_000])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, most_direct_pairs):
    monkeypatch.setattr(similarity, "_MOST_DIRECT_PAIRS", most_direct_pairs)
    rng, alphabet = Random(0), "ab \x00\xe9\U0001f600"

    def apply_random_edits(text):
        for _ in range(rng.randrange(6)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice([*alphabet, ""])
                + text[index + rng.randrange(2) :]
            )
        return text

    right = ["".join(rng.choices(alphabet, k=length)) for length in [*range(40), 2000]]
    left = [apply_random_edits(text) for text in right * 4]
    input_dfs = (
        spark.createDataFrame(enumerate(texts), ["id", "text"])
        for texts in (left, right)
    )
    expected = [
        (i, j, distance)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if (distance := plain.bounded_edit_distance(a, b, limit=3)) <= 3
    ]
    assert_same_rows(edit_distance_join(*input_dfs, [], 3), expected)


@pytest.mark.parametrize(("n_scopes", "gets_signatures"), [(100, False), (1, True)])
def test_signatures_are_shuffled_only_for_large_scopes(
    spark, as_if_large, n_scopes, gets_signatures
):
    columns = {
        "scope": F.col("id") % n_scopes,
        "text": F.sha2(F.col("id").cast("string"), 256),
    }
    texts_df = spark.range(1000).withColumns(columns)
    pairs_df = edit_distance_join(texts_df, texts_df, ["scope"], 3)
    assert sorted(pairs_df.collect()) == [(key, key, 0) for key in range(1000)]
    assert (
        sum_shuffle_metric(pairs_df, "shuffleRecordsWritten") > 20 * 1000
    ) == gets_signatures


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3), Fraction(1)])
def test_jaccard_join_matches_brute_force_across_set_sizes(spark, threshold):
    rng = Random(0)
    vocabulary = [f"w{number}" for number in range(150)]
    right = [set(rng.sample(vocabulary, size)) for size in [*range(1, 40), 100]]
    left = [
        set(rng.sample(sorted(words), max(len(words) - n_removed, 1)))
        | set(rng.sample(vocabulary, n_added))
        for words in right * 5
        for n_removed, n_added in [
            (0, 0),
            (1, 1),
            (len(words) // 5, 0),
            (0, len(words) // 4),
            (3, 2),
        ]
    ]
    input_dfs = (
        spark.createDataFrame(
            enumerate(map(list, word_sets)), "id INT, words ARRAY<STRING>"
        )
        for word_sets in (left, right)
    )
    expected = [
        (i, j, len(a & b) / len(a | b))
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert_same_rows(jaccard_join(*input_dfs, threshold), expected)
