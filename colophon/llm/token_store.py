"""Store a corpus as one stream of token ids in ``doc_id`` order, in entropy-coded blocks.

A store is a directory of two Parquet tables. ``frequencies`` is the corpus-wide frequency table
used to encode every block. ``blocks`` has one row per block: its ``start`` in the stream, the ids
and lengths of its documents, and a ``payload`` in the format described in ``rans``. Blocks contain
whole documents and are independent, so any number of tasks can read them in parallel.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from colophon.llm.arrays import RaggedArray, offsets_from_sizes
from colophon.llm.corpus import (
    Batches,
    Columns,
    join_null_safe,
    chunks,
    batch_to_columns,
    select_keyed_texts,
    map_batches,
    choose_task_count,
    total_text_bytes,
)
from colophon.llm.rans import RansCoder, ids_crc32, quantize_frequencies
from colophon.llm.tokenizing import TextEncoder
from colophon.storage.scratch import materialize, drop_materialized


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize every text, append ``end_id``, and write the stream to a new ``folder``.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library; no special tokens are added.
    A null or empty text produces only ``end_id``. Duplicate rows are all written, rows that share
    an id are ordered by a hash of their text, and null ids sort last. Each task processes
    ``shard_bytes`` of text and writes its blocks to its own partition directory.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    # The last sort key lets duplicates of one row spread across several shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_key", "origin"]
    sorted_docs = (
        select_keyed_texts(docs)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(
            choose_task_count(docs, total_text_bytes(docs), shard_bytes), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
    )
    raw_blocks = materialize(
        map_batches(
            sorted_docs.select("doc_id", "text", F.spark_partition_id().alias("shard")),
            partial(_tokenize_shard, shared, end_id, id_type),
            "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,"
            " tally map<int, long>, ids binary",
        )
    )
    counts = (
        raw_blocks.select(F.explode("tally"))
        .groupBy("key")
        .sum("value")
        .toArrow()
        .sort_by("key")
    )
    ids = counts[0].to_numpy()
    frequencies = quantize_frequencies(counts[1].to_numpy())
    freq_table = docs.sparkSession.createDataFrame(
        pa.table({"id": ids, "frequency": frequencies})
    )
    freq_table.coalesce(1).write.parquet(f"{folder}/frequencies")
    blocks = map_batches(
        join_null_safe(
            raw_blocks.drop("tally"), _compute_shard_offsets(raw_blocks), ["shard"]
        ),
        partial(_encode, RansCoder(ids, frequencies), id_type),
        "shard int, start long, doc_ids array<long>, lengths array<long>, payload binary",
    )
    writer = blocks.sortWithinPartitions("shard", "start").write.partitionBy("shard")
    writer.parquet(f"{folder}/blocks", compression="none")
    drop_materialized(raw_blocks)


def read_token_store(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify every block.

    Returns ``doc_id, start, n_tokens, ids_crc32``, plus ``ids`` if ``with_ids`` is true.
    A corrupt block fails the job with ``CorruptBlockError``.
    """
    freq_table = spark.read.parquet(f"{folder}/frequencies").toArrow()
    coder = RansCoder(freq_table["id"].to_numpy(), freq_table["frequency"].to_numpy())
    block_schema = (
        "start long, doc_ids array<long>, lengths array<long>, payload binary"
    )
    output_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(
        spark.read.schema(block_schema).parquet(f"{folder}/blocks"),
        partial(_decode_blocks, coder),
        f"{output_schema}, ids array<int>" if with_ids else output_schema,
    )


def _tokenize_shard(
    shared: Broadcast, end_id: int, id_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    """Tokenize one shard into blocks of raw token ids, each with its ``offset`` in the shard."""
    # Workers reuse broadcast values across tasks, so each worker loads the tokenizer only once.
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    offset = 0
    for chunk in chunks(batches):
        ids = shared.value["encoder"](chunk["text"]).padded(end_id, after=1)
        counts = np.bincount(ids.values)
        used_ids = np.flatnonzero(counts).astype(np.int32)
        yield {
            "shard": chunk["shard"][:1],
            "offset": [offset],
            "n_tokens": [len(ids.values)],
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "lengths": [ids.lengths],
            "tally": pa.MapArray.from_arrays(
                [0, len(used_ids)], used_ids, counts[used_ids]
            ),
            "ids": [ids.values.astype(id_type).tobytes()],
        }
        offset += len(ids.values)


def _compute_shard_offsets(raw_blocks: DataFrame) -> DataFrame:
    """Return each shard's offset in the stream. The global window sees only one row per shard."""
    sizes = raw_blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    return sizes.select("shard", shard_start.alias("shard_start"))


def _encode(coder: RansCoder, id_type: np.dtype, batches: Batches) -> Iterator[Columns]:
    for chunk in chunks(batches, "ids"):
        yield {
            **batch_to_columns(chunk),
            "start": pc.add(chunk["shard_start"], chunk["offset"]),
            "payload": [
                coder.encode(np.frombuffer(ids.as_py(), id_type))
                for ids in chunk["ids"]
            ],
        }


def _decode_blocks(coder: RansCoder, batches: Batches) -> Iterator[Columns]:
    for block in chain.from_iterable(
        chunk.to_pylist() for chunk in chunks(batches, "payload")
    ):
        ids = RaggedArray(
            coder.decode(block["payload"]), offsets_from_sizes(block["lengths"])
        )
        yield {
            "doc_id": block["doc_ids"],
            "start": block["start"] + ids.offsets[:-1],
            "n_tokens": ids.lengths,
            "ids_crc32": [
                ids_crc32(ids.values[a:b]) for a, b in pairwise(ids.offsets.tolist())
            ],
            "ids": ids.to_lists(),
        }
