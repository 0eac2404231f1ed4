"""Batched shuffle for records that are too small and numerous to be individual Spark rows.

Operators in this package emit a record for every word or every few bytes of the corpus. As rows,
these would produce shuffle files several times the size of the corpus. Instead, each task batches
its records for a shard into a compressed Arrow *packet*, stored in the ``parcel`` column, and Spark
shuffles the packets.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.llm.arrays import is_run_start, lookup_sorted
from colophon.llm.corpus import Batches, Columns, map_batches
from colophon.storage.scratch import materialize, drop_materialized

Router = Callable[[Batches], Batches]

# Maximum destinations per task, so that packets stay large enough to compress well.
FAN_OUT = 1024

_PACKET_SCHEMA = "target long, source int, parcel binary"
_COALESCED_BATCH_BYTES = 16 << 20
_SAMPLED_BYTES_PER_SHARD = 64 << 10


class HotKeys(NamedTuple):
    """Skewed keys that would overload a shard, and the number of shards to spread each over."""

    keys: np.ndarray
    shards: np.ndarray

    def spread(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of shards for each key, which is 1 unless the key is hot."""
        return lookup_sorted(self.keys, self.shards, keys, 1)


def exchange(
    sources: Sequence[tuple[DataFrame, Router]],
    n_shards: int,
    combine: Callable[[Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle records to shards and return the result of applying ``combine`` to each shard.

    Each source's router converts its rows to records with a ``shard`` column. ``combine`` receives
    a shard's records as a stream, ordered by source. With more than ``FAN_OUT`` shards, the shuffle
    takes multiple hops, one per base-``FAN_OUT`` digit of the shard ID.

    Routers must be deterministic: a retried task must send each record to the same shard.
    """
    return map_batches(
        _shuffle_packets(sources, n_shards), partial(_combine_packets, combine), schema
    )


def relay(
    sources: Sequence[tuple[DataFrame, Router]], n_shards: int, combine: Router
) -> tuple[DataFrame, Router]:
    """Shuffle records and return a source for the next exchange, with ``combine`` as its router."""
    return _shuffle_packets(sources, n_shards), partial(_combine_packets, combine)


def materialize_packets(df: DataFrame, route: Router) -> DataFrame:
    """Materialize routed records as packets that can be filtered by ``target`` without decoding."""
    return materialize(map_batches(df, partial(_send, route, 0, 1), _PACKET_SCHEMA))


def read_packets(packets: Batches) -> Batches:
    """Deserialize the records in rows produced by ``materialize_packets``."""
    return (
        batch for _, records in _unpack_records(packets, "source") for batch in records
    )


def _shuffle_packets(
    sources: Sequence[tuple[DataFrame, Router]], n_shards: int
) -> DataFrame:
    stride = 1
    while stride * FAN_OUT < n_shards:
        stride *= FAN_OUT
    packets = reduce(
        DataFrame.union,
        (
            map_batches(df, partial(_send, route, source, stride), _PACKET_SCHEMA)
            for source, (df, route) in enumerate(sources)
        ),
    )
    while stride > 1:
        # Spread each intermediate destination over one task per shard that it covers.
        task_id = F.col("target") * stride + F.pmod(
            F.spark_partition_id(), F.lit(stride)
        )
        partitioned = packets.withColumn("task", task_id.cast("int")).repartitionById(
            n_shards, "task"
        )
        stride //= FAN_OUT
        sorted_packets = partitioned.sortWithinPartitions("source", "target")
        packets = map_batches(
            sorted_packets, partial(_forward_packets, stride), _PACKET_SCHEMA
        )
    partitioned = packets.repartitionById(n_shards, F.col("target").cast("int"))
    return partitioned.sortWithinPartitions("target", "source")


def find_hot_keys(
    texts: DataFrame,
    n_bytes: int,
    keys_of: Callable[[Batches], Iterable[np.ndarray]],
    n_shards: int,
) -> HotKeys:
    """Estimate from a sample which keys have more records than the average shard.

    There are always fewer hot keys than shards. Sampling affects only partitioning, never results.
    """
    fraction = min(1.0, n_shards * _SAMPLED_BYTES_PER_SHARD / max(n_bytes, 1))
    sampled_keys = map_batches(
        texts.sample(fraction, seed=0),
        lambda batches: ({"key": keys} for keys in keys_of(batches)),
        "key long",
    )
    counts = materialize(sampled_keys.groupBy("key").count())
    avg_shard_size = (counts.agg(F.sum("count")).first()[0] or 1) / n_shards
    shards_per_key = F.ceil(F.col("count") / avg_shard_size).alias("shards")
    hot_keys = (
        counts.select("key", shards_per_key)
        .where(F.col("shards") > 1)
        .toArrow()
        .sort_by("key")
    )
    drop_materialized(counts)
    return HotKeys(hot_keys["key"].to_numpy(), hot_keys["shards"].to_numpy())


def coalesce_batches(
    batches: Batches, limit: int = _COALESCED_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``limit`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            coalesced = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield coalesced
    if buffer:
        yield pa.concat_batches(buffer)


def _send(
    route: Router, source: int, stride: int, batches: Batches
) -> Iterator[Columns]:
    return _pack_records(route(batches), source, stride)


def _forward_packets(stride: int, batches: Batches) -> Iterator[Columns]:
    for source, records in _unpack_records(batches, "source"):
        yield from _pack_records(records, source, stride)


def _combine_packets(combine: Callable, batches: Batches) -> Iterator[Columns]:
    for _, records in _unpack_records(batches, "target"):
        yield from combine(batch.drop_columns("shard") for batch in records)


def _pack_records(batches: Batches, source: int, stride: int) -> Iterator[Columns]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for records in coalesce_batches(batches):
        targets = records["shard"].to_numpy() // stride
        # Downcast because NumPy sorts narrow integer types in linear time (radix sort).
        sort_keys = targets.astype(np.min_scalar_type(targets.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        starts = np.flatnonzero(is_run_start(targets[order]))
        packets = []
        for start, end in pairwise([*starts, len(order)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
                writer.write_batch(records.take(order[start:end]))
            packets.append(sink.getvalue().to_pybytes())
        sources = [source] * len(starts)
        yield {"target": targets[order[starts]], "source": sources, "parcel": packets}


def _unpack_records(batches: Batches, group_col: str) -> Iterator[tuple[int, Batches]]:
    """Group consecutive packets by ``group_col`` and yield each key with its decoded records."""
    rows = (
        row
        for batch in batches
        for row in zip(batch[group_col].to_pylist(), batch["parcel"])
    )
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for key, group in groupby(rows, itemgetter(0)):
        streams = (
            pa.ipc.open_stream(packet.as_py(), options=options) for _, packet in group
        )
        yield key, (stream.read_next_batch() for stream in streams)
