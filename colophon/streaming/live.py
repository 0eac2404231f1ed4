"""Shared logic for live tables: starting, resuming and exactly-once micro-batch commits.

These streams have no watermark. Forms and edits count however late they arrive, so rows cannot be
dropped and state cannot be evicted. State is kept on disk instead, in RocksDB or in stored tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colophon.storage.scratch import materialize, short_lived

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config when it starts, so queries must start one at a time.
_query_start_lock = Lock()


class LiveTable(ABC):
    """A table maintained by a streaming query, with its data and checkpoint under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def start(
        self, *streams: DataFrame, every: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start or resume the query. With ``every=None``, process the available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self._take_batch)
            .trigger(**trigger)
        )
        with _query_start_lock, _apply_default_conf(self.spark, _STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the table."""
        self.start(*streams, every=None).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def _commit(self, batch: DataFrame, label: str) -> None:
        """Write a micro-batch. After a restart, it may be replayed with the same ``label``."""

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it is computed once and has a known size. Reading it with the
        # caller's session also enables AQE, which is disabled in a stateful query's own session.
        with short_lived(self.spark):
            self._commit(materialize(batch, self.spark), f"batch{batch_id}")


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Deduplicate on ``keys``, emitting each key with ``agg_exprs`` in the first batch it occurs in.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated key does not overload one task. A key is new if it has only one batch timestamp.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    return (
        timestamped.groupBy(*keys)
        .agg(is_new, *agg_exprs)
        .where("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
