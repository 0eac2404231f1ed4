"""Incrementally updated Parquet tables whose update cost scales with batch size, not table size.

Each batch is one atomic release, whose manifest lists the releases that make up the table at that
point. Rows are clustered by a hash *bucket* of their keys, so a lookup skips the row groups of all
other buckets. Compaction is size-tiered: recent batches are merged together, and an older batch is
rewritten only once a comparable amount of data has been written after it.

Writes accept a ``once`` label as an idempotency key: a second write with the same label is ignored.
Streams pass their batch ID, so a batch replayed after a restart is not written twice. A table
retains its first label and the latest ``MAX_RETAINED_LABELS``.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from colophon.scaling.joins import isin_integers, null_safe_join, matched, union_by_name
from colophon.storage.filesystem import read_text, get_folder_size, write_text
from colophon.storage.releases import Release, latest, publish, list_published_releases
from colophon.storage.scratch import materialize

MAX_RETAINED_LABELS = 100

_NUM_BUCKETS = 1 << 12
_MANIFEST_FILE = "_manifest.json"


class _Manifest(NamedTuple):
    live: list[Release]
    labelled: list[Release]


class BatchedTable:
    """A table keyed by ``keys`` and bucketed by ``lookup``, a prefix of them (all by default).

    To keep reads cheap, batches are compacted once ``merge_width`` of similar size accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup: Sequence[str] = (),
        merge_width: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.merge_width = merge_width
        self.keys = list(keys)
        self.lookup = list(lookup or keys)
        self._types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self.columns = list(self._types)
        self._file_schema = f"{schema}, _cleared BOOLEAN, _batch BIGINT, _bucket INT"

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return latest(self.spark, self.path) is not None

    def holds(self, once: str | None) -> bool:
        """Return whether a batch has been committed with this label."""
        return any(release.label == once for release in self._manifest().labelled)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later batches do not affect the returned DataFrame."""
        return self._read(F.lit(True))

    def stage(self, batch: DataFrame) -> tuple[DataFrame, list[int]]:
        """Materialize a batch for reuse and collect its bucket IDs in the same pass.

        The IDs can be passed to ``near`` and ``rows_of`` on any table with the same lookup keys.
        """
        observation = Observation()
        staged = materialize(
            batch.observe(observation, F.collect_set(self._bucket()).alias("buckets"))
        )
        return staged, observation.get["buckets"]

    def near(self, batch: DataFrame, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return all rows in the buckets that the lookup keys of ``batch`` hash to.

        If ``buckets`` is not given, the batch is scanned to compute them.
        """
        if buckets is None:
            [buckets] = batch.agg(F.collect_set(self._bucket())).first()
        return self._read(isin_integers("_bucket", buckets))

    def rows_of(
        self, batch: DataFrame, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the rows whose lookup keys occur in ``batch``.

        The result is materialized so that a hot key can be split across tasks.
        """
        if not self.exists():
            return self.read()
        return materialize(matched(self.near(batch, buckets), batch, self.lookup))

    def compact(self) -> None:
        """Rewrite the whole table as one release."""
        self._merge(len(self._manifest().live))

    def superseded(self) -> list[str]:
        """List the folders replaced by compaction and no longer needed for reads or replays."""
        live, labelled = self._manifest()
        all_releases = list_published_releases(self.spark, self.path)
        return [
            release.folder
            for release in all_releases
            if release not in (*live, *labelled)
        ]

    def _read(self, predicate: Column) -> DataFrame:
        df = self._combine(self._manifest().live, predicate)
        return df.where(F.isnull("_cleared")).select(self.columns)

    def _combine(self, releases: Sequence[Release], predicate: Column) -> DataFrame:
        """Return the combined rows of ``releases`` that match ``predicate``."""
        return self._scan(releases).where(predicate)

    def _add(self, df: DataFrame, once: str | None) -> list[Release]:
        live, labelled = self._manifest()
        if already_committed := [
            release for release in labelled if release.label == once
        ]:
            return already_committed
        with publish(self.spark, self.path, once or "rows") as release:
            if once:
                labelled = [
                    *labelled[:1],
                    *labelled[1:][1 - MAX_RETAINED_LABELS :],
                    release,
                ]
            self._write(df, release, _Manifest([*live, release], labelled))
        if len(live) + 1 >= self.merge_width:
            num_batches = count_batches_in_newest_tier(
                [get_folder_size(self.spark, r.folder) for r in (*live, release)]
            )
            if num_batches >= self.merge_width:
                self._merge(num_batches)
        return [release]

    def _merge(self, num_batches: int) -> None:
        live, labelled = self._manifest()
        with publish(self.spark, self.path, "merged") as release:
            df = self._combine(live[-num_batches:], F.lit(True))
            self._write(
                df, release, _Manifest([*live[:-num_batches], release], labelled)
            )

    def _write(self, df: DataFrame, release: Release, manifest: _Manifest) -> None:
        metadata_columns = {
            "_batch": F.lit(release.number).cast("bigint"),
            "_bucket": self._bucket(),
        }
        # Unlike a repartition, a rebalance splits a skewed bucket across tasks.
        clustered = df.withColumns(metadata_columns).hint("rebalance", "_bucket")
        clustered.sortWithinPartitions("_bucket", *self.keys).write.parquet(
            release.folder
        )
        payload = {
            field: [r.name for r in releases]
            for field, releases in manifest._asdict().items()
        }
        write_text(
            self.spark, f"{release.folder}/{_MANIFEST_FILE}", json.dumps(payload)
        )

    def _manifest(self) -> _Manifest:
        if not (release := latest(self.spark, self.path)):
            return _Manifest([], [])
        payload = json.loads(
            read_text(self.spark, f"{release.folder}/{_MANIFEST_FILE}")
        )
        parse_release = partial(Release.named, self.path)
        return _Manifest(
            **{
                field: list(map(parse_release, names))
                for field, names in payload.items()
            }
        )

    def _bucket(self) -> Column:
        keys = (F.col(key).cast(self._types[key]) for key in self.lookup)
        return F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS)).cast("int")

    def _scan(self, releases: Sequence[Release]) -> DataFrame:
        if not releases:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], self._file_schema).limit(0)
        folders = [release.folder for release in releases]
        return self.spark.read.schema(self._file_schema).parquet(*folders)


class AppendOnlyTable(BatchedTable):
    """A table that supports only appends."""

    def append(self, df: DataFrame, once: str | None = None) -> DataFrame:
        """Append ``df`` and return the batch as read back from storage."""
        return self._scan(self._add(df.select(self.columns), once)).select(self.columns)


class UpsertTable(BatchedTable):
    """A merge-on-read table in which each batch replaces all existing rows for its keys.

    A batch writes only its own rows. Reads resolve each key to the latest batch that contains it.
    """

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df``. Do nothing if the table already exists."""
        if not self.exists():
            self.upsert(df)

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, once: str | None = None
    ) -> None:
        """Upsert ``df`` by key, also deleting the existing rows for the keys in ``clear``."""
        changes = [df.select(self.columns)]
        if clear is not None and self.exists():
            changes.append(clear.select(*self.keys, F.lit(True).alias("_cleared")))
        self._add(union_by_name(changes), once)

    def _combine(self, releases: Sequence[Release], predicate: Column) -> DataFrame:
        df = super()._combine(releases, predicate)
        if len(releases) < 2:
            return df
        updates = super()._combine(releases[1:], predicate)
        latest_batch_per_key = updates.groupBy(self.keys).agg(
            F.max("_batch").alias("_last")
        )
        joined = null_safe_join(df, latest_batch_per_key, self.keys, "left")
        return joined.where("_batch = coalesce(_last, _batch)").drop("_last")


def count_batches_in_newest_tier(sizes: Sequence[int]) -> int:
    """Count the trailing batches that form one compaction tier.

    A batch joins the tier unless it is much larger than all later batches combined. Each merge thus
    roughly doubles the size of the batch containing an old row, which limits write amplification.
    """
    count, total = 1, sizes[-1]
    while count < len(sizes) and sizes[-count - 1] <= total + sizes[-1]:
        count, total = count + 1, total + sizes[-count - 1]
    return count


def append_and_refresh(
    events: DataFrame,
    log: AppendOnlyTable,
    table: UpsertTable,
    transform: Callable[[DataFrame], DataFrame],
    once: str | None = None,
) -> None:
    """Append events to a log and incrementally refresh the table derived from it.

    Both tables must have the same keys. ``transform`` receives the full event history for the keys
    in the batch and returns the rows for those keys. It must ignore duplicate events, so that the
    result does not depend on how events are batched, ordered or replayed after a restart.
    """
    if not table.holds(once):
        batch = log.append(events, once)
        table.upsert(transform(log.rows_of(batch)), once=once)
