"""Process documents in bounded chunks and join the results back to the source rows."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from colophon.llm.arrays import is_run_start, offsets_from_sizes
from colophon.scaling.joins import null_safe_join

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Composite document key. The hash only needs to distinguish texts that share a doc_id.
DOC_KEY = ("doc_id", "text_key")
DOC_KEY_SCHEMA = "doc_id long, text_key int"

# Broadcast threshold: up to this many rows of a few numeric columns fit on any executor.
BROADCAST_ROWS = 1_000_000

_CHUNK_BYTES = 2 << 20
_ROW_BYTES = 64
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def valid_utf8_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions, derived from ``doc_id`` and ``text``."""
    text_key = F.hash(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return [F.col("doc_id").cast("long").alias("doc_id"), text_key.alias("text_key")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and the text as valid UTF-8."""
    return docs.select(*doc_key_columns(), valid_utf8_text())


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and the text as unvalidated bytes, for tasks that call ``decode_utf8``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(*doc_key_columns(), text.cast("binary").alias("text"))


def decode_utf8(data: pa.Array) -> pa.Array:
    """Decode bytes to match ``valid_utf8_text``. Arrow validates UTF-8 much faster than Spark."""
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in data.to_pylist()])


def chunks(
    batches: Batches, column: str = "text", size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``size`` bytes or list elements of ``column`` each."""
    for batch in batches:
        length_fn = (
            pc.list_value_length if batch[column].type.num_fields else pc.binary_length
        )
        row_sizes = length_fn(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        chunk_size = row_sizes.sum() // max(round(row_sizes.sum() / size), 1) + 1
        starts = np.flatnonzero(
            is_run_start(offsets_from_sizes(row_sizes)[:-1] // chunk_size)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at two chunks instead of 64 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * _CHUNK_BYTES)


@cache
def _freeze_gc() -> None:
    """Exclude loaded modules from the garbage collection that a worker runs after every task."""
    gc.collect()
    gc.freeze()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named arrays, casting them to ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Share one allocator so that NumPy and Arrow can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        _freeze_gc()
        for columns in func(batches):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    texts: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``texts`` and return the resulting rows."""
    return map_batches(texts, lambda batches: map(func, chunks(batches)), schema)


def annotate_rows(
    df: DataFrame,
    input_col: Column,
    annotate: Callable[[pa.Array], Columns],
    schema: str,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns plus the columns that ``annotate`` computes from ``input_col``.

    A computed column replaces a ``carry`` column of the same name.
    """
    annotation_schema = StructType.fromDDL(schema)
    carry = [name for name in carry if name.lower() not in annotation_schema.names]
    input_df = df.select(*carry, input_col.alias("_subject"))
    carry_fields = [
        StructField(field.name, field.dataType) for field in input_df.schema.fields[:-1]
    ]

    def annotate_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in chunks(batches, "_subject"):
            yield {**batch_to_columns(chunk), **annotate(chunk["_subject"])}

    return map_batches(
        input_df, annotate_batches, StructType([*carry_fields, *annotation_schema])
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))


def take_doc_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    """Return the ``DOC_KEY`` columns of the given rows."""
    return batch_to_columns(batch.select(DOC_KEY).take(row_indices))


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_task_count(df: DataFrame, total_size: float, max_per_task: int) -> int:
    """Return a task count that keeps each task within ``max_per_task`` and uses every core."""
    return max(
        ceil(total_size / max_per_task), df.sparkSession.sparkContext.defaultParallelism
    )


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a wide ``df`` to a narrow ``lookup_df`` using null-safe equality.

    ``lookup_df`` is counted, so it should be materialized. Up to ``BROADCAST_ROWS`` rows it is
    broadcast, which avoids shuffling the texts; above that, a shuffle join is used.
    """
    return null_safe_join(df, _broadcast_if_small(lookup_df), keys, how)


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` whose ``DOC_KEY`` is in the materialized ``keys_df``."""
    return _filter_by_key(docs, keys_df, "left_semi")


def without(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys_df`` on ``DOC_KEY``; the complement of ``semi_join_docs``."""
    return _filter_by_key(docs, keys_df, "left_anti")


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents whose ``quality`` labels are all 1 and that are never labeled ``toxic``."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted = doc_labels.where((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return docs.join(
        _broadcast_if_small(trusted.select("doc_id")), "doc_id", "left_semi"
    )


def _filter_by_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(*doc_key_columns(), F.struct("*").alias("row"))
    return join_null_safe(keyed_docs, keys_df.select(*DOC_KEY), DOC_KEY, how).select(
        "row.*"
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
