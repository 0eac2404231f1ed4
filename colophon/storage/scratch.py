"""Materialize intermediate tables in the cluster's shared folder.

A result that is read more than once, or that feeds the next iteration of a loop, is written as
Parquet under ``spark.checkpoint.dir``. This lets it survive executor loss, truncates its lineage,
and gives the planner accurate size statistics and column pruning.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from colophon.session import setting
from colophon.storage.filesystem import locate

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="colophon-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/colophon-{purpose}-{uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given.

    The table is deleted by ``drop_materialized``, when the enclosing ``short_lived`` block exits,
    or otherwise when the application ends. Upstream shuffle files are deleted right after the write.
    """
    spark = reader or rows.sparkSession
    scoped_folder = _scoped_scratch_folder.get()
    path = (
        f"{scoped_folder}/{uuid4().hex}"
        if scoped_folder
        else new_scratch_path(spark, "stage")
    )
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression=compression)
    if not scoped_folder:
        fs, hadoop_path = locate(spark, path)
        fs.deleteOnExit(hadoop_path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            fs, hadoop_path = locate(table.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count ``rows`` in one pass. If given, ``condition`` filters the count."""
    observation = Observation()
    count = F.count("*") if condition is None else F.count_if(condition)
    materialized = materialize(rows.observe(observation, count.alias("rows")))
    return materialized, observation.get["rows"]


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the block when it exits.

    Streams run for months, so cleanup of per-batch tables cannot wait until the application ends.
    """
    folder = new_scratch_path(spark, "batch")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        fs, hadoop_path = locate(spark, folder)
        fs.delete(hadoop_path, True)
