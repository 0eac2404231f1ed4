"""Atomic publishing of versioned outputs.

Each run writes to its own folder and then creates a commit marker. Readers find releases through
the markers, so they see either the previous output or the complete new one. No folder is renamed
or deleted, which makes this as safe on an object store as on a file system. Each output location
supports only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from colophon.storage.filesystem import create_marker, list_names

_MARKERS_FOLDER = "_published"

# Markers are sharded into subfolders so that finding the latest does not list the full history.
_MARKERS_PER_FOLDER = 1000


class Release(NamedTuple):
    """One committed write to an output location."""

    number: int
    label: str
    folder: str

    @classmethod
    def named(cls, output: str, name: str) -> "Release":
        """Parse the folder ``name`` into a release of ``output``."""
        number, _, rest = name.partition("-")
        return cls(int(number), rest.rpartition("-")[0], f"{output}/{name}")

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


def list_published_releases(spark: SparkSession, output: str) -> list[Release]:
    """List all published releases of ``output``, oldest first."""
    return sorted(_iter_releases_newest_first(spark, output))


def latest(spark: SparkSession, output: str) -> Release | None:
    """Return the latest published release of ``output``, or ``None`` if there is none."""
    return next(_iter_releases_newest_first(spark, output), None)


def get_current_release_path(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest published release of ``output``."""
    if release := latest(spark, output):
        return release.folder
    raise FileNotFoundError(f"Nothing has been published to {output}.")


@contextmanager
def publish(spark: SparkSession, output: str, label: str = "run") -> Iterator[Release]:
    """Yield a new release to write to, and commit it if the block succeeds."""
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"{label!r} cannot label a release; use letters, digits, '.' and '-'."
        )
    previous = latest(spark, output)
    number = previous.number + 1 if previous else 1
    name = f"{number:06d}-{label}-{uuid4().hex[:8]}"
    yield Release.named(output, name)
    create_marker(
        spark, f"{output}/{_MARKERS_FOLDER}/{number // _MARKERS_PER_FOLDER}/{name}"
    )


def _iter_releases_newest_first(spark: SparkSession, output: str) -> Iterator[Release]:
    for folder in sorted(
        list_names(spark, f"{output}/{_MARKERS_FOLDER}"), key=int, reverse=True
    ):
        names = list_names(spark, f"{output}/{_MARKERS_FOLDER}/{folder}")
        yield from sorted((Release.named(output, name) for name in names), reverse=True)
