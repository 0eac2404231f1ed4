"""Read uploaded files as rows of ``file_id, conf_id, path, preamble, content``.

Uploads come from the ``source_files`` table or from the file system. In both cases, the path
relative to the conference folder determines the file type. When two uploads share a path, the one
with the higher ID is the more recent.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.labels import first_matching_label
from colophon.scaling.joins import null_safe_join
from colophon.schemas import TABLE_SCHEMAS
from colophon.sources.tables import is_parquet
from colophon.storage.filesystem import is_file, qualify_path
from colophon.storage.scratch import materialize

TOC_SUFFIX = ".xml"
MANIFEST_FILENAME = "tracks.txt"
RIGHTS_FILENAME = "rights.csv"
FORM_FILENAME = "form.csv"

LOCATION_KEY = ("conf_id", "path")
UPLOAD_COLUMNS = ("file_id", *LOCATION_KEY)
UPLOAD_SCHEMA = "file_id BIGINT, conf_id BIGINT, path STRING"
FILE_COLUMNS = (*UPLOAD_COLUMNS, "preamble")

# Parsers return these columns alongside the record fields. ``at`` is the 0-based record index in
# the file. A file with no records, such as one with a ``problem``, has one row with a null ``at``.
RECORD_METADATA_COLUMNS = (*FILE_COLUMNS, "problem", "n_records", "at")
RECORD_METADATA_SCHEMA = (
    f"{UPLOAD_SCHEMA}, preamble STRING, problem STRING, n_records INT, at INT"
)

# Maps an export-specific XML element or CSV column name to its canonical name.
Aliases = Mapping[str, str]

# The ``conf_id`` assigned to files that are specified individually.
DEFAULT_CONF_ID = 1


class ParseResult(NamedTuple):
    """The result of parsing uploads of one file type."""

    files: DataFrame
    """One row per file, with ``problem`` set if parsing failed and ``n_records`` set otherwise."""

    records: DataFrame
    """One row per record from the successfully parsed files."""

    @property
    def readable(self) -> DataFrame:
        """The files that parsed successfully."""
        return self.files.where(F.isnull("problem"))

    @property
    def broken(self) -> DataFrame:
        """The files that failed to parse, with the error in ``reason``."""
        failed_files = self.files.where(F.isnotnull("problem"))
        return failed_files.select(*UPLOAD_COLUMNS, F.col("problem").alias("reason"))


def is_toc() -> Column:
    """Return a predicate matching uploads that are a track's table of contents."""
    return F.col("path").endswith(TOC_SUFFIX)


def get_superseded_uploads(uploads: DataFrame) -> DataFrame:
    """Return the ``UPLOAD_COLUMNS`` of uploads superseded by a later upload to the same path."""
    latest_ids = uploads.groupBy(*LOCATION_KEY).agg(F.max("file_id").alias("file_id"))
    return null_safe_join(
        uploads.select(*UPLOAD_COLUMNS), latest_ids, UPLOAD_COLUMNS, "left_anti"
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each conference and path.

    The superseded uploads are materialized first so that the planner knows their size. If they are
    small enough, it uses a broadcast anti join and avoids shuffling the file contents.
    """
    return uploads.join(
        materialize(get_superseded_uploads(uploads)), list(UPLOAD_COLUMNS), "left_anti"
    )


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read uploads from a ``.parquet`` table, a folder of conferences or a single TOC file."""
    if is_parquet(location):
        return spark.read.schema(TABLE_SCHEMAS["source_files"]).parquet(location)
    if is_file(spark, location):
        name = file_name(location).removesuffix(TOC_SUFFIX) + TOC_SUFFIX
        return read_files(spark, {name: location})
    return read_folder(spark, location)


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read ``<root>/<conf_id>/``, using each file's modification time as ``file_id``.

    The preamble of ``x.xml`` is the first line of ``x.xml.preamble``, if that file exists.
    """
    relative_path = F.substr(
        "location", F.lit(len(qualify_path(spark, root).rstrip("/")) + 2)
    )
    folder, path = (F.get(F.split(relative_path, "/", 2), index) for index in (0, 1))
    files = (
        _read_whole_files(spark, [root])
        .withColumns({"conf_id": folder.try_cast("bigint"), "path": path})
        .dropna(subset=LOCATION_KEY)
    )
    preambles = files.where(F.col("path").endswith(".preamble")).select(
        "conf_id",
        F.regexp_replace("path", r"\.preamble\z", "").alias("path"),
        F.regexp_extract("content", r"\A[^\r\n]*", 0).alias("preamble"),
    )
    uploads = files.join(materialize(preambles), list(LOCATION_KEY), "left")
    return uploads.select(*FILE_COLUMNS, "content")


def read_files(
    spark: SparkSession, locations: Mapping[str, str], preamble: str | None = None
) -> DataFrame:
    """Read individual files as the uploads of one conference.

    ``locations`` maps each upload path to its file. Zero-byte files, which Spark's readers skip,
    are returned as empty uploads.
    """
    path_locations = [
        (path, qualify_path(spark, location)) for path, location in locations.items()
    ]
    contents = _read_whole_files(
        spark, sorted({location for _, location in path_locations})
    )
    uploads = spark.createDataFrame(
        path_locations, "path STRING, location STRING"
    ).join(contents, "location", "left")
    return materialize(
        uploads.select(
            F.zeroifnull("file_id").alias("file_id"),
            F.lit(DEFAULT_CONF_ID).cast("bigint").alias("conf_id"),
            "path",
            F.lit(preamble).cast("string").alias("preamble"),
            F.coalesce("content", F.lit("")).alias("content"),
        )
    )


def file_name(location: str) -> str:
    """Return the last path component of a location."""
    return location.rpartition("/")[2]


def explode_records(
    uploads: DataFrame,
    records: Column,
    error_conditions: Mapping[str, Column],
    *extra_columns: str,
) -> DataFrame:
    """Explode each file into one row per ``record``.

    An invalid file yields a single row whose ``problem`` is the first matching error condition.
    """
    error_label = first_matching_label(
        {"not_utf8": ~F.is_valid_utf8("content"), **error_conditions}
    )
    metadata_columns = [*FILE_COLUMNS, "problem", *extra_columns]
    return (
        uploads.withColumn("problem", error_label)
        .withColumn(
            "records", F.when(F.isnull("problem"), F.coalesce(records, F.array()))
        )
        .select(
            *metadata_columns, F.array_size("records").alias("n_records"), "records"
        )
        .select(
            *metadata_columns,
            "n_records",
            F.posexplode_outer("records").alias("at", "record"),
        )
    )


def split_files_and_records(parsed: DataFrame, position: str) -> ParseResult:
    """Split parser output into files and records, with a 1-based record index in ``position``."""
    records = parsed.where(F.isnotnull("at")).withColumn("at", F.col("at") + 1)
    return ParseResult(
        files=parsed.where(F.zeroifnull("at") == 0).select(
            *FILE_COLUMNS, "problem", "n_records"
        ),
        records=records.withColumnRenamed("at", position).drop("problem", "n_records"),
    )


def _read_whole_files(spark: SparkSession, locations: list[str]) -> DataFrame:
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", location) for location in locations
    ]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escaped_paths)
    )
    return files.select(
        F.unix_micros("modificationTime").alias("file_id"),
        F.col("path").alias("location"),
        F.col("content").cast("string"),
    )
