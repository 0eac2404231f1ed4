"""Sorted CSV sheets, with one directory per track, file or conference.

``sheet`` lists the partition columns that identify a sheet, and ``position`` names its 1-based row
number column. A sheet is split only at multiples of ``rows_per_part``. Each part is one file and
file names sort in row order, so the files depend only on the sheet's own rows. Sheets listed in
``expected`` are written even when empty, to distinguish "nothing to report" from "not run". The
input is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from colophon.functions.labels import named
from colophon.scaling.joins import union_by_name, unmatched
from colophon.scaling.work import get_task_count
from colophon.sinks.mounted import write_parts
from colophon.storage.filesystem import (
    create_marker,
    list_files_recursive,
    mounted_path,
    rename,
)

# Keeps a part and its header within the worksheet row limit of common spreadsheet programs.
ROWS_PER_PART = 1_000_000

# Standard CSV. By default Spark would trim values and escape with backslashes.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    # On a local disk Hadoop would write a hidden checksum file next to each sheet, and then fail
    # checksum validation when reading a sheet that a user has edited.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_MAX_LABEL_LENGTH = 60


def sheet_label(name: str) -> Column:
    """Convert a column's value to a directory name that is valid and unique on any filesystem.

    ``poster`` is unchanged. ``Poster`` and ``ws/edge`` get a hash suffix: ``ws_edge-1f0c59d2a7b4``.
    """
    sanitized = F.right(
        F.regexp_replace(name, r"[^\w.-]+", "_"), F.lit(_MAX_LABEL_LENGTH)
    )
    digest = F.left(F.sha1(name), F.lit(12))
    return F.when(F.lower(sanitized) == F.col(name), sanitized).otherwise(
        F.concat_ws("-", sanitized, digest)
    )


def quoted(text: Column | str) -> Column:
    """Quote a CSV field, escaping embedded quotes by doubling them."""
    quote = F.lit('"')
    return F.concat(quote, F.replace(text, quote, F.lit('""')), quote)


def write_sheets(
    rows: DataFrame,
    path: str,
    sheet: Sequence[str],
    position: str,
    columns: Sequence[str],
    expected: DataFrame | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Write ``columns`` as CSV with a header in every file. The positions must have no gaps."""
    cell_cols = (
        named(name).cast("string").alias(f"_cell{i}") for i, name in enumerate(columns)
    )
    lines_df = _assign_parts(rows, sheet, F.col(position), rows_per_part, *cell_cols)
    parts_df = lines_df.where((F.col("_line") - 1) % rows_per_part == 0).select(
        *sheet, "_part"
    )
    if expected is not None:
        parts_df = parts_df.union(
            _assign_parts(expected, sheet, F.lit(1), 1).drop("_line")
        ).distinct()
    header_cols = {f"_cell{i}": F.lit(name) for i, name in enumerate(columns)}
    output_df = union_by_name(
        [lines_df, parts_df.withColumns({"_line": F.lit(0), **header_cols})]
    )
    has_line = F.isnotnull("_cell0") | F.lit(len(columns) > 1)
    csv_line = F.when(has_line, F.to_csv(F.struct(*header_cols), _CSV_OPTIONS))
    if not _write_if_mounted(output_df, path, sheet, csv_line, "\n"):
        _writer(output_df, path, sheet, rows_per_part + 1).csv(path)


def write_publisher_sheets(
    rows: DataFrame,
    path: str,
    sheet: Sequence[str],
    position: str,
    columns: Sequence[str],
    expected: DataFrame,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Write non-null ``columns`` in the publisher's format: no header, all fields quoted, CRLF.

    The lines are built manually because setting a CRLF line separator on Spark's CSV writer would
    also alter the line breaks inside values.
    """
    csv_line = F.concat_ws(",", *map(quoted, columns)).alias("_text")
    lines_df = _assign_parts(rows, sheet, F.col(position), rows_per_part, csv_line)
    placeholders_df = _assign_parts(expected, sheet, F.lit(1), 1)
    if _write_if_mounted(
        union_by_name([lines_df, placeholders_df]), path, sheet, F.col("_text"), "\r\n"
    ):
        return
    _writer(lines_df, path, sheet, rows_per_part).text(path, lineSep="\r\n")
    # The CSV writer emits no line for a row with a single null column, which creates an empty file.
    empty_sheets_df = (
        unmatched(expected.select(*sheet), rows, sheet).repartition(*sheet).distinct()
    )
    null_rows_df = empty_sheets_df.select("*", F.lit(None).cast("string"))
    null_rows_df.write.partitionBy(*sheet).options(**_WRITE_OPTIONS).csv(
        path, mode="append"
    )


def write_lines(
    rows: DataFrame, path: str, sheet: Sequence[str], position: str
) -> None:
    """Write sheets from the preformatted text in the ``line`` column."""
    lines_df = _assign_parts(rows, sheet, F.col(position), ROWS_PER_PART, F.col("line"))
    if not _write_if_mounted(lines_df, path, sheet, F.ifnull("line", F.lit("")), "\n"):
        _writer(lines_df, path, sheet, ROWS_PER_PART).text(path)


def rename_part_files(spark: SparkSession, folder: str) -> None:
    """Rename each part file in an uncommitted release after its sheet, e.g. ``main.csv``.

    This makes one filesystem call per file, so use it for user-facing sheets, not bulk output.
    """
    files = sorted(file.rpartition("/") for file in list_files_recursive(spark, folder))
    for sheet_dir, sheet_files in groupby(files, lambda file: file[0]):
        *_, parent_name, dir_name = sheet_dir.split("/")
        label = (
            dir_name.removeprefix("sheet=")
            if dir_name.startswith("sheet=")
            else parent_name
        )
        stem = label.removesuffix(".xml").lstrip("._") or "sheet"
        part_files = [
            name for *_, name in sheet_files if name.endswith((".csv", ".txt"))
        ]
        for part_number, name in enumerate(part_files, 1):
            suffix = f"-{part_number:05d}" if len(part_files) > 1 else ""
            rename(spark, f"{sheet_dir}/{name}", f"{sheet_dir}/{stem}{suffix}.csv")


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read sheets that share the same header, with every field as a string."""
    return spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _assign_parts(
    rows: DataFrame,
    sheet: Sequence[str],
    position: Column,
    rows_per_part: int,
    *cell_cols: Column,
) -> DataFrame:
    part = F.format_string("%05d", F.floor((position - 1) / rows_per_part))
    return rows.select(*sheet, part.alias("_part"), position.alias("_line"), *cell_cols)


def _write_if_mounted(
    lines_df: DataFrame, path: str, sheet: Sequence[str], text: Column, line_sep: str
) -> bool:
    """Write the non-null ``text`` values and return True, or return False if ``path`` is remote."""
    spark = lines_df.sparkSession
    if local_dir := mounted_path(spark, path):
        write_parts(lines_df, local_dir, sheet, F.concat(text, F.lit(line_sep)))
        create_marker(spark, f"{path}/_SUCCESS")
    return bool(local_dir)


def _writer(
    lines_df: DataFrame, path: str, sheet: Sequence[str], rows_per_file: int
) -> DataFrameWriter:
    """Build a writer that range-partitions whole parts, so file names sort in part order."""
    spark = lines_df.sparkSession
    partitioned_df = lines_df.repartitionByRange(get_task_count(spark), *sheet, "_part")
    sorted_df = partitioned_df.sortWithinPartitions(*sheet, "_part", "_line").drop(
        "_part", "_line"
    )
    writer = sorted_df.write.partitionBy(*sheet).options(
        **_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    # Readers cannot see a release until it is complete, so each task can commit its own files.
    return writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
