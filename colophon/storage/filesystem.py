"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_jvm_class(spark, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_path(spark: SparkSession, folder: str, path: str) -> str:
    """Resolve ``path`` relative to ``folder``. Absolute paths are returned unchanged."""
    return _get_jvm_class(spark, _HADOOP_PATH_CLASS)(folder, path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or ``None`` if it is in remote storage."""
    fs, hadoop_path = locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist.

    Names must not contain commas or braces.
    """
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one string, "{<folder>/a,<folder>/b}", to avoid a Py4J call per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return re.findall(rf"/{re.escape(hadoop_path.getName())}/([^/,}}]+)[,}}]", listing)


def list_files_recursive(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the full path of every file in a folder and its subfolders."""
    fs, hadoop_path = locate(spark, folder)
    for entry in fs.listStatus(hadoop_path):
        path = entry.getPath().toString()
        yield from list_files_recursive(spark, path) if entry.isDirectory() else [path]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = locate(spark, path)
    if not fs.rename(hadoop_path, _get_jvm_class(spark, _HADOOP_PATH_CLASS)(new_path)):
        raise OSError(f"{path} could not be renamed.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    write_text(spark, path, "")


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
