"""Parser for table-of-contents XML: one file per track, one ``paper`` element per accepted paper.

Spark's ``from_xml`` matches names case-insensitively, ignores content after the root element and
does not support declared entities, so it accepts some invalid files and rejects some valid ones.
Tasks use the standard library's ElementTree parser instead.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from xml.etree.ElementTree import Element, ParseError, fromstring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from colophon.schemas import PAPER_SCHEMA
from colophon.sources.uploads import (
    FILE_COLUMNS,
    RECORD_METADATA_COLUMNS,
    RECORD_METADATA_SCHEMA,
    Aliases,
)

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAPERS_PER_BATCH = 2000


def parse_tocs(uploads: DataFrame, aliases: Aliases) -> DataFrame:
    """Parse each upload into paper records, in document order.

    A malformed file is rejected entirely, since its valid papers could be mistaken for the complete
    track. External entities are never fetched, and a file that references one is rejected.
    """
    schema = StructType.fromDDL(
        f"{RECORD_METADATA_SCHEMA}, paper STRUCT<{PAPER_SCHEMA}>"
    )
    files_df = uploads.select(*FILE_COLUMNS, F.col("content").cast("binary"))
    parsed_df = files_df.mapInArrow(
        partial(_parse_batches, aliases, to_arrow_schema(schema)), schema
    )
    return parsed_df.select(*RECORD_METADATA_COLUMNS, "paper.*")


def read_toc_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read papers element by element with Spark's XML reader, adding the source path as ``file``.

    Use this for files too large to hold in a single column value. A malformed paper fails the read.
    """
    # Preserve whitespace because titles are join keys, and read empty elements as null.
    options = {
        "ignoreSurroundingSpaces": "false",
        "nullValue": "",
        "excludeAttribute": "true",
    }
    reader = spark.read.schema(PAPER_SCHEMA).options(
        rowTag="paper", mode="FAILFAST", **options
    )
    return (
        reader.format("xml")
        .load(list(paths))
        .withColumn("file", F.col("_metadata.file_path"))
    )


def _parse_batches(
    aliases: Aliases, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for file_metadata, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            for row in _rows(content.as_py() or b"", aliases):
                rows.append(file_metadata | row)
                if len(rows) == _PAPERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def _rows(content: bytes, aliases: Aliases) -> Iterable[dict]:
    try:
        papers = fromstring(content.decode()).findall("paper")
    except UnicodeDecodeError:
        return [{"problem": "not_utf8"}]
    except ParseError:
        return [{"problem": "not_well_formed"}]
    file_stats = {"n_records": len(papers)}
    rows = (
        {**file_stats, "at": i, "paper": _parse_paper(paper, aliases)}
        for i, paper in enumerate(papers)
    )
    return rows if papers else [file_stats]


def _parse_paper(paper: Element, aliases: Aliases) -> dict:
    author_groups = [
        {
            "author": [
                _extract_child_texts(author, aliases)
                for author in group.findall("author")
            ]
        }
        for group in paper.findall("authors")
    ]
    return _extract_child_texts(paper, aliases) | {"authors": author_groups}


def _extract_child_texts(parent: Element, aliases: Aliases) -> dict[str, str | None]:
    """Map each child tag to the text of its first occurrence, or None if that element is empty."""
    return {
        aliases.get(child.tag, child.tag): child.text or None
        for child in reversed(parent)
    }
