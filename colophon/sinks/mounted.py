"""Writer for large numbers of small files on a filesystem mounted on every executor.

On such filesystems, Spark's writers spawn a ``chmod`` process per file and directory unless
Hadoop's native library is installed, and the driver then commits the directories one by one. Here
Spark still builds, partitions and sorts the lines, but each task writes its files directly.
"""

import os
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Match the directory naming of ``partitionBy`` so partition discovery can read the values back.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_parts(
    lines_df: DataFrame, output_dir: str, sheet: Sequence[str], text: Column
) -> None:
    """Write ``text`` to a new directory in ``_line`` order, one file per sheet and ``_part``."""
    os.makedirs(output_dir)
    sorted_df = lines_df.repartition(*sheet, "_part").sortWithinPartitions(
        *sheet, "_part", "_line"
    )
    partition_cols = (F.col(name).cast("string") for name in sheet)
    content = F.ifnull(text, F.lit("")).cast("binary").alias("_content")
    output_df = sorted_df.select(*partition_cols, "_part", content)
    output_df.mapInArrow(
        partial(_write_files, output_dir, list(sheet)), "n_files long"
    ).collect()


def _write_files(
    root: str, sheet: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each part to a temporary file and rename it, so task retries are idempotent."""
    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy(False) for c in batch.columns))
    )
    attempt_id, n_files = uuid4().hex, 0
    for (*partition_values, part), part_rows in groupby(rows, itemgetter(slice(-1))):
        partition_dir = os.path.join(
            root, *map(_format_partition_dir, sheet, partition_values)
        )
        os.makedirs(partition_dir, exist_ok=True)
        with open(f"{partition_dir}/.{attempt_id}", "wb") as temp_file:
            temp_file.writelines(map(itemgetter(-1), part_rows))
        os.replace(temp_file.name, f"{partition_dir}/part-{part}.csv")
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def _format_partition_dir(column: str, value: str | None) -> str:
    return f"{_escape_path_name(column)}={_escape_path_name(value or _HIVE_DEFAULT_PARTITION)}"


def _escape_path_name(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
