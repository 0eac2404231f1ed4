"""Second stage of the checklist workflow: read completed sheets and compute each row's verdict.

A release contains the Parquet tables ``checklist`` and ``invalid_cells``. CSV input is also
written as CSV to ``verdicts``, preserving row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.operators.verdicts import invalid_cells, with_verdicts
from colophon.scaling.ordering import number_rows
from colophon.scaling.work import run_concurrently
from colophon.schemas import CHECKS
from colophon.sinks.sheets import rename_part_files, read_sheets, write_sheets
from colophon.sources.tables import is_parquet
from colophon.storage.releases import publish


def review_checklist(
    spark: SparkSession, checklist: str, output: str, checks: Sequence[str] = CHECKS
) -> DataFrame:
    """Add verdicts to a ``.parquet`` checklist table or to CSV sheets and return the written rows.

    Cell values are preserved as entered. Any existing verdict in the input is overwritten.
    """
    rows = (
        spark.read.parquet(checklist)
        if is_parquet(checklist)
        else read_sheets(spark, checklist)
    )
    if missing_columns := [check for check in checks if check not in rows.columns]:
        raise ValueError(f"The checklist has no column {', '.join(missing_columns)}.")
    cells = rows.drop("overall_check")
    verdicts = with_verdicts(cells, checks)
    with publish(spark, output) as release:
        run_concurrently(
            spark,
            lambda: verdicts.write.parquet(f"{release.folder}/checklist"),
            lambda: invalid_cells(cells, checks).write.parquet(
                f"{release.folder}/invalid_cells"
            ),
        )
        if not is_parquet(checklist):
            _write_verdict_sheets(verdicts, f"{release.folder}/verdicts")
    return spark.read.schema(verdicts.schema).parquet(f"{release.folder}/checklist")


def _write_verdict_sheets(verdicts: DataFrame, path: str) -> None:
    """Write one sheet per input sheet, or a single sheet if the input was one file or sheet."""
    columns = verdicts.drop("conf_id", "sheet").columns
    input_position = F.struct(F.input_file_name(), F.monotonically_increasing_id())
    rows = verdicts.withColumn("_place", input_position)
    if "sheet" not in verdicts.columns:
        rows = rows.withColumn("sheet", F.lit("verdicts"))
    partition_by = [column for column in ("conf_id", "sheet") if column in rows.columns]
    write_sheets(
        number_rows(rows, partition_by, ["_place"], "_row_no"),
        path,
        partition_by,
        "_row_no",
        columns,
    )
    rename_part_files(verdicts.sparkSession, path)
