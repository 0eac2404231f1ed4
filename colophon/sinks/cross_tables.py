"""Crosstabs whose columns vary by conference."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.sinks.sheets import quoted, write_lines


def build_crosstab(
    cells_df: DataFrame, conf_id: int, row_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Pivot one conference's cells into one column per distinct value of ``pivot_col``."""
    conference_df = cells_df.where(F.col("conf_id") == conf_id)
    return (
        conference_df.groupBy(row_col).pivot(pivot_col).sum(value_col).orderBy(row_col)
    )


def write_crosstabs(
    cells_df: DataFrame, path: str, row_col: str, pivot_col: str, value_col: str
) -> None:
    """Write each conference's dense grid of cells as CSV with a header.

    A pivot would collect the column names of all conferences and include them in every table.
    The lines are built as strings instead, so each table has only its own conference's columns.
    """
    sorted_cells = F.sort_array(F.collect_list(F.struct(pivot_col, value_col)))
    grid_df = cells_df.groupBy("conf_id", row_col).agg(sorted_cells.alias("cells"))
    header_line = F.concat_ws(
        ",", quoted(F.lit(row_col)), F.transform(f"cells.{pivot_col}", quoted)
    )
    data_line = F.concat_ws(
        ",", quoted(F.col(row_col)), F.col(f"cells.{value_col}").cast("array<string>")
    )
    numbered_df = grid_df.withColumn(
        "n", F.row_number().over(Window.partitionBy("conf_id").orderBy(row_col))
    )
    exploded_lines = F.posexplode(
        F.array(F.when(F.col("n") == 1, header_line), data_line)
    ).alias("below", "line")
    lines_df = numbered_df.select("conf_id", "n", exploded_lines).dropna(subset="line")
    write_lines(
        lines_df.withColumn("n", F.col("n") + F.col("below")), path, ["conf_id"], "n"
    )
