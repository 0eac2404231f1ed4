"""Parsers for the two CSV uploads: the publisher's rights export and registration form responses.

Spark's CSV reader applies one header to all files, cannot number a file's records and reads past
an unclosed quote. Each upload has its own header and is accepted or rejected as a whole, so it is
first split into numbered records, which are repartitioned and parsed with ``from_csv``. The regexes
use possessive quantifiers, so they take linear time and constant stack space for any cell length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.cells import null_if_missing
from colophon.schemas import FORM_FIELDS, RIGHTS_HEADERS, string_columns_ddl
from colophon.sources.uploads import (
    RECORD_METADATA_COLUMNS,
    UPLOAD_COLUMNS,
    Aliases,
    explode_records,
)

_REQUIRED_RIGHTS_COLUMNS = ("title", "doi")

_RECORDS_PER_CHUNK = 4096

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\r\n]*+'
_COMPLETE_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+(?![^\r\n])"
_WELL_FORMED_CELL_PATTERN = r'(?>"(?:[^"\x00]++|"")*+"|[^",\x00]*+)'

# An unclosed quote consumes the rest of the file, so only the last record can contain one.
_RECORD_PATTERN = rf"(?=[^\r\n])(?:{_COMPLETE_RECORD_PATTERN}|(?s:.++))"


def parse_rights(uploads: DataFrame, aliases: Aliases) -> DataFrame:
    """Parse rights exports into records, mapping columns by name from each file's own header."""

    def find_header_position(header: str) -> Column:
        names = [
            header,
            *(alias for alias, canonical in aliases.items() if canonical == header),
        ]
        return F.coalesce(
            *(F.nullifzero(F.array_position("header", name)) for name in names)
        )

    header_positions = F.array(
        *map(find_header_position, RIGHTS_HEADERS.values())
    ).cast("array<int>")
    positions = {column: F.col("places")[i] for i, column in enumerate(RIGHTS_HEADERS)}
    header_errors = {
        f"no_{column}_column": positions[column].isNull()
        for column in _REQUIRED_RIGHTS_COLUMNS
    }
    records_df = _records(
        _split_records(uploads).withColumn("places", header_positions),
        header_errors,
        len(positions),
        "places",
    )
    cell_cols = (
        null_if_missing(F.get("cells", positions[column] - 1)).alias(column)
        for column in positions
    )
    return records_df.select(*RECORD_METADATA_COLUMNS, *cell_cols)


def parse_forms(uploads: DataFrame, aliases: Aliases) -> DataFrame:
    """Parse form exports into records, mapping columns by position as question wording varies."""
    header_errors = {"wrong_header_width": F.size("header") != len(FORM_FIELDS)}
    cell_cols = (
        null_if_missing(F.get("cells", i)).alias(column)
        for i, column in enumerate(FORM_FIELDS)
    )
    return _records(_split_records(uploads), header_errors, len(FORM_FIELDS)).select(
        *RECORD_METADATA_COLUMNS, *cell_cols
    )


def _split_records(uploads: DataFrame) -> DataFrame:
    """Add ``lines``, the raw text of each record, and ``header``, the cells of the first record."""
    text = F.regexp_replace("content", r"\A\x{FEFF}", "")
    split_df = uploads.withColumn(
        "lines", F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    )
    return split_df.withColumn(
        "header", F.coalesce(_parse_cells_lenient(F.get("lines", 0)), F.array())
    )


def _records(
    files_df: DataFrame,
    header_errors: Mapping[str, Column],
    n_columns: int,
    *passthrough_cols: str,
) -> DataFrame:
    """Return one row per record after the header, with its parsed ``cells``.

    A record falls back to the lenient parser if it has more than ``n_columns`` cells, or contains
    a stray quote or NUL character that ``from_csv`` would drop.
    """
    last_line = F.try_element_at("lines", F.lit(-1))
    too_long_pattern = F.concat(
        F.lit(rf"\A(?:{_CELL_PATTERN},){{"), F.size("header"), F.lit("}+")
    )
    error_conditions = {
        "unclosed_quote": ~last_line.rlike(rf"\A{_COMPLETE_RECORD_PATTERN}\z"),
        **header_errors,
        "record_too_long": F.exists(
            "lines", lambda line: F.regexp_like(line, too_long_pattern)
        ),
    }
    records_df = explode_records(
        files_df,
        F.slice("lines", 2, F.size("lines")),
        error_conditions,
        *passthrough_cols,
    )
    partitioned_df = records_df.repartition(
        *UPLOAD_COLUMNS, F.floor(F.col("at") / _RECORDS_PER_CHUNK)
    )
    cell_names = [f"cell{i}" for i in range(n_columns)]
    parsed = F.from_csv("record", string_columns_ddl(*cell_names), {"escape": '"'})
    parsed_cells = F.expr(
        f"array({', '.join(f'parsed.{name}' for name in cell_names)})"
    )
    record = F.col("record")
    is_well_formed = record.rlike(
        rf"\A{_WELL_FORMED_CELL_PATTERN}(?:,{_WELL_FORMED_CELL_PATTERN}){{0,{n_columns - 1}}}+\z"
    )
    cells = F.when(is_well_formed, parsed_cells).otherwise(_parse_cells_lenient(record))
    return partitioned_df.withColumn("parsed", parsed).withColumn("cells", cells)


def _parse_cells_lenient(line: Column) -> Column:
    """Parse any number of cells, each as its unescaped quoted prefix plus any remaining text."""
    cell_pattern = F.lit(r',(?:"((?:[^"]++|"")*+)")?+([^,]*+)')
    capture_groups = (
        F.regexp_extract_all(F.concat(F.lit(","), line), cell_pattern, group)
        for group in (1, 2)
    )
    return F.zip_with(
        *capture_groups,
        lambda quoted, rest: F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
    )
