"""Validate checklist cells and compute each row's verdict.

Cells are upper-cased but not trimmed before comparison: a spreadsheet's Boolean ``false`` fails a
check, while `` FALSE`` is invalid input. The predicates never return null.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two valid values for a non-blank cell, and the verdict for a row with a failed check.
OK = "OK"
FALSE = "FALSE"
FAIL = "FAIL"


def is_ok(cell: Column | str) -> Column:
    """Return whether the check passed."""
    return F.upper(cell).eqNullSafe(OK)


def is_failed(cell: Column | str) -> Column:
    """Return whether the check failed."""
    return F.upper(cell).eqNullSafe(FALSE)


def is_blank(cell: Column | str) -> Column:
    """Return whether the cell is null or empty."""
    return F.zeroifnull(F.length(cell)) == 0


def is_invalid(cell: Column | str) -> Column:
    """Return whether the cell is non-blank and neither ``OK`` nor ``FALSE``."""
    return F.coalesce(~F.upper(cell).isin("", OK, FALSE), F.lit(False))


def count_cells(
    cells: Iterable[Column | str], predicate: Callable[[Column | str], Column]
) -> Column:
    """Count the cells that satisfy the predicate."""
    return reduce(add, (predicate(cell).cast("int") for cell in cells))


def any_cell(
    cells: Iterable[Column | str], predicate: Callable[[Column | str], Column]
) -> Column:
    """Return whether any cell satisfies the predicate."""
    return reduce(or_, map(predicate, cells))


def verdict(failed: Column) -> Column:
    """Return ``FAIL`` if ``failed`` is true, otherwise ``OK``."""
    return F.when(failed, FAIL).otherwise(OK)


def overall_check(cells: Iterable[Column | str]) -> Column:
    """Return ``FAIL`` if any check failed, otherwise ``OK``. An all-blank row is ``OK``."""
    return verdict(any_cell(cells, is_failed))
