"""Parse missing values and day-first timestamps in CSV exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A SQL literal takes one JVM call instead of a hundred, for each column in each query plan.
_MISSING_ARRAY = f"array{MISSING_TOKENS!r}"

_FORM_TIME_PATTERN = r"\A\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}\z"
_SECONDS_PER_DAY = 24 * 60 * 60


def null_if_missing(cell: Column | str) -> Column:
    """Replace any of the ``MISSING_TOKENS`` with null, leaving other values unchanged."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    return F.when(~F.array_contains(F.expr(_MISSING_ARRAY), cell), cell)


def form_time(submitted: Column | str) -> Column:
    """Parse a form's ``d/M/yy H:mm`` timestamp as UTC; null if malformed or out of range."""
    return F.when(
        F.regexp_like(submitted, F.lit(_FORM_TIME_PATTERN)),
        F.try_to_timestamp(F.concat(submitted, F.lit("Z")), F.lit("d/M/yy H:mmX")),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
