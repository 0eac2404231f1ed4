"""Status labels and highlight flags for the registration report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.functions.checks import FAIL, OK

# Labels shown in the report.
NOT_AVAILABLE = "N/A"
OTHER_TRACK = "other"
REGISTERED = "registered"
NOT_REGISTERED = "not-registered"
INCLUDED = "included"
EXCLUDED = "excluded"


def fill_not_available(text: Column | str) -> Column:
    """Replace null with ``N/A``, leaving empty strings unchanged."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def registration_status(attendee: Column | str) -> Column:
    """Return ``registered`` if an attendee is named. A form without an attendee does not count."""
    return F.when(F.isnull(attendee), NOT_REGISTERED).otherwise(REGISTERED)


def paper_status(tag: Column | str) -> Column:
    """Return ``included`` if the row matches a paper in any track, otherwise ``excluded``."""
    return F.when(F.isnull(tag), EXCLUDED).otherwise(INCLUDED)


def status_flag(status: Column) -> Column:
    """Map a status or verdict to ``good`` or ``bad`` for highlighting; null for other values."""
    return F.when(status.isin(OK, REGISTERED, INCLUDED), "good").when(
        status.isin(FAIL, NOT_REGISTERED, EXCLUDED), "bad"
    )
