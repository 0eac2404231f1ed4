"""Label rows by the conditions they match, and reference columns with user-supplied names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the order given."""
    return F.array_compact(F.array(*_label_columns(conditions)))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    return F.coalesce(*_label_columns(conditions))


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so dots are not parsed as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")


def _label_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, label) for label, condition in conditions.items()]
