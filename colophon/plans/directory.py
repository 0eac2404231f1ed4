"""Registry for looking up predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from colophon.plans import (
    attendance,
    audits,
    catalog,
    checklist,
    network,
    overview,
    predictions,
    publication,
    recovery,
    registration,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    publication,
    uploads,
    catalog,
    registration,
    checklist,
    attendance,
    overview,
    audits,
    recovery,
    network,
    predictions,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
