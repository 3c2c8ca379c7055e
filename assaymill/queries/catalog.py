"""Look up queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from assaymill.queries import (
    cleaning,
    files,
    reports,
    statistics,
    streams,
    submissions,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        files,
        cleaning,
        submissions,
        warehouse,
        reports,
        statistics,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_duckdb_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for query ``name``, or None if it has no SQL equivalent."""
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)
