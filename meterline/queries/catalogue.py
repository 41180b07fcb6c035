"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterline.queries import (
    cache,
    conversations,
    cost,
    estimates,
    etl,
    filters,
    models,
    overview,
    questions,
    request_logs,
    sessions,
    spend_logs,
    streams,
    time_patterns,
    tools,
    users,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    spend_logs,
    request_logs,
    overview,
    cost,
    time_patterns,
    users,
    sessions,
    cache,
    filters,
    questions,
    conversations,
    tools,
    etl,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and not name.startswith("_")
}


def equivalent_sql(name: str) -> str | None:
    """Return the DuckDB statement equivalent to the named query, or None if there is none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
