"""Catalog of the predefined queries, indexed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from minutemill.plans import (
    estimates,
    exports,
    ingest,
    lookups,
    metrics,
    models,
    monitoring,
    sinks,
    store,
    streams,
    topology,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    metrics,
    store,
    lookups,
    exports,
    sinks,
    streams,
    monitoring,
    traffic,
    topology,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in this package's query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
