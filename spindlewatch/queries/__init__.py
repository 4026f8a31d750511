"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

The data directory contains the Parquet tables described by `Fleet` and is never modified. Queries
that run a batch or streaming job write to a new working directory and return that output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spindlewatch.queries import (
    evaluation,
    explanations,
    log_jobs,
    machine_health,
    preparation,
    quality,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    preparation,
    log_jobs,
    machine_health,
    quality,
    evaluation,
    explanations,
    training,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
