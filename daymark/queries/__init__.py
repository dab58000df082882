"""Predefined queries: every job and report with default parameters, as a function of a session and an input folder.

The queries run against a snapshot of the input tables as of ``snapshot.AS_OF``. Queries that write output use a
new subdirectory of the session's shared directory. Each module has a companion ``*_sql`` module with equivalent
DuckDB SQL, where the logic can be expressed in SQL, to verify the results independently.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daymark.queries import (
    classes,
    forecasts,
    incremental,
    ingest,
    monitoring,
    profiling,
    store,
    streams,
)


def query_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            incremental,
            store,
            monitoring,
            profiling,
            classes,
            forecasts,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
