"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallycast.queries import (
    declared,
    evaluation,
    forecasting,
    hierarchy,
    inputs,
    preparation,
    reports,
    runs,
    selection,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    *(runs, inputs, preparation, forecasting, selection),
    *(hierarchy, declared, evaluation, reports, streams),
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
