"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query runs a job or an analysis over the full input tables in ``data_dir``. Jobs that write
output use a new scratch directory and return the data they wrote.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapeworks.queries import health, ingest, live, loads, market, quality

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    return {
        name: function
        for module in (ingest, live, loads, quality, health, market)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
