"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder contains the tables from :mod:`linkflow.sources.tables` as ``NAME.parquet``. A query that wraps a
job runs it in a new scratch folder and returns its output. Each module has a ``*_sql`` counterpart with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = ("corpus", "graph", "requests", "logs", "streams", "models")

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions defined in this package's modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
    }
