"""Predefined queries: each takes a session and a folder of input tables and returns a DataFrame.

Queries that also write files put them in a new folder under ``spark.checkpoint.dir``; call the jobs
in :mod:`spotband.plans` to choose the output path. A ``*_SQL`` constant next to a query holds the
equivalent DuckDB SQL, and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries by name: this package's public functions that require only ``(spark, folder)``."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            has_query_signature = [
                p.name for p in parameters if p.default is p.empty
            ] == ["spark", "folder"]
            if (
                function.__module__ == module.name
                and has_query_signature
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries
