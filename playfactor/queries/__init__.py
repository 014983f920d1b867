"""Predefined queries over a folder of the service's tables.

Each query takes ``(spark, data_folder)`` and returns a DataFrame. Queries that run a job write its
output to a new folder under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, a constant
next to the query holds the DuckDB reference implementation, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "audits",
    "preparation",
    "trial_logs",
    "search",
    "rankers",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the ``AREAS`` modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}") for module_name in AREAS
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
