"""Registry of built-in queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tidemark.queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the package's public ``(spark, data_dir)`` functions, keyed by ``module.function``."""
    registry = {}
    for module_info in pkgutil.iter_modules(tidemark.queries.__path__):
        module = importlib.import_module(f"tidemark.queries.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                registry[f"{module_info.name}.{name}"] = function
    return registry
