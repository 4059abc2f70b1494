"""Discover the built-in queries: public functions that take ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart import discovery, models, plans, quality, reports

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package and module order."""
    queries = {}
    for package in (plans, quality, reports, discovery, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                parameters = list(inspect.signature(function).parameters)
                if is_public_definition and parameters[:2] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries
