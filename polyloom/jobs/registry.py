"""Look up the built-in query entry points by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "warehouse",
    "concerts",
    "audience",
    "florist",
    "books",
    "orders",
    "graph",
    "laureates",
)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of an area's ``queries`` module, in definition order."""
    module = importlib.import_module(f"polyloom.jobs.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points by name. Each takes ``(spark, data_dir)`` followed by optional parameters."""
    return {
        name: function
        for area in AREAS
        for name, function in get_area_queries(area).items()
    }
