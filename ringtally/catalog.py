"""Discovery of built-in queries, which take a session and data directory and return a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "reports",
    "queues",
    "callers",
    "workforce",
    "models",
    "streaming",
    "stages",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries defined in a package's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"ringtally.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
