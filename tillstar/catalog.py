"""Query registry. A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = "ingest enrichment warehouse plans quality governance reports behavior streaming learning".split()


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every package's queries by name, in definition order."""
    modules = [import_module(f"tillstar.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
