"""Predefined queries, each taking a SparkSession and the directory of the input tables.

Queries that write output use a scratch workspace. Where a result can be expressed in SQL, the same
module defines an equivalent DuckDB query as a constant, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }
