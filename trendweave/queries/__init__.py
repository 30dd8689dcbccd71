"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The data directory is never modified:
queries that load, stage or report data write to a new directory under ``spark.checkpoint.dir``. The ``sql``
directory contains the reference SQL that defines each query's expected result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "ingestion",
    "loading",
    "upkeep",
    "checking",
    "trends",
    "entities",
    "streams",
    "models",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
