"""Predefined queries over a directory of datasets. Each takes ``(spark, data_dir)``.

A query that runs a job writes its tables to a new directory under ``spark.checkpoint.dir`` and does
not modify ``data_dir``. Each ``<QUERY>_SQL`` constant is the DuckDB reference SQL for the query of
that name, and the tests check that both return the same results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the queries by name: the public functions of every submodule except ``common``."""
    module_names = [
        info.name for info in pkgutil.iter_modules(__path__) if info.name != "common"
    ]
    return {
        name: function
        for module in (
            importlib.import_module(f"{__name__}.{name}") for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
