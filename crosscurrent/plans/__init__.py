"""Named queries. Each takes a SparkSession and the source table folder, and returns a DataFrame.

Queries that write data use a scratch lake in the session's shared folder and return the output
read back from it. To write to a persistent lake, call ``jobs`` and ``streaming`` directly.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(candidate: Callable) -> bool:
    signature = inspect.signature(candidate, eval_str=True)
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return required == ["spark", "folder"] and signature.return_annotation is DataFrame


def named_query(name: str) -> Query:
    """Look up a query by ``name`` across the modules of this package."""
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        query = getattr(importlib.import_module(module.name), name, None)
        if getattr(query, "__module__", None) == module.name and _is_query(query):
            return query
    raise ValueError(f"There is no query called {name}")
