"""Entry points for running every job and report against a directory of input tables.

Each query is a function of ``(spark, sf_dir)`` that returns a DataFrame, where ``sf_dir`` holds the
tables defined in ``eventlake.sources.inputs``. Queries that write data use a new workspace in the
shared folder and read their result back from that output.

A ``*_SQL`` constant next to a query is an independent reference implementation in DuckDB SQL, which
assumes a UTC connection. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all query functions in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, member in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            if inspect.isfunction(member) and not name.startswith("_"):
                if list(inspect.signature(member).parameters) == ["spark", "sf_dir"]:
                    queries[name] = member
    return queries
