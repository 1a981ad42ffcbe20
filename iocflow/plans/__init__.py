"""Named queries: predefined query plans over a directory of input tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write also take
an ``out_dir`` for their workspace; by default they create one in the cluster's shared directory.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the queries whose
results are exact. The tests validate the queries against that reference SQL.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "feeds",
    "batch",
    "history",
    "dashboard",
    "model",
    "firewall",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all plan modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
