"""Named queries: functions that take a SparkSession and a dataset directory and return a DataFrame.

Each query runs one analysis or job on the dataset's tables. Queries that write output use scratch space;
call the job directly to choose the location. Each ``<module>_sql`` module holds equivalent DuckDB reference
queries wherever SQL can express the result, and the tests check that the two implementations match.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "cleaning",
    "reports",
    "landing",
    "publishing",
    "streams",
    "recovery",
    "quality",
    "repairs",
    "categories",
    "posters",
    "tags",
    "places",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in ``QUERY_MODULES``, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
