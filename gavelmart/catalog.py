"""Registry of the queries that run on a directory of tables, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans.ingest",
    "plans.auctions",
    "plans.bidding",
    "plans.retail",
    "plans.layout",
    "plans.models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    queries = {}
    for area in AREAS:
        module = import_module(f"gavelmart.{area}.queries")
        for name, member in vars(module).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_local_function and not name.startswith("_"):
                queries[name] = member
    return queries
