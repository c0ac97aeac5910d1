"""Predefined queries over a directory of Parquet tables, called as ``query(spark, data_dir)``.

Each query runs an operator, job or stream with standard parameters on the tables described in
``tables``. Queries that write output use a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL are followed by a ``*_SQL`` constant with the DuckDB
equivalent, which reads views named after the tables. The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Modules whose public functions are queries, in pipeline order.
TOPICS = (
    "cleaning",
    "quality",
    "extracts",
    "markets",
    "customers",
    "baskets",
    "trends",
    "products",
    "segments",
    "dashboards",
    "reports",
    "models",
    "streams",
)


def catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
