"""Named queries over a directory of input tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` per input, and
returns a DataFrame. Queries that run a job write its output to the session's scratch space; call
``nextreel.jobs`` or ``nextreel.streaming`` directly to keep the output.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "audit",
    "logs",
    "feedback",
    "catalogue",
    "recommend",
    "evaluation",
    "models",
    "streams",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query in this package, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
