"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabforest.queries import (
    encoding,
    evaluation,
    explanation,
    ingest,
    monitoring,
    scoring,
    serving,
    streams,
    training,
    workforce,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    encoding,
    training,
    scoring,
    serving,
    evaluation,
    explanation,
    workforce,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in module order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
