"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from imagelens.queries import (
    archives,
    duplicates,
    evaluation,
    feed,
    hospitals,
    intensity,
    metadata,
    models,
    quality,
)

_MODULES = (
    archives,
    metadata,
    quality,
    duplicates,
    intensity,
    models,
    evaluation,
    hospitals,
    feed,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
