"""Registry of named queries, used by the CLI and other callers to run queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import (
    engagement,
    health,
    levels,
    loads,
    marts,
    models,
    players,
    preparation,
    retention,
    revenue,
    streams,
)

_MODULES = (
    preparation,
    loads,
    marts,
    health,
    players,
    retention,
    revenue,
    levels,
    engagement,
    streams,
    models,
)


class Query(NamedTuple):
    """A query function that takes ``(spark, data_dir)``, and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
