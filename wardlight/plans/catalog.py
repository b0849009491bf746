"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import (
    alerts,
    forest,
    ingestion,
    lateness,
    monitoring,
    population,
    prediction,
    quality,
    records,
    recovery,
    rules,
    trends,
    upkeep,
    windows,
)

_QUERY_MODULES = (
    ingestion,
    windows,
    rules,
    forest,
    alerts,
    monitoring,
    recovery,
    upkeep,
    lateness,
    quality,
    trends,
    records,
    population,
    prediction,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
