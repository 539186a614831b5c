"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faregate.plans import (
    database,
    deliveries,
    estimates,
    loading,
    markers,
    models,
    neighbourhood,
    periods,
    quality,
    stations,
    streams,
    tables,
    timebands,
    uploads,
    visitors,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    uploads,
    deliveries,
    tables,
    database,
    timebands,
    periods,
    quality,
    stations,
    markers,
    visitors,
    neighbourhood,
    streams,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and inspect.signature(member).return_annotation is DataFrame
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
