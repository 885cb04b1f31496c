"""Catalog of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.plans import (
    analyses,
    estimates,
    extracts,
    files,
    models,
    overviews,
    quality,
    rankings,
    reports,
    spot_graph,
    streams,
    warehouse,
    zone_graph,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    reports,
    overviews,
    analyses,
    rankings,
    extracts,
    quality,
    files,
    zone_graph,
    spot_graph,
    estimates,
    models,
    warehouse,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that take ``data_dir``, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the SQL equivalent of a query run with default parameters, or None if undefined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
