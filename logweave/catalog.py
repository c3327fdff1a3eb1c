"""Registry of built-in queries. Each takes a session and a directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweave.algorithms import queries as algorithms
from logweave.estimates import queries as estimates
from logweave.graph import queries as graph
from logweave.history import queries as history
from logweave.models import queries as models
from logweave.plans import queries as plans
from logweave.quality import queries as quality
from logweave.reports import queries as reports

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        plans,
        graph,
        quality,
        history,
        reports,
        algorithms,
        estimates,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
