"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import (
    cleaning,
    feeds,
    jobs,
    makes,
    market,
    matching,
    models,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        jobs,
        feeds,
        cleaning,
        quality,
        makes,
        matching,
        market,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if its result is non-deterministic or not expressible in SQL."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
