"""Registry of all named queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterloom.plans import (
    loading,
    preparation,
    reports,
    runs,
    scoring,
    streams,
    training,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (runs, reports, preparation, loading, scoring, training, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def stores_output(name: str) -> bool:
    """Return whether a query writes output, and therefore takes an ``output_dir``."""
    return "output_dir" in inspect.signature(QUERIES[name]).parameters
