"""Registry of predefined queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tipscope.plans import (
    audits,
    breakdowns,
    deliveries,
    distributions,
    estimates,
    learning,
    rankings,
    steps,
    streams,
)

QUERY_MODULES = (
    rankings,
    deliveries,
    audits,
    breakdowns,
    distributions,
    estimates,
    learning,
    streams,
    steps,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
