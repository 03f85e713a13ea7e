"""Registry of built-in queries, keyed by name."""

import inspect
import textwrap
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assaylake.queries import (
    assays,
    gold,
    ingest,
    models,
    pages,
    potency,
    profile,
    quality,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    ingest,
    pages,
    quality,
    profile,
    tables,
    gold,
    potency,
    assays,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def describe_queries() -> str:
    """Format each query's name and docstring for command-line output."""
    return "\n\n".join(
        f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}"
        for name, query in discover_queries().items()
    )
