"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rolewatch.queries import (
    ingest,
    jobs,
    matching,
    predictions,
    quality,
    roles,
    salaries,
    skills,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        roles,
        salaries,
        skills,
        matching,
        quality,
        jobs,
        streams,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
