"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from broadsheet.queries import (
    cleaning,
    gold,
    governance,
    insights,
    lake,
    quality,
    runs,
    scraping,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    runs,
    scraping,
    lake,
    cleaning,
    gold,
    insights,
    quality,
    warehouse,
    governance,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in a query package, keyed by name."""
    return {
        name: member
        for package in QUERY_PACKAGES
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }
