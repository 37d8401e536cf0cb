"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.queries import baskets, loads, models, orders, quality, reports, uploads

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name, in definition order."""
    return {
        name: function
        for module in (baskets, orders, uploads, quality, loads, reports, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
