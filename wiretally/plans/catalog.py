"""Registry of the predefined queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wiretally.plans import (
    captures,
    estimates,
    naming,
    reports,
    security,
    store_upkeep,
    topology,
    usage,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        reports,
        store_upkeep,
        captures,
        naming,
        usage,
        security,
        topology,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
