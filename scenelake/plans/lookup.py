"""Plan lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scenelake.plans import (
    analysis,
    catalog,
    datasets,
    discovery,
    ingestion,
    monitoring,
    rasters,
    streams,
)

_MODULES = (
    discovery,
    catalog,
    ingestion,
    monitoring,
    rasters,
    analysis,
    datasets,
    streams,
)


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
