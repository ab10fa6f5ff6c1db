"""Registry mapping each query name to its function."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barsieve.plans import (
    evaluation,
    history,
    indicators,
    ingestion,
    intraday,
    reporting,
    research,
    scanning,
    streams,
)

_MODULES = (
    ingestion,
    indicators,
    scanning,
    history,
    reporting,
    intraday,
    streams,
    evaluation,
    research,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
