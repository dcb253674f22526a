"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dialscope.queries import (
    anomalies,
    deliveries,
    estimates,
    kpis,
    mailing,
    predictions,
    quality,
    records,
    redials,
    service,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        records,
        deliveries,
        mailing,
        kpis,
        anomalies,
        quality,
        service,
        redials,
        estimates,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
