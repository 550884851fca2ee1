"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import (
    daily_table,
    events,
    predictions,
    reports,
    service,
    streams,
    topic,
)
from playtally.sources.parquet import write_new

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (daily_table, events, predictions, reports, service, streams, topic)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query against ``data_dir`` and write the result to a new directory."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose one of {', '.join(sorted(QUERIES))}"
        )
    return write_new(QUERIES[name](spark, data_dir), output)
