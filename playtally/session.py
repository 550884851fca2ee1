"""SparkSession creation, plus context managers for config overrides and DataFrame caching."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording a Python stack trace for every column slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Size the codegen cache to hold a whole micro-batch's classes so later batches can reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Repeated IDs compress about 10x, so estimating from file size alone would broadcast oversized tables.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Decoding a record costs ten times as much as reading it, so even a small row group is worth a task.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a job's session. Master, memory and partition counts come from spark-submit or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Settings that already have the requested value are skipped, so contexts in multiple threads may overlap.
    """
    previous_settings = {
        name: value
        for name in settings
        if (value := spark.conf.get(name, None)) != settings[name]
    }
    try:
        for name in previous_settings:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions within the context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce partitions; otherwise even a small cached result keeps every shuffle partition.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
