"""Input readers and helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import requests
from playtally.operators.events import filter_complete_events
from playtally.operators.records import decode_events
from playtally.sources import layouts
from playtally.sources.daily_store import read_daily_table
from playtally.sources.keyed_table import KeyedTable, collect_distinct_dates
from playtally.sources.parquet import read_table, table_path
from playtally.sources.scratch import materialize, create_scratch_folder
from playtally.sources.topic import read_topic


def read_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed event feed, dropping incomplete rows."""
    return filter_complete_events(read_table(spark, data_dir, "play_events"))


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic records for decoding."""
    return read_topic(spark, table_path(data_dir, "topic_records"))


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the topic's events without deduplicating redeliveries."""
    return decode_events(topic_records(spark, data_dir))


def materialize_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize ``read_topic_events`` without ``role_id``, so operators can reuse the events without decoding again."""
    return materialize(read_topic_events(spark, data_dir).drop("role_id"), "events")


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily table."""
    return read_table(spark, data_dir, "daily_play_time")


def read_requested_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily table rows for all dates referenced in the request log."""
    dates = collect_distinct_dates(
        read_table(spark, data_dir, "service_requests"), "as_of_date"
    )
    return read_daily_table(spark, table_path(data_dir, "daily_play_time"), dates)


def limit_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid limit checks from the request log."""
    return requests.filter_limit_checks(read_table(spark, data_dir, "service_requests"))


def read_play_time_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the play-time requests from the request log."""
    return requests.filter_play_time_requests(
        read_table(spark, data_dir, "service_requests")
    )


def new_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Create a scratch directory and return an unused path in it for each name."""
    scratch_dir = create_scratch_folder(spark, "run")
    return [(scratch_dir / name).path for name in names]


def copy_daily_table(spark: SparkSession, data_dir: str, path: str) -> KeyedTable:
    """Create a partitioned copy of the stored daily table that a job can modify."""
    table = KeyedTable(spark, path, layouts.DAILY)
    table.upsert(daily(spark, data_dir))
    return table
