"""Queries that serve the service's requests and maintain its cache."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.jobs import service
from playtally.operators import cache, enforcement, limit_checks, lookup
from playtally.plans import inputs
from playtally.plans.inputs import new_scratch_paths
from playtally.sources.cache_table import CacheTable
from playtally.sources.daily_store import get_latest_date
from playtally.sources.parquet import read_table, table_path


def _lookup_input_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, table)
        for table in ("service_requests", "cache_entries", "daily_play_time")
    ]


def play_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each play-time request from the cache, the stored row, or the rows for all of the user's games."""
    output_path, new_cache_path = new_scratch_paths(spark, "answers", "cache")
    return (
        service.answer_play_time(
            spark, *_lookup_input_paths(data_dir), output_path, new_cache_path
        )
        .read()
        .drop("as_of_date")
    )


def play_time_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested response per play-time request, bypassing the cache."""
    return lookup.responses(
        inputs.read_play_time_requests(spark, data_dir),
        inputs.read_requested_days(spark, data_dir),
    )


def cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache after populating it with the table rows served to play-time requests."""
    (new_cache_path,) = new_scratch_paths(spark, "cache")
    return service.refresh_cache(
        spark, *_lookup_input_paths(data_dir), new_cache_path
    ).read()


def cache_warm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm the service cache as of noon on the table's latest date and return its entries with decoded values."""
    (snapshot_path,) = new_scratch_paths(spark, "cache")
    latest_date = get_latest_date(inputs.daily(spark, data_dir))
    noon = datetime.datetime.combine(latest_date, datetime.time(12))
    service.warm_cache(
        spark, table_path(data_dir, "daily_play_time"), snapshot_path, latest_date, noon
    )
    entries_df = CacheTable(spark, snapshot_path).read()
    return entries_df.withColumn(
        "row", F.from_json("cache_value", cache.SERVICE_VALUE_SCHEMA)
    ).select(*entries_df.columns, "row.*")


def cache_eviction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache after evicting entries that had expired as of the last logged request."""
    (new_cache_path,) = new_scratch_paths(spark, "cache")
    last_requested_at = (
        read_table(spark, data_dir, "service_requests")
        .agg(F.max("requested_at"))
        .first()[0]
    )
    return service.evict_expired(
        spark, table_path(data_dir, "cache_entries"), new_cache_path, last_requested_at
    ).read()


def cache_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every count cached by the service or the processor against the stored table."""
    return cache.audit_staleness(
        read_table(spark, data_dir, "cache_entries"), inputs.daily(spark, data_dir)
    )


def cache_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily cache hits and the misses that the processor's entries could have served."""
    return cache.compute_hit_rates(
        inputs.read_play_time_requests(spark, data_dir),
        read_table(spark, data_dir, "cache_entries"),
    )


def restriction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all limit checks against the stored table."""
    output_path, quarantine_path = new_scratch_paths(spark, "answers", "quarantine")
    requests_path = table_path(data_dir, "service_requests")
    daily_path = table_path(data_dir, "daily_play_time")
    return service.answer_limit_checks(
        spark, requests_path, daily_path, output_path, quarantine_path
    ).read()


def restriction_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each limit check against the play events as of its request time."""
    answers_df = limit_checks.answer_from_events(
        inputs.limit_checks(spark, data_dir), inputs.read_play_events(spark, data_dir)
    )
    return answers_df.drop("as_of_date", "requested_at")


def restriction_missed_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find limit checks made before earlier play events reached the topic, and flag any changed outcomes."""
    return limit_checks.find_checks_affected_by_delay(
        inputs.limit_checks(spark, data_dir), inputs.read_topic_events(spark, data_dir)
    )


def limit_enforcement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report minutes played after an allowed check, after a denial and without a check, per game and day."""
    return enforcement.audit_enforcement(
        inputs.limit_checks(spark, data_dir), inputs.read_play_events(spark, data_dir)
    )


def limit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged checks and users that each candidate pair of limits would deny."""
    return limit_checks.simulate_limits(
        inputs.limit_checks(spark, data_dir),
        inputs.read_requested_days(spark, data_dir),
    )


def daily_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users blocked from some or all games on each day."""
    (output_path,) = new_scratch_paths(spark, "blocked")
    return service.export_block_list(
        spark, table_path(data_dir, "daily_play_time"), output_path
    ).read()
