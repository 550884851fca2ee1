"""Batch play-time and limit-check queries over request logs, plus the service's cache jobs and exports."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.functions import clock
from playtally.operators import lookup
from playtally.operators.cache import (
    upsert_entries,
    drop_expired,
    build_warmup_entries,
    with_service_key,
    get_write_back_entries,
)
from playtally.operators.daily_reports import build_block_list
from playtally.operators.limit_checks import answer_from_table
from playtally.operators.requests import (
    filter_invalid_limit_checks,
    filter_limit_checks,
    filter_play_time_requests,
)
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.session import persisted
from playtally.sources import layouts
from playtally.sources.cache_server import open_cache
from playtally.sources.cache_table import CacheTable
from playtally.sources.daily_store import read_daily_table
from playtally.sources.keyed_table import KeyedTable, collect_distinct_dates
from playtally.sources.parquet import read_parquet


def _load_requests_and_daily(
    spark: SparkSession,
    requests: str,
    table: str,
    database_options: Mapping[str, str] | None,
) -> tuple[DataFrame, DataFrame]:
    """Load the request log and the daily table, pruned to the requested dates."""
    requests_df = read_parquet(spark, requests, schemas.SERVICE_REQUESTS)
    return requests_df, read_daily_table(
        spark,
        table,
        collect_distinct_dates(requests_df, "as_of_date"),
        database_options,
    )


def _write_back(
    served_df: DataFrame, entries_df: DataFrame, new_cache: str
) -> CacheTable:
    cache_table = CacheTable(served_df.sparkSession, new_cache, layouts.REFRESHED_CACHE)
    cache_table.put(upsert_entries(entries_df, served_df))
    return cache_table


def answer_play_time(
    spark: SparkSession,
    requests: str,
    cache: str,
    table: str,
    output: str,
    new_cache: str | None = None,
    database_options: Mapping[str, str] | None = None,
) -> KeyedTable:
    """Answer all play-time requests from the current cache, falling back to the table and caching its results.

    With ``new_cache``, the source cache is read-only, so it may be a dump, and an updated copy goes to ``new_cache``.
    """
    requests_df, daily_df = _load_requests_and_daily(
        spark, requests, table, database_options
    )
    play_time_requests_df = filter_play_time_requests(requests_df)
    answers_table = KeyedTable(spark, output, layouts.PLAY_TIME_ANSWERS)
    keys_df = with_service_key(play_time_requests_df)
    entries_df = (
        CacheTable(spark, cache).snapshot()
        if new_cache
        else open_cache(spark, cache).get(keys_df)
    )
    with persisted(
        lookup.look_up(play_time_requests_df, daily_df, entries_df)
    ) as answers_df:
        answers_table.upsert(answers_df)
        if new_cache:
            _write_back(lookup.get_last_served_rows(answers_df), entries_df, new_cache)
        else:
            open_cache(spark, cache).put(
                get_write_back_entries(answers_df), version="expires_at"
            )
    return answers_table


def refresh_cache(
    spark: SparkSession,
    requests: str,
    cache: str,
    table: str,
    new_cache: str,
    database_options: Mapping[str, str] | None = None,
) -> CacheTable:
    """Write the cache state that results from the play-time requests, without producing their answers."""
    requests_df, daily_df = _load_requests_and_daily(
        spark, requests, table, database_options
    )
    entries_df = CacheTable(spark, cache).snapshot()
    return _write_back(
        lookup.get_rows_served_from_table(
            filter_play_time_requests(requests_df), daily_df, entries_df
        ),
        entries_df,
        new_cache,
    )


def warm_cache(
    spark: SparkSession,
    table: str,
    cache: str,
    day: datetime.date,
    load_time: datetime.datetime,
    database_options: Mapping[str, str] | None = None,
) -> None:
    """Rebuild the service's cache entries for one day, as if written at ``load_time`` (UTC if naive)."""
    daily_df = read_daily_table(spark, table, [day.isoformat()], database_options)
    open_cache(spark, cache).put(
        build_warmup_entries(daily_df, clock.time_literal(load_time))
    )


def evict_expired(
    spark: SparkSession,
    cache: str,
    new_cache: str | None = None,
    now: datetime.datetime | None = None,
) -> CacheTable:
    """Evict the entries that have expired by ``now`` (UTC if naive; default: the current time).

    Unexpired entries keep all their columns. With ``new_cache``, the source cache is read-only and the
    unexpired entries overwrite ``new_cache``.
    """
    entries_df = CacheTable(spark, cache, layouts.ANY_CACHE).snapshot()
    unexpired_df = drop_expired(entries_df, clock.time_literal(now or clock.now()))
    CacheTable(spark, new_cache or cache, layouts.ANY_CACHE).replace_all(unexpired_df)
    return CacheTable(spark, new_cache or cache)


def answer_limit_checks(
    spark: SparkSession,
    requests: str,
    table: str,
    output: str,
    quarantine: str,
    limits: Limits = DEFAULT_LIMITS,
    database_options: Mapping[str, str] | None = None,
) -> KeyedTable:
    """Answer all limit checks from the daily table, and quarantine those with no game id."""
    requests_df, daily_df = _load_requests_and_daily(
        spark, requests, table, database_options
    )
    KeyedTable(spark, quarantine, layouts.INVALID_REQUESTS).insert_new(
        filter_invalid_limit_checks(requests_df)
    )
    answers_table = KeyedTable(spark, output, layouts.LIMIT_ANSWERS)
    answers_table.upsert(
        answer_from_table(filter_limit_checks(requests_df), daily_df, limits)
    )
    return answers_table


def export_block_list(
    spark: SparkSession,
    table: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    database_options: Mapping[str, str] | None = None,
) -> KeyedTable:
    """Write each day's blocked users to a new directory, so that game servers can avoid per-user requests."""
    block_list_table = KeyedTable(spark, output, layouts.BLOCK_LIST)
    block_list_table.create(
        build_block_list(
            read_daily_table(spark, table, options=database_options), limits
        )
    )
    return block_list_table
