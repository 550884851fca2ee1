"""Streaming play-time service that answers requests from a shared cache using the cache-aside pattern."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas
from playtally.functions import clock
from playtally.operators.cache import TTL, with_service_key, get_write_back_entries
from playtally.operators.cache_aside import answer_in_order
from playtally.operators.requests import (
    get_requested_user_days,
    filter_play_time_requests,
)
from playtally.operators.updates import has_key
from playtally.schemas import USER_DAY_KEY
from playtally.sources import layouts
from playtally.sources.cache_server import open_cache
from playtally.sources.daily_store import read_daily_table
from playtally.sources.keyed_table import (
    KeyedTable,
    collect_distinct_dates,
    is_in_dates,
)
from playtally.sources.parquet import read_parquet, stream_parquet
from playtally.sources.scratch import ScratchTables
from playtally.streaming.runtime import Flow, build_batch_flow


def serve_play_time(
    spark: SparkSession,
    requests: str,
    updates: str,
    table: str,
    cache: str,
    output: str,
    database_options: Mapping[str, str] | None = None,
) -> list[Flow]:
    """Answer play-time requests from the cache. On a miss, read the table and its updates and cache the result.

    Processing is idempotent: a replayed batch or duplicate request never overwrites a stored answer. The cache is
    populated from the stored answers, so a crash between the two writes does not change the outcome of either.
    """
    answers = KeyedTable(spark, output, layouts.TIMESTAMPED_PLAY_TIME_ANSWERS)
    live_cache = open_cache(spark, cache)

    def load_cache_entries(
        batch_requests: DataFrame, dates: list[str], scratch: ScratchTables
    ) -> DataFrame:
        """Return the cache entries for the requests. In a backlog, an entry may be newer than its request and may
        have overwritten entries from earlier batches; those are reconstructed from the stored answers.
        """
        entries = scratch.table(live_cache.get(with_service_key(batch_requests)))
        newer_entries = entries.filter(
            clock.shift("expires_at", -TTL)
            > batch_requests.agg(F.min("requested_at")).scalar()
        )
        if not answers.exists() or newer_entries.isEmpty():
            return entries
        prior_answers = with_service_key(answers.read(dates)).join(
            newer_entries, "cache_key", "left_semi"
        )
        return scratch.table(
            entries.unionByName(
                get_write_back_entries(
                    prior_answers.join(batch_requests, "request_id", "left_anti")
                )
            )
        )

    def write_batch(batch: DataFrame, _: int) -> None:
        with ScratchTables(spark, "play-time") as scratch:
            batch_requests = scratch.table(filter_play_time_requests(batch))
            dates = collect_distinct_dates(batch_requests, "as_of_date")
            daily = read_daily_table(spark, table, dates, database_options)
            daily_updates = read_parquet(spark, updates, schemas.DAILY_UPDATES).filter(
                has_key() & is_in_dates(dates)
            )
            daily, daily_updates = (
                df.join(
                    get_requested_user_days(batch_requests), USER_DAY_KEY, "left_semi"
                )
                for df in (daily, daily_updates)
            )
            answers.insert_new(
                answer_in_order(
                    batch_requests,
                    daily,
                    daily_updates,
                    load_cache_entries(batch_requests, dates, scratch),
                    scratch,
                )
            )
            batch_answers = answers.read(dates).join(
                batch_requests, "request_id", "left_semi"
            )
            live_cache.put(get_write_back_entries(batch_answers), version="expires_at")

    return [
        build_batch_flow(
            "play_time_answers",
            stream_parquet(spark, requests, schemas.SERVICE_REQUESTS),
            write_batch,
        )
    ]
