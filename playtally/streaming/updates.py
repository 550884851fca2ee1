"""Streaming jobs that consume count updates.

The highest update ID per key wins regardless of arrival order, so a watermark could never evict a key's state.
Instead, the tables store each row's update ID as its version and ignore stale updates.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.operators.cache import entries_from_updates
from playtally.operators.daily_reports import compute_updated_totals
from playtally.operators.updates import has_key, net_row_updates
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.schemas import USER_DAY_KEY
from playtally.session import persisted
from playtally.sources import layouts
from playtally.sources.cache_table import CacheTable
from playtally.sources.daily_store import read_daily_table
from playtally.sources.keyed_table import KeyedTable, collect_distinct_dates
from playtally.sources.parquet import stream_parquet
from playtally.streaming.runtime import Flow, build_batch_flow


def stream_updates(spark: SparkSession, updates: str) -> DataFrame:
    """Stream the updates that have both a user ID and a game ID."""
    return stream_parquet(spark, updates, schemas.DAILY_UPDATES).filter(has_key())


def cache_counts(spark: SparkSession, updates: str, cache: str) -> list[Flow]:
    """Keep the running processor's cache entries up to date; each expires one day after its update was emitted."""
    cache_table = CacheTable(spark, cache, layouts.VERSIONED_CACHE)

    def write_batch(batch: DataFrame, _: int) -> None:
        cache_table.put(entries_from_updates(batch), version="update_id")

    return [
        build_batch_flow("cache_counts", stream_updates(spark, updates), write_batch)
    ]


def maintain_user_totals(
    spark: SparkSession,
    updates: str,
    table: str,
    output: str,
    state: str,
    limits: Limits = DEFAULT_LIMITS,
) -> list[Flow]:
    """Maintain the daily total and blocked status of every user whose counts change. ``table`` is not modified.

    Totals are recomputed from the latest per-game counts, so a replayed batch cannot double-count.
    """
    totals = KeyedTable(spark, output, layouts.USER_TOTALS)
    counts = KeyedTable(spark, state, layouts.VERSIONED_DAILY)

    def write_batch(batch: DataFrame, _: int) -> None:
        with persisted(net_row_updates(batch)) as changes:
            counts.upsert(changes, version="last_update_id")
            dates = collect_distinct_dates(changes)
            source_dfs = read_daily_table(spark, table, dates), counts.read(dates)
            totals.upsert(
                compute_updated_totals(
                    *(df.join(changes, USER_DAY_KEY, "left_semi") for df in source_dfs),
                    limits
                )
            )

    return [
        build_batch_flow("user_totals", stream_updates(spark, updates), write_batch)
    ]
