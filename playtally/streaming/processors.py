"""The two stream processors that aggregate the topic into the daily table.

Both keep one fixed-size day mask per user, game and open day as state. The *final* processor writes each day
once, after its window closes; the *running* processor writes a count whenever an event arrives for its key.
"""

import logging
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import clock, masks
from playtally.jobs.ingest import store_records
from playtally.operators.cache import processor_entries
from playtally.operators.minutes import (
    masks_to_daily_rows,
    build_day_masks,
    with_play_date,
)
from playtally.operators.records import decode_events, find_rejected_records
from playtally.operators.updates import arrived_masks, count_rises, minute_arrivals
from playtally.rules import CLOSING_GRACE_SECONDS
from playtally.schemas import DAILY_KEY
from playtally.session import persisted
from playtally.sources import layouts
from playtally.sources.cache_server import Cache, open_cache
from playtally.sources.daily_store import open_daily_table
from playtally.sources.keyed_table import KeyedTable, collect_distinct_dates
from playtally.sources.parquet import write_new
from playtally.sources.topic import stream_topic
from playtally.streaming import runtime
from playtally.streaming.runtime import Flow, build_batch_flow, with_watermark
from playtally.streaming.update_log import UpdateLog

log = logging.getLogger(__name__)

_FINAL_COUNTS = "final_counts"


def build_windowed_masks(
    events: DataFrame, time_col: str, grace_seconds: int
) -> DataFrame:
    """Aggregate an event stream into day masks. State is evicted once ``time_col`` passes day end plus the grace period."""
    watermarked = with_watermark(
        with_play_date(events, time_col), time_col, f"{grace_seconds} seconds"
    )
    return build_day_masks(
        watermarked, [*DAILY_KEY, F.window("stream_time", "1 day")]
    ).drop("window")


def build_quarantine_flows(records: DataFrame, quarantine: str | None) -> list[Flow]:
    """Build the flow that quarantines invalid records, or no flows if ``quarantine`` is not set."""
    if quarantine is None:
        return []

    def write_batch(batch: DataFrame, _: int) -> None:
        store_records(
            batch, KeyedTable(batch.sparkSession, quarantine, layouts.REJECTED_RECORDS)
        )

    return [build_batch_flow("quarantine", find_rejected_records(records), write_batch)]


def final_processor(
    spark: SparkSession,
    topic: str,
    table: str,
    quarantine: str | None = None,
    grace_seconds: int = CLOSING_GRACE_SECONDS,
    database_options: Mapping[str, str] | None = None,
) -> list[Flow]:
    """Count minutes by event time and upsert each day's full rows once its window closes.

    Late events for a day that has already been written are dropped.
    """
    records = stream_topic(spark, topic)
    daily = open_daily_table(spark, table, database_options, quarantine)
    closed_days = masks_to_daily_rows(
        build_windowed_masks(decode_events(records), "event_time", grace_seconds)
    )
    settings = runtime.SINGLE_STATEFUL_OPERATOR | runtime.ENABLE_NO_DATA_BATCHES
    count_flow = build_batch_flow(
        _FINAL_COUNTS,
        closed_days,
        lambda batch, _: daily.upsert(batch),
        "append",
        settings,
    )
    return [count_flow, *build_quarantine_flows(records, quarantine)]


def _cache_counts(
    spark: SparkSession, cache: str | Cache, counts: DataFrame, batch_id: int
) -> None:
    """Cache counts on a best-effort basis. The cache is only a copy, so a failure is logged and leaves entries stale."""
    try:
        open_cache(spark, cache).put(processor_entries(counts, "emitted_at"))
    except Exception as error:
        log.error("the counts of batch %d were not cached: %s", batch_id, error)


def running_processor(
    spark: SparkSession,
    topic: str,
    table: str,
    cache: str | Cache | None = None,
    quarantine: str | None = None,
    updates: str | None = None,
    database_options: Mapping[str, str] | None = None,
) -> list[Flow]:
    """Count minutes by record time and write every changed count to the table and the cache.

    There is no grace period: once a record from a later day is processed, records from earlier days are dropped.
    Failed cache writes are logged and not retried. If ``updates`` is set, the counts are also appended to a log in
    that directory for downstream streams to consume.
    """
    records = stream_topic(spark, topic)
    daily = open_daily_table(spark, table, database_options, quarantine)
    update_log = UpdateLog(spark, updates) if updates else None
    counts = masks_to_daily_rows(
        build_windowed_masks(decode_events(records), "record_time", grace_seconds=0),
        label_hours=0,
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, so it is stable across replays.
    timestamped_counts = counts.withColumn(
        "emitted_at", clock.from_instant(F.current_timestamp())
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            daily.upsert(batch, update=["distinct_minutes"])
            if cache is not None:
                _cache_counts(spark, cache, batch, batch_id)
            if update_log:
                update_log.append(batch, batch_id)

    settings = runtime.SINGLE_STATEFUL_OPERATOR | runtime.DISABLE_NO_DATA_BATCHES
    count_flow = build_batch_flow(
        "running_counts",
        timestamped_counts,
        write_batch,
        "update",
        settings,
        update_log and update_log.resume,
    )
    return [count_flow, *build_quarantine_flows(records, quarantine)]


class _CountUpdateEmitter:
    """Converts event batches into count updates, tracking counted minutes in a table in the checkpoint directory."""

    def __init__(self, spark: SparkSession, updates: str) -> None:
        self._spark = spark
        self._log = UpdateLog(spark, updates)
        self._counted: KeyedTable | None = None

    def resume(self, progress: str) -> None:
        self._log.resume(progress)
        self._counted = KeyedTable(
            self._spark,
            posixpath.join(progress, "minutes"),
            layouts.COUNTED_MINUTES_LOG,
        )

    def write(self, events: DataFrame, batch_id: int) -> None:
        # A replayed batch must not read its own minutes, so compaction keeps them separate from earlier batches.
        is_prior_batch = F.col("batch_id") < batch_id

        def merge_masks(df: DataFrame) -> DataFrame:
            agg_exprs = masks.union_masks("mask").alias("mask"), F.max(
                "batch_id"
            ).alias("batch_id")
            return df.groupBy(*DAILY_KEY, is_prior_batch).agg(*agg_exprs)

        with persisted(minute_arrivals(events)) as arrivals:
            prior_masks = (
                self._counted.read(collect_distinct_dates(arrivals))
                .filter(is_prior_batch)
                .join(arrivals, DAILY_KEY, "left_semi")
            )
            self._log.append(count_rises(arrivals, prior_masks), batch_id)
            self._counted.append(
                arrived_masks(arrivals).withColumn("batch_id", F.lit(batch_id)),
                merge_masks,
            )


def log_count_updates(
    spark: SparkSession, topic: str, updates: str, quarantine: str | None = None
) -> list[Flow]:
    """Append one update to a log for every increment of a running count, however late its record arrives."""
    records = stream_topic(spark, topic)
    emitter = _CountUpdateEmitter(spark, updates)
    update_flow = build_batch_flow(
        "count_updates", decode_events(records), emitter.write, on_start=emitter.resume
    )
    return [update_flow, *build_quarantine_flows(records, quarantine)]


def read_open_days(spark: SparkSession, progress: str) -> DataFrame:
    """Read the final processor's open days directly from its checkpointed state store."""
    state = spark.read.format("statestore").load(
        posixpath.join(progress, _FINAL_COUNTS)
    )
    # The state value is the aggregation buffer: 24 hourly bitmasks in order, all with the same field name.
    hour_fields = [f"hour_{hour}" for hour in masks.HOURS]
    value = F.col("value").cast(
        f"struct<{', '.join(f'{field}: bigint' for field in hour_fields)}>"
    )
    days = state.select(
        "key.*", F.array(*(value[field] for field in hour_fields)).alias("mask")
    )
    return days.select(
        *DAILY_KEY,
        masks.mask_to_minutes("mask").alias("minutes"),
        masks.mask_size("mask").alias("distinct_minutes"),
    )


def export_open_days(spark: SparkSession, progress: str, output: str) -> DataFrame:
    """Write the final processor's open days, which are not yet in the table, to a new directory."""
    return write_new(read_open_days(spark, progress), output)
