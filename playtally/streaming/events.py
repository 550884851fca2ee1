"""Event-level streaming jobs: the publisher, the archive, limit alerts and live player counts.

Offline play arrives days late, so these jobs use no watermark and never drop late data. Their state is
stored in date-partitioned tables, and each micro-batch reads only the partitions it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas
from playtally.functions import clock
from playtally.jobs.ingest import publish_rows
from playtally.operators.events import filter_complete_events
from playtally.operators.limit_effects import (
    collect_first_minute_starts,
    build_limit_alerts,
    merge_minute_starts,
)
from playtally.operators.minutes import (
    aggregate_active_hours,
    united_hours,
    with_play_date,
)
from playtally.operators.play_patterns import count_sliding_window_players
from playtally.operators.records import decode_events
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.schemas import USER_DAY_KEY
from playtally.session import persisted
from playtally.sources import layouts
from playtally.sources.keyed_table import KeyedTable, collect_distinct_dates
from playtally.sources.parquet import stream_parquet
from playtally.sources.topic import stream_topic
from playtally.streaming.processors import build_quarantine_flows
from playtally.streaming.runtime import Flow, build_batch_flow


def stream_events(spark: SparkSession, events: str) -> DataFrame:
    """Stream the complete events from a feed, dropping ``role_id``."""
    return filter_complete_events(
        stream_parquet(spark, events, schemas.PLAY_EVENTS)
    ).drop("role_id")


def publish_events(spark: SparkSession, events: str, topic: str) -> list[Flow]:
    """Publish play event files to the topic as they arrive.

    The last batch may be republished after a crash. Consumers see this as a producer retry, so counts are unaffected.
    """
    event_stream = stream_parquet(spark, events, schemas.PLAY_EVENTS)
    return [
        build_batch_flow(
            "publisher", event_stream, lambda batch, _: publish_rows(batch, topic)
        )
    ]


def archive_events(
    spark: SparkSession, topic: str, output: str, quarantine: str | None = None
) -> list[Flow]:
    """Append the topic's events to an archive, deduplicating producer retries and redeliveries."""
    records = stream_topic(spark, topic)
    archive = KeyedTable(spark, output, layouts.EVENT_ARCHIVE)
    events = decode_events(records).select(*archive.layout.key)
    archive_flow = build_batch_flow(
        "archive",
        events,
        lambda batch, _: archive.insert_new(with_play_date(batch.distinct())),
    )
    return [archive_flow, *build_quarantine_flows(records, quarantine)]


def raise_limit_alerts(
    spark: SparkSession,
    events: str,
    output: str,
    state: str,
    limits: Limits = DEFAULT_LIMITS,
) -> list[Flow]:
    """Upsert an alert as soon as a user reaches a limit. Late-arriving events correct the alert's timestamp."""
    alerts = KeyedTable(spark, output, layouts.LIMIT_ALERTS)
    state_table = KeyedTable(spark, state, layouts.MINUTE_STARTS_LOG)

    def write_batch(batch: DataFrame, _: int) -> None:
        with persisted(collect_first_minute_starts(batch, limits)) as new_starts:
            stored_starts = state_table.read(collect_distinct_dates(new_starts)).join(
                new_starts, USER_DAY_KEY, "left_semi"
            )
            alerts.upsert(
                build_limit_alerts(new_starts.unionByName(stored_starts), limits)
            )
            state_table.append(
                new_starts, condense=lambda df: merge_minute_starts(df, limits)
            )

    return [build_batch_flow("limit_alerts", stream_events(spark, events), write_batch)]


def _hour_number(timestamp: Column) -> Column:
    return F.unix_date(clock.date_of(timestamp)) * 24 + F.hour(timestamp)


def _filter_by_hours(df: DataFrame, hours: set[int], *time_cols: Column) -> DataFrame:
    """Keep rows where any of ``time_cols`` falls in ``hours``, given as hours since the epoch."""
    hour_cols = {
        f"hour_number_{i}": _hour_number(time_col)
        for i, time_col in enumerate(time_cols)
    }
    # A SQL string passes all the hours of a large backlog to Spark in one call instead of one call per hour.
    hours_sql = ", ".join(map(str, hours))
    return (
        df.withColumns(hour_cols)
        .filter(" OR ".join(f"{name} IN ({hours_sql})" for name in hour_cols))
        .drop(*hour_cols)
    )


def count_live_players(
    spark: SparkSession, events: str, output: str, state: str
) -> list[Flow]:
    """Maintain exact player counts per game and sliding window, recomputing the hours affected by new events."""
    counts = KeyedTable(spark, output, layouts.LIVE_PLAYERS)
    state_table = KeyedTable(spark, state, layouts.ACTIVE_HOURS_LOG)
    hour_start = clock.at_minute("play_date", F.col("hour") * 60)
    first_minute = F.col("window_start")
    last_minute = clock.shift("window_end", -clock.MINUTE)

    def write_batch(batch: DataFrame, _: int) -> None:
        with persisted(aggregate_active_hours(batch)) as new_activity:
            affected_hours = {
                row[0]
                for row in new_activity.select(_hour_number(hour_start))
                .distinct()
                .collect()
            }
            if not affected_hours:
                return
            required_hours = {
                hour + offset for hour in affected_hours for offset in (-1, 0, 1)
            }
            boundary_dates = F.array(
                *(
                    clock.date_of(clock.shift(hour_start, offset * clock.HOUR))
                    for offset in (-1, 1)
                )
            )
            dates = collect_distinct_dates(
                new_activity.select(F.explode(boundary_dates).alias("play_date"))
            )
            stored_activity = _filter_by_hours(
                state_table.read(dates), required_hours, hour_start
            )
            windows = _filter_by_hours(
                count_sliding_window_players(new_activity.unionByName(stored_activity)),
                affected_hours,
                first_minute,
                last_minute,
            )
            counts.upsert(
                windows.withColumn("window_date", clock.date_of("window_start"))
            )
            state_table.append(new_activity, condense=united_hours)

    return [build_batch_flow("live_players", stream_events(spark, events), write_batch)]
