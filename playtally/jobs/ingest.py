"""Batch jobs that publish events to the topic, consume them and aggregate them into daily counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas
from playtally.functions.clock import date_of
from playtally.operators import minutes, records, saved_state
from playtally.operators.events import filter_complete_events, filter_incomplete_events
from playtally.session import persisted
from playtally.sources import layouts
from playtally.sources.keyed_table import KeyedTable, read_rows
from playtally.sources.parquet import append_missing, column_names, read_parquet
from playtally.sources.topic import read_topic, write_topic

log = logging.getLogger(__name__)


def publish(spark: SparkSession, events: str, topic: str) -> int:
    """Publish play events from Parquet files to the topic, keyed by user."""
    return publish_rows(read_parquet(spark, events, schemas.PLAY_EVENTS), topic)


def publish_rows(events_df: DataFrame, topic: str) -> int:
    """Publish play events. Returns the number of rows skipped because their key, ``user_id``, is null."""
    write_topic(records.encode_events(events_df), topic)
    null_key_count = events_df.filter(F.col("user_id").isNull()).count()
    if null_key_count:
        log.warning("%d events have no user_id and were not published", null_key_count)
    return null_key_count


def store_records(records_df: DataFrame, table: KeyedTable) -> None:
    """Insert decoded or rejected records into their table, deduplicated by position in the topic."""
    table.insert_new(
        records_df.distinct().withColumn("record_date", date_of("record_time"))
    )


def decode_topic(spark: SparkSession, topic: str, output: str) -> KeyedTable:
    """Decode the topic's events into a typed table partitioned by record date."""
    table = KeyedTable(spark, output, layouts.DECODED_EVENTS)
    store_records(records.decode_events(read_topic(spark, topic)), table)
    return table


def quarantine_topic(spark: SparkSession, topic: str, quarantine: str) -> KeyedTable:
    """Insert records with no valid event into a quarantine table, with the rejection reason."""
    table = KeyedTable(spark, quarantine, layouts.REJECTED_RECORDS)
    store_records(records.find_rejected_records(read_topic(spark, topic)), table)
    return table


def backfill(
    spark: SparkSession, events: str, table: str, quarantine: str
) -> KeyedTable:
    """Backfill the daily table from play event files, flagging closed days."""
    events_df = read_parquet(spark, events, schemas.PLAY_EVENTS)
    append_missing(filter_incomplete_events(events_df), quarantine)
    daily_table = KeyedTable(spark, table, layouts.BACKFILLED_DAILY)
    with persisted(
        minutes.compute_daily_minutes_with_last_event(filter_complete_events(events_df))
    ) as counts_df:
        daily_table.upsert(minutes.with_closed_flag(counts_df, seen=counts_df))
    return daily_table


def add_to_masks(
    spark: SparkSession,
    output: str,
    events: str | None = None,
    topic: str | None = None,
) -> KeyedTable:
    """Merge active minutes from event files, the topic or both into the stored activity masks.

    The merge is incremental and idempotent: earlier events are not reread, and duplicate events have no effect.
    """
    masks_table = KeyedTable(spark, output, layouts.ACTIVITY_MASKS)
    if events is not None:
        events_df = filter_complete_events(
            read_parquet(spark, events, schemas.PLAY_EVENTS)
        )
        masks_table.merge(
            minutes.build_activity_masks(events_df), minutes.merge_activity_masks
        )
    if topic is not None:
        events_df = records.decode_events(read_topic(spark, topic))
        masks_table.merge(
            minutes.build_activity_masks(events_df), minutes.merge_activity_masks
        )
    return masks_table


def take_over_state(
    spark: SparkSession, states: str, topic: str, output: str, quarantine: str
) -> KeyedTable:
    """Restore a running processor's saved minute sets, merge in the topic's minutes, and save the result.

    The output can be passed as ``states`` to the next run.
    """
    merged_table = KeyedTable(spark, output, layouts.SAVED_STATES)
    changelog_df = read_rows(spark, states, layouts.SAVED_STATES).select(
        column_names(schemas.WINDOW_STATES)
    )
    with persisted(saved_state.get_saved_days(changelog_df)) as saved_df:
        KeyedTable(spark, quarantine, layouts.UNREADABLE_STATES).insert_new(
            saved_df.filter("minutes IS NULL")
        )
        merged_table.upsert(
            saved_state.merge_states_with_events(
                saved_df, records.decode_events(read_topic(spark, topic))
            )
        )
    return merged_table
