"""Queries over the typed event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.jobs import ingest
from playtally.operators import limit_effects, minutes, play_patterns
from playtally.operators.events import with_local_minutes
from playtally.operators.linked_accounts import (
    assign_account_groups,
    compute_group_totals,
)
from playtally.operators.records import with_json_fields
from playtally.plans.inputs import new_scratch_paths, read_play_events
from playtally.sources.parquet import read_table, table_path
from playtally.sources.topic import read_topic


def publish_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events to a simulated topic and return its records with their parsed JSON fields."""
    (topic_path,) = new_scratch_paths(spark, "topic")
    ingest.publish(spark, table_path(data_dir, "play_events"), topic_path)
    return with_json_fields(read_topic(spark, topic_path)).select(
        "record_key",
        "record_value",
        "partition_no",
        "members.user_id",
        "members.role_id",
        "members.game_id",
        F.col("members.event_time").alias("event_time_text"),
    )


def backfill_daily_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a daily table from the events, flagging closed days."""
    daily_path, quarantine_path = new_scratch_paths(spark, "daily", "quarantine")
    return ingest.backfill(
        spark, table_path(data_dir, "play_events"), daily_path, quarantine_path
    ).read()


def event_local_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event in the players' local time, with the UTC date it counts towards."""
    return with_local_minutes(
        read_table(spark, data_dir, "play_events").drop("role_id")
    )


def daily_minute_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active minutes per user, game and day, including their saved-state representation."""
    return minutes.build_minute_sets(read_play_events(spark, data_dir))


def daily_minute_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 1,440-bit activity mask per user and day."""
    return minutes.build_activity_masks(read_play_events(spark, data_dir))


def merged_minute_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's events into the event feed's stored masks and return the result."""
    (output_path,) = new_scratch_paths(spark, "masks")
    feed_path = table_path(data_dir, "play_events")
    topic_path = table_path(data_dir, "topic_records")
    return ingest.add_to_masks(spark, output_path, feed_path, topic_path).read()


def minutes_beyond_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split play time into allowed and excess minutes, assuming strict limit enforcement."""
    return limit_effects.split_allowed_and_excess(read_play_events(spark, data_dir))


def simultaneous_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which concurrent play in multiple games was double-counted towards the daily limit."""
    return limit_effects.simultaneous_play(read_play_events(spark, data_dir))


def local_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play time by local calendar day to identify users who exceed the daily limit undetected."""
    return limit_effects.local_day_totals(read_play_events(spark, data_dir))


def next_game_after_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether users stop, continue or switch games after reaching a game's limit."""
    return limit_effects.next_game_after_limit(read_play_events(spark, data_dir))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play sessions with their elapsed duration and active minute count."""
    return play_patterns.sessionize(read_play_events(spark, data_dir))


def peak_concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute with the most concurrent players for each game and day."""
    return play_patterns.compute_peak_players(read_play_events(spark, data_dir))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each game's activity by local weekday and hour."""
    return play_patterns.aggregate_by_hour_of_week(read_play_events(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared game characters, directly or transitively."""
    return assign_account_groups(read_play_events(spark, data_dir))


def linked_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate play limits against the daily totals of each linked account group."""
    return compute_group_totals(read_play_events(spark, data_dir))
