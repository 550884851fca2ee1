"""Read and update the changelog in which a stream processor persists its minute sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock, masks
from playtally.functions.keys import state_key, split_state_key
from playtally.functions.text import parse_strict_json, with_parsed_column
from playtally.operators.merge import get_latest_per_key
from playtally.operators.minutes import compute_daily_minutes


def _with_minutes(states: DataFrame) -> DataFrame:
    """Drop tombstones and add ``minutes``, which is null unless the value is an array of valid minutes."""
    live_states = states.filter(F.col("minutes_json").isNotNull())
    parsed = with_parsed_column(
        live_states, "minutes", parse_strict_json(F.col("minutes_json"), "array<int>")
    )
    all_valid = F.forall(
        "minutes", lambda minute: minute.between(0, clock.MINUTES_PER_DAY - 1)
    )
    return parsed.withColumn(
        "minutes", F.when(all_valid, F.sort_array(F.array_distinct("minutes")))
    )


def get_live_states(changelog: DataFrame) -> DataFrame:
    """Return the latest version of each non-deleted state, with its key and minute set parsed."""
    key_parts = split_state_key()
    return _with_minutes(
        get_latest_per_key(changelog, ["state_key", "window_start"], "change_id")
    ).select(
        "state_key",
        "window_start",
        "change_id",
        F.get(key_parts, 0).alias("user_id"),
        F.get(key_parts, 1).alias("game_id"),
        (F.size(key_parts) == 2).alias("key_is_sound"),
        "minutes",
        F.array_size("minutes").cast("bigint").alias("distinct_minutes"),
    )


def find_misparsed_keys(events: DataFrame) -> DataFrame:
    """Find the user and game pairs that do not round-trip through the state key format.

    A processor that splits its keys misattributes their minutes to ``booked_user_id`` and ``booked_game_id``,
    so those stored rows need cleaning up after migrating from such a processor.
    """
    key_parts = split_state_key()
    affected_events = events.withColumn("state_key", state_key()).filter(
        F.size(key_parts) > 2
    )
    return (
        compute_daily_minutes(affected_events, "record_time")
        .groupBy("user_id", "game_id", state_key().alias("state_key"))
        .agg(F.count("*").alias("days"), F.sum("distinct_minutes").alias("minutes"))
        .withColumns(
            {
                "booked_user_id": F.get(key_parts, 0),
                "booked_game_id": F.get(key_parts, 1),
            }
        )
    )


def get_saved_days(changelog: DataFrame) -> DataFrame:
    """Return the latest row per key and ``play_date``, unless deleted. ``minutes`` is null for invalid values."""
    dated_changelog = changelog.withColumn("play_date", clock.date_of("window_start"))
    return _with_minutes(
        get_latest_per_key(dated_changelog, ["state_key", "play_date"], "change_id")
    )


def merge_states_with_events(saved_states: DataFrame, events: DataFrame) -> DataFrame:
    """Merge ``get_saved_days`` output with new events, which count towards the date of their record time.

    State keys cannot be split reliably, so events are mapped to the concatenated key instead. The result has
    the changelog's columns and an incremented ``change_id``, so it can serve as the next run's changelog.
    """
    restored_minutes = saved_states.select(
        "state_key",
        "play_date",
        "change_id",
        F.array_size("minutes").alias("saved_minutes"),
        F.explode_outer("minutes").alias("minute"),
    )
    event_minutes = events.select(
        state_key().alias("state_key"),
        clock.date_of("record_time").alias("play_date"),
        (clock.to_local_hour(F.hour("event_time")) * 60 + F.minute("event_time")).alias(
            "minute"
        ),
    )
    merged = (
        restored_minutes.unionByName(event_minutes, allowMissingColumns=True)
        .withColumns(
            {
                "hour": F.expr("minute div 60"),
                "word": masks.minute_bit(F.col("minute") % 60),
            }
        )
        .groupBy("state_key", "play_date")
        .agg(
            F.coalesce(F.max("change_id") + 1, F.lit(0)).alias("change_id"),
            F.coalesce(F.max("saved_minutes"), F.lit(0))
            .cast("bigint")
            .alias("saved_minutes"),
            masks.day_mask("hour", "word").alias("mask"),
            F.count("minute").alias("sightings"),
        )
    )
    return merged.filter("sightings > 0").select(
        "change_id",
        "state_key",
        clock.start_of_day("play_date").alias("window_start"),
        F.to_json(masks.mask_to_minutes("mask")).alias("minutes_json"),
        "play_date",
        "saved_minutes",
        masks.mask_size("mask").alias("distinct_minutes"),
    )
