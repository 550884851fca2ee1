"""Count active minutes: the clock minutes in which a user sent at least one event for a game.

Each operator first aggregates events into time buckets. Regardless of an account's event volume, at most
1,440 minutes per game and day reach any downstream window, join or list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock, masks
from playtally.functions.keys import state_key
from playtally.rules import CLOSING_GRACE_SECONDS, LOCAL_OFFSET_HOURS
from playtally.schemas import DAILY_KEY, USER_DAY_KEY


def with_play_date(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``play_date``, the UTC date each event counts towards, derived from ``time_col``."""
    return events.withColumn("play_date", clock.date_of(time_col))


def event_minute_bit() -> Column:
    """Return an hourly bitmask with only the bit for the event's minute set."""
    return masks.minute_bit(F.minute("event_time"))


def aggregate_active_hours(
    events: DataFrame, key_cols: Sequence[str] = DAILY_KEY
) -> DataFrame:
    """Aggregate events to one row per key and UTC ``hour``, with a bitmask of active minutes in ``word``."""
    return (
        with_play_date(events)
        .groupBy(*key_cols, F.hour("event_time").alias("hour"))
        .agg(F.bit_or(event_minute_bit()).alias("word"))
    )


def united_hours(hours: DataFrame) -> DataFrame:
    """Merge ``aggregate_active_hours`` rows from multiple sets of events with a bitwise OR."""
    return hours.groupBy(*DAILY_KEY, "hour").agg(F.bit_or("word").alias("word"))


def explode_minutes(hours: DataFrame) -> DataFrame:
    """Explode ``aggregate_active_hours`` output to one row per active ``minute`` of the UTC day, without a shuffle."""
    return (
        hours.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(59))))
        .filter(F.getbit("word", "bit") == 1)
        .withColumn("minute", F.col("hour") * 60 + F.col("bit"))
        .drop("hour", "word", "bit")
    )


def compute_minute_starts(events: DataFrame) -> DataFrame:
    """Return the earliest event time, as ``began_at``, per user, game, date and active UTC ``minute``."""
    return (
        with_play_date(events)
        .groupBy(*DAILY_KEY, clock.minute_of_day("event_time").alias("minute"))
        .agg(F.min("event_time").alias("began_at"))
    )


def build_day_masks(
    events: DataFrame, key_cols: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate events per key into a ``mask`` of active local minutes, plus ``agg_exprs``. Supports streaming."""
    return (
        events.withColumns(
            {
                "hour": clock.to_local_hour(F.hour("event_time")),
                "word": event_minute_bit(),
            }
        )
        .groupBy(*key_cols)
        .agg(masks.day_mask("hour", "word").alias("mask"), *agg_exprs)
    )


def masks_to_daily_rows(
    day_masks: DataFrame, label_hours: int = LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Replace ``mask`` with the daily table's minute count and window bounds.

    The window bounds are the start and end of the UTC day, shifted forward by ``label_hours``.
    """
    window_start = clock.shift(
        clock.start_of_day("play_date"), label_hours * clock.HOUR
    )
    return day_masks.withColumns(
        {
            "distinct_minutes": masks.mask_size("mask"),
            "window_start": window_start,
            "window_end": clock.shift(window_start, clock.DAY),
        }
    ).drop("mask")


def compute_daily_minutes(
    events: DataFrame,
    time_col: str = "event_time",
    label_hours: int = LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Compute the daily table from events in a single shuffle. ``time_col`` determines the play date."""
    return masks_to_daily_rows(
        build_day_masks(with_play_date(events, time_col), DAILY_KEY), label_hours
    )


def compute_daily_minutes_with_last_event(events: DataFrame) -> DataFrame:
    """Compute daily minutes with each key's latest ``event_time``, avoiding a second scan in ``with_closed_flag``."""
    return masks_to_daily_rows(
        build_day_masks(
            with_play_date(events), DAILY_KEY, F.max("event_time").alias("event_time")
        )
    )


def with_closed_flag(
    daily: DataFrame, seen: DataFrame, grace_seconds: int = CLOSING_GRACE_SECONDS
) -> DataFrame:
    """Add ``is_closed``: whether the latest ``event_time`` in ``seen`` is past the day's end plus the grace period."""
    max_event_time = seen.agg(F.max("event_time")).scalar()
    return daily.withColumn(
        "is_closed", clock.is_day_closed("play_date", max_event_time, grace_seconds)
    )


def build_minute_sets(events: DataFrame) -> DataFrame:
    """Build the set of active local minutes per user, game and day, along with its saved-state key and value."""
    return (
        build_day_masks(with_play_date(events), DAILY_KEY)
        .select(
            *DAILY_KEY,
            state_key().alias("state_key"),
            masks.mask_to_minutes("mask").alias("minutes")
        )
        .withColumns(
            {
                "minutes_json": F.to_json("minutes"),
                "distinct_minutes": F.size("minutes").cast("bigint"),
            }
        )
    )


def _encode_hex_masks(user_days: DataFrame) -> DataFrame:
    day_bytes = F.substring("bitmap", 1, clock.MINUTES_PER_DAY // 8)
    return user_days.select(
        *USER_DAY_KEY,
        F.lower(F.hex(day_bytes)).alias("mask_hex"),
        F.bitmap_count(day_bytes).alias("active_minutes")
    )


def build_activity_masks(events: DataFrame) -> DataFrame:
    """Build a hex-encoded activity mask per user and day, across all games.

    Local minute ``m`` is bit ``m % 8`` of byte ``m // 8``, matching Spark's bitmap layout. Spark bitmaps take
    4 KB each, so they are only built after the last shuffle.
    """
    hours = (
        aggregate_active_hours(events, USER_DAY_KEY)
        .withColumn("hour", clock.to_local_hour("hour"))
        .repartition(*USER_DAY_KEY)
    )
    return _encode_hex_masks(
        explode_minutes(hours)
        .groupBy(USER_DAY_KEY)
        .agg(F.bitmap_construct_agg("minute").alias("bitmap"))
    )


def merge_activity_masks(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two ``build_activity_masks`` results with a bitwise OR, without rereading their events."""
    combined = stored.unionByName(later).repartition(*USER_DAY_KEY)
    return _encode_hex_masks(
        combined.groupBy(USER_DAY_KEY).agg(
            F.bitmap_or_agg(F.unhex("mask_hex")).alias("bitmap")
        )
    )
