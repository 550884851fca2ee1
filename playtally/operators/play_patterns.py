"""Play pattern metrics: sessions, peak concurrency, hour-of-week activity and sliding-window player counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.minutes import (
    aggregate_active_hours,
    explode_minutes,
    event_minute_bit,
)
from playtally.rules import LOCAL_OFFSET_HOURS

SESSION_GAP_MINUTES = 5
LIVE_WINDOW_MINUTES = 15
LIVE_SLIDE_MINUTES = 5
HOURS_PER_WEEK = 7 * 24


def sessionize(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Group events into sessions per user and game. Inactivity longer than ``gap_minutes`` ends a session.

    Events in a time bucket no wider than the gap always share a session, so they are pre-aggregated. The
    window that detects gaps then processes one row per bucket, regardless of an account's event volume.
    """
    if gap_minutes < 1:
        raise ValueError("the session gap must be at least one minute")
    key_cols = ["user_id", "game_id"]
    time_bucket = F.floor(clock.minute_of_day("event_time") / min(gap_minutes, 60))
    bucket_stats = (
        events.select(*key_cols, "event_time")
        .distinct()
        .groupBy(*key_cols, clock.date_of("event_time"), time_bucket)
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("events"),
            F.bit_count(F.bit_or(event_minute_bit())).alias("minutes"),
        )
    )
    window_spec = Window.partitionBy(key_cols).orderBy("first")
    exceeds_gap = F.col("first") > clock.shift(
        F.lag("last").over(window_spec), timedelta(minutes=gap_minutes)
    )
    return (
        bucket_stats.withColumn("after_pause", exceeds_gap)
        .withColumn("session", F.count_if("after_pause").over(window_spec))
        .groupBy(*key_cols, "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("minutes").alias("active_minutes"),
        )
        .withColumn(
            "elapsed_seconds",
            clock.elapsed("session_start", "session_end", clock.SECOND),
        )
        .drop("session")
    )


def compute_peak_players(events: DataFrame) -> DataFrame:
    """Compute peak and mean concurrent players per game and day, along with the earliest peak minute."""
    players_per_minute = (
        explode_minutes(aggregate_active_hours(events))
        .groupBy("game_id", "play_date", "minute")
        .count()
    )
    earliest_peak = F.max_by(
        "minute", F.col("count") * clock.MINUTES_PER_DAY - F.col("minute")
    )
    return players_per_minute.groupBy("game_id", "play_date").agg(
        F.max("count").alias("peak_players"),
        clock.at_minute("play_date", earliest_peak).alias("peak_minute"),
        F.sum("count").alias("player_minutes"),
        (F.sum("count") / clock.MINUTES_PER_DAY).alias("mean_players"),
    )


def aggregate_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Aggregate activity per game for all 168 local hours of the week, zero-filling inactive hours."""
    hour_of_week = (
        F.weekday("play_date") * 24 + F.col("hour") + LOCAL_OFFSET_HOURS
    ) % HOURS_PER_WEEK
    game_stats = (
        aggregate_active_hours(events)
        .groupBy("game_id", hour_of_week.alias("hour_of_week"))
        .agg(
            F.sum(F.bit_count("word")).alias("minutes"),
            F.count_distinct("user_id").alias("players"),
        )
        .groupBy("game_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour_of_week", F.struct("minutes", "players")))
            ).alias("hours"),
            F.sum("minutes").alias("game_minutes"),
        )
    )
    hour_stats = F.try_element_at("hours", F.col("hour_of_week"))
    return game_stats.withColumn(
        "hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    ).select(
        "game_id",
        F.expr("int(hour_of_week div 24) + 1 AS weekday_no"),
        F.expr("hour_of_week % 24 AS local_hour"),
        F.zeroifnull(hour_stats["minutes"]).alias("player_minutes"),
        F.zeroifnull(hour_stats["players"]).alias("players"),
        (F.zeroifnull(hour_stats["minutes"]) / F.col("game_minutes")).alias(
            "minute_share"
        ),
    )


def count_sliding_window_players(hours: DataFrame) -> DataFrame:
    """Compute exact player counts and player minutes per game and sliding window.

    ``hours`` is ``aggregate_active_hours`` output and may contain the same hour more than once. Each hourly
    bitmask is sliced into the windows that overlap it, and the slices are ORed together per user and window.
    """
    start_offsets = F.sequence(
        F.lit(LIVE_SLIDE_MINUTES - LIVE_WINDOW_MINUTES),
        F.lit(59),
        F.lit(LIVE_SLIDE_MINUTES),
    )
    aligned_mask = F.expr(
        "if(start < 0, shiftleft(word, -start), shiftright(word, start))"
    )
    return (
        hours.withColumn("start", F.explode(start_offsets))
        .withColumn("piece", aligned_mask.bitwiseAND((1 << LIVE_WINDOW_MINUTES) - 1))
        .filter("piece != 0")
        .withColumn(
            "window_start",
            clock.at_minute("play_date", F.col("hour") * 60 + F.col("start")),
        )
        .groupBy("game_id", "window_start", "user_id")
        .agg(F.bit_count(F.bit_or("piece")).alias("minutes"))
        .groupBy("game_id", "window_start")
        .agg(
            clock.shift("window_start", LIVE_WINDOW_MINUTES * clock.MINUTE).alias(
                "window_end"
            ),
            F.count("*").alias("players"),
            F.sum("minutes").alias("player_minutes"),
        )
    )
