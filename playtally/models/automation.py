"""Score accounts for bot activity or account sharing.

There is no labelled training data, so the score combines three signals that can each be explained to a
player: timer-like event intervals, implausibly long daily play time, and concurrent play in several games.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.minutes import event_minute_bit, with_play_date
from playtally.schemas import DAILY_KEY, USER_DAY_KEY

# An interval is timer-like if it matches the previous one within this relative tolerance. Very short intervals are
# excluded: on a heavily shared account, they match only because clock resolution is limited.
TIMER_TOLERANCE = 0.01
SHORTEST_TIMER = timedelta(milliseconds=20)
# Each signal scales from 0 at its lower bound, which normal play can reach, to 1 at its upper bound.
TIMED_SHARE_RANGE = (0.1, 0.7)
DAY_MINUTES_RANGE = (360, 960)
OVERLAP_SHARE_RANGE = (0.15, 0.5)
FLAG_THRESHOLD = 0.5


def _scale_signal(value: Column, bounds: tuple[float, float]) -> Column:
    low, high = bounds
    return F.least(F.greatest((value - low) / (high - low), F.lit(0.0)), F.lit(1.0))


def _smoothed_share(numerator: str, denominator: str, padding: int) -> Column:
    """Compute a ratio with a pseudocount of ``padding`` in the denominator, so that small samples score low."""
    return F.sum(numerator) / (F.sum(denominator) + padding)


def _is_timed(window: WindowSpec) -> Column:
    interval = F.col("time") - F.lag("time").over(window)
    previous_interval = F.lag("time").over(window) - F.lag("time", 2).over(window)
    is_regular = F.abs(interval - previous_interval) < TIMER_TOLERANCE * interval
    return F.when(
        previous_interval.isNotNull(),
        is_regular & (interval >= SHORTEST_TIMER // clock.MICROSECOND),
    )


def flag_timed_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``is_timed``, which is null for the first two events per user, game and day.

    To avoid sorting all of a hot account's events in one task, the window is partitioned by minute. Only the first
    two and last two events of each minute are then compared across minute boundaries.
    """
    window = Window.partitionBy(*DAILY_KEY, "slice").orderBy("time")
    is_interior = (
        F.lag("time", 2).over(window).isNotNull()
        & F.lead("time", 2).over(window).isNotNull()
    )
    time_cols = {
        "slice": clock.minute_of_day("event_time"),
        "time": clock.time_bucket("event_time", clock.MICROSECOND),
    }
    return (
        with_play_date(events.select("user_id", "game_id", "event_time").distinct())
        .withColumns(time_cols)
        .withColumns({"is_timed": _is_timed(window), "is_inside": is_interior})
        .withColumn("slice", F.when(F.col("is_inside"), F.col("slice")))
        .withColumn("is_timed", F.coalesce("is_timed", _is_timed(window)))
        .drop("slice", "time", "is_inside")
    )


def _hourly_timing_stats(events: DataFrame) -> DataFrame:
    """Aggregate the active-minute bitmask and the compared and timer-like interval counts per user, game and hour."""
    return (
        flag_timed_events(events)
        .groupBy(*DAILY_KEY, F.hour("event_time").alias("hour"))
        .agg(
            F.bit_or(event_minute_bit()).alias("word"),
            F.count("is_timed").alias("compared"),
            F.count_if("is_timed").alias("timed"),
        )
    )


def score_accounts(events: DataFrame) -> DataFrame:
    """Return one row per user with the three metrics, a ``score`` from 0 to 1 and, if flagged, the ``main_sign``."""
    timing_sums = [F.sum(name).alias(name) for name in ("compared", "timed")]
    daily_stats = (
        _hourly_timing_stats(events)
        .repartition("user_id")
        .groupBy(*USER_DAY_KEY, "hour")
        .agg(
            F.bit_count(F.bit_or("word")).alias("clock"),
            F.sum(F.bit_count("word")).alias("counted"),
            *timing_sums
        )
        .groupBy(USER_DAY_KEY)
        .agg(
            F.sum("clock").alias("clock"),
            F.sum("counted").alias("counted"),
            *timing_sums
        )
        .withColumn("doubled", F.col("counted") - F.col("clock"))
    )
    user_stats = daily_stats.groupBy("user_id").agg(
        F.sum("counted").alias("counted_minutes"),
        _smoothed_share("timed", "compared", padding=20).alias("timed_share"),
        F.max("clock").alias("longest_day_minutes"),
        _smoothed_share("doubled", "counted", padding=120).alias("overlap_share"),
    )
    signals = {
        "timer_regularity": _scale_signal(F.col("timed_share"), TIMED_SHARE_RANGE),
        "day_length": _scale_signal(F.col("longest_day_minutes"), DAY_MINUTES_RANGE),
        "simultaneous_games": _scale_signal(
            F.col("overlap_share"), OVERLAP_SHARE_RANGE
        ),
    }
    signal_array = F.array(
        *(
            F.struct(col.alias("value"), F.lit(name).alias("name"))
            for name, col in signals.items()
        )
    )
    return (
        user_stats.withColumn("signs", signal_array)
        .withColumn(
            "score",
            1
            - F.aggregate(
                "signs", F.lit(1.0), lambda acc, signal: acc * (1 - signal["value"])
            ),
        )
        .withColumn("is_flagged", F.col("score") >= FLAG_THRESHOLD)
        .withColumn(
            "main_sign", F.when(F.col("is_flagged"), F.array_max("signs")["name"])
        )
        .drop("signs")
    )
