"""Event-level analysis of the effects and loopholes of the play time limits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.hot_keys import lookup_join
from playtally.operators.minutes import (
    aggregate_active_hours,
    explode_minutes,
    compute_minute_starts,
    with_play_date,
)
from playtally.rules import DEFAULT_LIMITS, LOCAL_OFFSET_HOURS, Limits
from playtally.schemas import DAILY_KEY, USER_DAY_KEY
from playtally.sources.scratch import materialize


def split_allowed_and_excess(
    events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Split each game's minutes into those that strict enforcement would have allowed and the excess.

    Replaying a day minute by minute is equivalent to two rankings: a game's first minutes up to its limit
    are eligible, and the first eligible minutes up to the daily limit are allowed. Most days stay within the
    daily limit, where order does not matter, so they skip the ranking.
    """
    minutes = F.sum(F.bit_count("word"))
    exceeds_daily_limit = (
        minutes.over(Window.partitionBy(USER_DAY_KEY)) > limits.per_day
    )
    hourly = (
        aggregate_active_hours(events)
        .repartition(*USER_DAY_KEY)
        .withColumn("is_long_day", exceeds_daily_limit)
    )
    within_limit = (
        hourly.filter("NOT is_long_day")
        .groupBy(DAILY_KEY)
        .agg(
            minutes.alias("played_minutes"),
            F.least(minutes, F.lit(limits.per_game)).alias("allowed_minutes"),
        )
    )

    game_window = Window.partitionBy(*USER_DAY_KEY, "game_id").orderBy("minute")
    day_window = Window.partitionBy(USER_DAY_KEY).orderBy("minute", "game_id")
    over_limit = (
        explode_minutes(hourly.filter("is_long_day"))
        .withColumn("eligible", F.row_number().over(game_window) <= limits.per_game)
        .withColumn(
            "allowed",
            F.col("eligible")
            & (F.count_if("eligible").over(day_window) <= limits.per_day),
        )
        .groupBy(DAILY_KEY)
        .agg(
            F.count("*").alias("played_minutes"),
            F.count_if("allowed").alias("allowed_minutes"),
        )
    )
    return within_limit.unionByName(over_limit).withColumn(
        "excess_minutes", F.expr("played_minutes - allowed_minutes")
    )


def simultaneous_play(events: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Find user-days with several games played in the same minute, which the daily limit counts once per game.

    Bit counts identify the hours with any overlap, and only those are inspected minute by minute.
    """
    games_by_minute = F.expr(
        "transform(sequence(0, 59), m -> aggregate(words, 0L, (n, word) -> n + getbit(word, m)))"
    )
    blocked_by_overlap = (F.col("summed_minutes") >= limits.per_day) & (
        F.col("clock_minutes") < limits.per_day
    )
    return (
        aggregate_active_hours(events)
        .repartition(*USER_DAY_KEY)
        .groupBy(*USER_DAY_KEY, "hour")
        .agg(
            F.sum(F.bit_count("word")).alias("summed"),
            F.bit_count(F.bit_or("word")).alias("clock"),
            F.collect_list("word").alias("words"),
        )
        .withColumn(
            "overlaps",
            F.when(
                F.col("summed") > F.col("clock"),
                F.filter(games_by_minute, lambda n: n > 1),
            ),
        )
        .groupBy(USER_DAY_KEY)
        .agg(
            F.sum("summed").alias("summed_minutes"),
            F.sum("clock").alias("clock_minutes"),
            F.sum(F.array_size("overlaps")).alias("overlap_minutes"),
            F.max(F.array_max("overlaps")).alias("most_games_at_once"),
        )
        .filter("overlap_minutes > 0")
        .withColumn("blocked_by_overlap", blocked_by_overlap)
    )


def local_day_totals(events: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute totals per user and local date, alongside the totals of the two UTC days that it overlaps."""
    minutes = F.bit_count("word")
    after_local_midnight = F.col("hour") >= 24 - LOCAL_OFFSET_HOURS
    utc_days = (
        aggregate_active_hours(events)
        .groupBy(USER_DAY_KEY)
        .agg(
            F.sum(minutes).alias("minutes"),
            F.sum(F.when(after_local_midnight, minutes).otherwise(0)).alias("night"),
        )
    )
    count_cols = [
        "local_minutes",
        "minutes_before_reset",
        "utc_minutes_before",
        "utc_minutes_same",
    ]
    stacked_local_dates = F.expr("""stack(2,
                 play_date,     minutes - night, 0L,    0L,      minutes,
                 play_date + 1, night,           night, minutes, 0L)""")
    max_utc_total = F.greatest("utc_minutes_before", "utc_minutes_same")
    return (
        utc_days.select("user_id", stacked_local_dates.alias("local_date", *count_cols))
        .groupBy("user_id", "local_date")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("local_minutes > 0")
        .withColumn(
            "hidden_over_limit",
            (F.col("local_minutes") >= limits.per_day)
            & (max_utc_total < limits.per_day),
        )
    )


def next_game_after_limit(
    events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find when each game limit was reached, how many more minutes were played, and which other game came next.

    The times at which a user reaches limits split the day into segments, and only a game's first event per segment is
    a candidate. Events are joined to one row per user and day, then reduced to candidates before any further shuffle.
    """
    reached_at = F.get(
        F.sort_array(F.collect_list("began_at")), limits.per_game - 1
    ).alias("reached_at")
    reached_limits = materialize(
        compute_minute_starts(events)
        .repartition(*USER_DAY_KEY)
        .groupBy(DAILY_KEY)
        .agg(reached_at, (F.count("*") - limits.per_game).alias("minutes_after"))
        .filter("minutes_after >= 0")
        .groupBy(USER_DAY_KEY)
        .agg(
            F.collect_list(F.struct("game_id", "reached_at", "minutes_after")).alias(
                "reached"
            )
        ),
        "reached-limits",
    )
    segment_id = F.expr("size(filter(moments, moment -> moment < event_time))").alias(
        "stretch"
    )
    reached_times = reached_limits.select(
        *USER_DAY_KEY, F.col("reached.reached_at").alias("moments")
    )
    candidates = (
        lookup_join(with_play_date(events), reached_times, USER_DAY_KEY, "inner")
        .groupBy(*DAILY_KEY, segment_id)
        .agg(F.min("event_time").alias("event_time"))
        .groupBy(USER_DAY_KEY)
        .agg(F.collect_list(F.struct("event_time", "game_id")).alias("firsts"))
    )
    next_event = F.expr(
        "array_min(filter(firsts, e -> e.game_id != game_id AND e.event_time > reached_at))"
    )
    return (
        reached_limits.join(candidates, USER_DAY_KEY)
        .select(*USER_DAY_KEY, "firsts", F.inline("reached"))
        .select(*DAILY_KEY, "reached_at", "minutes_after", next_event.alias("next"))
        .withColumns(
            {
                "next_game_id": F.col("next.game_id"),
                "next_event_time": F.col("next.event_time"),
            }
        )
        .drop("next")
    )


def collect_first_minute_starts(
    events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Collect sorted minute start times per user, game and date into ``beginnings``, truncated to the larger limit."""
    earliest_starts = F.slice(
        F.sort_array(F.collect_list("began_at")),
        1,
        max(limits.per_game, limits.per_day),
    )
    return (
        compute_minute_starts(events)
        .groupBy(DAILY_KEY)
        .agg(earliest_starts.alias("beginnings"))
    )


def merge_minute_starts(
    minute_starts: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Merge the ``collect_first_minute_starts`` results of several event batches."""
    return collect_first_minute_starts(
        minute_starts.withColumn("event_time", F.explode("beginnings")), limits
    )


def build_limit_alerts(
    minute_starts: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build one alert per limit reached, from the ``collect_first_minute_starts`` results of any number of batches."""

    def is_first_in_minute(timestamp: Column, index: Column) -> Column:
        return ~clock.minute_of_day(timestamp).eqNullSafe(
            clock.minute_of_day(F.get("times", index - 1))
        )

    starts_by_game = (
        minute_starts.repartition(*USER_DAY_KEY)
        .groupBy(DAILY_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list("beginnings"))).alias("times"))
        .withColumn("times", F.filter("times", is_first_in_minute))
    )

    def build_alert(
        kind: str, game_id: Column, start_times: Column, limit: int
    ) -> Column:
        reached_at = F.get(start_times, limit - 1).alias("reached_at")
        return F.struct(
            F.lit(kind).alias("limit_kind"), game_id.alias("game_id"), reached_at
        )

    game_alerts = F.collect_list(
        build_alert("game", F.col("game_id"), F.col("times"), limits.per_game)
    )
    all_starts = F.sort_array(F.flatten(F.collect_list("times")))
    total_alert = build_alert(
        "total", F.lit(None).cast("string"), all_starts, limits.per_day
    )
    return (
        starts_by_game.groupBy(USER_DAY_KEY)
        .agg(F.array_append(game_alerts, total_alert).alias("alerts"))
        .select(*USER_DAY_KEY, F.inline("alerts"))
        .filter(F.col("reached_at").isNotNull())
    )
