"""Audit whether games enforce limit check results, based on the play events that follow each check."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.hot_keys import lookup_join, salt_hot_keys
from playtally.operators.minutes import compute_minute_starts
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.schemas import DAILY_KEY, USER_DAY_KEY
from playtally.sources.scratch import materialize

AUDIT_WINDOW = 10 * clock.MINUTE


def join_events_after_checks(checks: DataFrame, events: DataFrame) -> DataFrame:
    """Join each check to the events for the same user and game within the ``AUDIT_WINDOW`` after it.

    The join key includes a time bucket of that length, so only rows that are close in time are compared. Buckets
    with very many checks are salted: the checks are spread across salts and the events are replicated to each.
    """
    join_key = ["user_id", "game_id", "slot"]
    first_bucket = clock.time_bucket("requested_at", AUDIT_WINDOW)
    salted_checks, salted_events = salt_hot_keys(
        checks.withColumn("slot", F.explode(F.array(first_bucket, first_bucket + 1))),
        events.withColumn("slot", clock.time_bucket("event_time", AUDIT_WINDOW)),
        join_key,
    )
    window_bounds = clock.shift("requested_at", clock.MICROSECOND), clock.shift(
        "requested_at", AUDIT_WINDOW
    )
    delay_ms = clock.elapsed("requested_at", "event_time", clock.MILLISECOND).alias(
        "delay_ms"
    )
    return (
        salted_checks.join(salted_events, [*join_key, "salt"])
        .filter(F.col("event_time").between(*window_bounds))
        .select("request_id", "user_id", "game_id", "event_time", delay_ms)
    )


def audit_enforcement(
    checks: DataFrame, events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Per game and date, count the minutes that started after an allowed check, after a denial, and before any check.

    Counts are monotonic, so once a limit is reached every later check is denied. The first check and the first denial
    per user, game and date are therefore enough to classify every minute, which avoids joining checks to minutes.
    """
    starts_by_game = F.collect_list(F.slice("beginnings", 1, limits.per_day)).over(
        Window.partitionBy(USER_DAY_KEY)
    )
    all_starts = F.sort_array(F.flatten(starts_by_game))
    reached_at = F.least(
        F.get("beginnings", limits.per_game - 1), F.get(all_starts, limits.per_day - 1)
    )
    per_game = materialize(
        compute_minute_starts(events)
        .repartition(*USER_DAY_KEY)
        .groupBy(DAILY_KEY)
        .agg(F.sort_array(F.collect_list("began_at")).alias("beginnings"))
        .withColumn("reached_at", reached_at),
        "beginnings",
    )
    requested_at = F.col("requested_at")
    first_check_times = (
        lookup_join(
            checks.withColumnRenamed("as_of_date", "play_date"),
            per_game.drop("beginnings"),
            DAILY_KEY,
            "inner",
        )
        .groupBy(DAILY_KEY)
        .agg(
            F.min(requested_at).alias("checked"),
            F.min(F.when(requested_at >= F.col("reached_at"), requested_at)).alias(
                "denied"
            ),
        )
    )
    counts = {
        name: F.expr(f"size(filter(beginnings, began_at -> began_at > {name}))")
        for name in ("checked", "denied")
    }
    return (
        per_game.join(first_check_times, DAILY_KEY, "left")
        .withColumns(counts)
        .groupBy("game_id", "play_date")
        .agg(
            F.expr("sum(checked - denied) AS minutes_after_allowed"),
            F.expr("sum(denied) AS minutes_after_denied"),
            F.expr("sum(size(beginnings) - checked) AS unchecked_minutes"),
            F.expr("count_if(denied > 0) AS users_after_denied"),
        )
    )
