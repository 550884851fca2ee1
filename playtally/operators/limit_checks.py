"""Batch evaluation of limit checks, which ask whether a user can still play a game on a given day."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.as_of import sums_at_request_time
from playtally.operators.hot_keys import lookup_join
from playtally.operators.lookup import collect_games_by_day
from playtally.operators.minutes import compute_minute_starts, with_play_date
from playtally.operators.updates import count_changes
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.schemas import DAILY_KEY

CANDIDATE_LIMITS = tuple(
    Limits(*pair) for pair in product((30, 60, 90, 120), (60, 120, 180, 240))
)

_REQUEST_KEY = ["user_id", "game_id", "as_of_date"]


def with_stored_minutes(checks: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``current_game_time`` and ``total_play_time`` from the daily table, defaulting to 0 if there is no match.

    This uses a single many-to-one join, so a shared account's checks never fan out, and adaptive query
    execution can split them across tasks.
    """
    user_days = collect_games_by_day(daily, "distinct_minutes").select(
        "user_id",
        "as_of_date",
        F.map_from_entries("all_games").alias("by_game"),
        F.expr(
            "aggregate(all_games.distinct_minutes, 0L, (total, minutes) -> total + minutes) AS total"
        ),
    )
    return lookup_join(checks, user_days, ["user_id", "as_of_date"]).select(
        *checks.columns,
        F.zeroifnull(F.try_element_at("by_game", "game_id")).alias("current_game_time"),
        F.zeroifnull("total").alias("total_play_time"),
    )


def _with_can_play(checks: DataFrame, limits: Limits) -> DataFrame:
    return checks.withColumn(
        "can_play", limits.allow("current_game_time", "total_play_time")
    )


def answer_from_table(
    checks: DataFrame, daily: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate checks as the service does, using the stored counts for the check's date regardless of request time."""
    return _with_can_play(
        with_stored_minutes(checks.select("request_id", *_REQUEST_KEY), daily), limits
    )


def _answer_from_changes(
    checks: DataFrame, changes: DataFrame, limits: Limits
) -> DataFrame:
    sums = sums_at_request_time(checks, changes, ["minutes"])
    renamed = sums.withColumnsRenamed(
        {"game_minutes": "current_game_time", "total_minutes": "total_play_time"}
    )
    return _with_can_play(renamed, limits)


def answer_from_events(
    checks: DataFrame, events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate each check against the minutes that had started as of its request time."""
    changes = compute_minute_starts(events).select(
        *DAILY_KEY, F.col("began_at").alias("at"), F.lit(1).alias("minutes")
    )
    return _answer_from_changes(checks, changes, limits)


def answer_from_updates(
    checks: DataFrame, updates: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate each check against the count updates in effect as of its request time."""
    return _answer_from_changes(checks, count_changes(updates), limits)


def find_checks_affected_by_delay(
    checks: DataFrame, events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find checks requested while some minutes had been played but had not yet reached the topic."""
    minutes = (
        with_play_date(events)
        .groupBy(*DAILY_KEY, clock.minute_of_day("event_time"))
        .agg(
            F.min("event_time").alias("played_at"),
            F.min(F.greatest("event_time", "record_time")).alias("known_at"),
        )
    )
    changes = minutes.select(
        *DAILY_KEY,
        F.expr("stack(2, played_at, 1, 0, known_at, 0, 1)").alias(
            "at", "played", "known"
        ),
    )
    wrongly_allowed = limits.allow("game_known", "total_known") & limits.reached(
        "game_played", "total_played"
    )
    return (
        sums_at_request_time(checks, changes, ["played", "known"])
        .filter("total_played > total_known")
        .select(
            "request_id",
            F.col("total_known").alias("known_total"),
            F.col("total_played").alias("true_total"),
            wrongly_allowed.alias("wrongly_allowed"),
        )
    )


def count_hourly_denials(
    enriched_checks: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count denials per ``hour_start`` and game, by limit. Expects checks enriched by ``with_stored_minutes``."""
    return (
        enriched_checks.groupBy("hour_start", "game_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("current_game_time") >= limits.per_game).alias(
                "at_game_limit"
            ),
            F.count_if(F.col("total_play_time") >= limits.per_day).alias(
                "at_total_limit"
            ),
            F.count_if(limits.reached("current_game_time", "total_play_time")).alias(
                "denied"
            ),
        )
        .withColumn("denial_rate", F.col("denied") / F.col("requests"))
    )


def simulate_limits(
    checks: DataFrame, daily: DataFrame, candidates: Sequence[Limits] = CANDIDATE_LIMITS
) -> DataFrame:
    """Count the checks and users that each candidate pair of limits would deny."""
    limit_cols = ["game_limit", "total_limit"]
    candidates_sql = ", ".join(
        f"struct({limits.per_game}, {limits.per_day})"
        for limits in dict.fromkeys(candidates)
    )
    exploded_limits = F.expr(f"inline(array({candidates_sql}))").alias(*limit_cols)

    at_game_limit = F.col("current_game_time") >= F.col("game_limit")
    at_total_limit = F.col("total_play_time") >= F.col("total_limit")
    per_user = (
        with_stored_minutes(
            checks.groupBy(_REQUEST_KEY).agg(F.count("*").alias("checks")), daily
        )
        .select("*", exploded_limits)
        .groupBy(*limit_cols, "user_id")
        .agg(
            F.sum("checks").alias("checks"),
            F.sum(F.when(at_game_limit | at_total_limit, F.col("checks"))).alias(
                "denied"
            ),
            F.sum(F.when(~at_game_limit & at_total_limit, F.col("checks"))).alias(
                "by_total_only"
            ),
        )
    )
    # Add one placeholder row per candidate so that each appears in the report even when there are no checks.
    placeholders = checks.sparkSession.range(1, numPartitions=1).select(exploded_limits)
    return (
        per_user.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(limit_cols)
        .agg(
            F.zeroifnull(F.sum("checks")).alias("requests"),
            F.zeroifnull(F.sum("denied")).alias("denied_requests"),
            F.count("denied").alias("denied_users"),
            F.zeroifnull(F.sum("by_total_only")).alias("denied_by_total_only"),
        )
    )
