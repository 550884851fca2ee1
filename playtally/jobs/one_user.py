"""Play-time and limit-check queries for a single user, for support staff and spot checks.

Each query reads one date of the table and pushes the user filter down to the files or database.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.cache import with_service_key, get_write_back_entries
from playtally.operators.lookup import look_up
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.sources.cache_server import open_cache
from playtally.sources.daily_store import read_user_day, today
from playtally.sources.scratch import materialize


def play_time(
    spark: SparkSession,
    table: str,
    user_id: str,
    game_id: str | None = None,
    day: datetime.date | None = None,
    cache: str | None = None,
    now: datetime.datetime | None = None,
    database_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a user's play time on a day (default: today) for one game, or for all games if none is given.

    With a ``cache``, an entry that is unexpired at ``now`` takes precedence, and rows served from the table are cached.
    """
    day = day or today()
    request_df = spark.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit(user_id).alias("user_id"),
        F.lit(game_id or None).cast("string").alias("game_id"),
        F.lit(day).alias("as_of_date"),
        clock.time_literal(now or clock.now()).alias("requested_at"),
    )
    daily_df = read_user_day(spark, table, user_id, day, database_options)
    if cache is None:
        answer_df = look_up(request_df, daily_df)
    else:
        cache_store = open_cache(spark, cache)
        answer_df = materialize(
            look_up(
                request_df, daily_df, cache_store.get(with_service_key(request_df))
            ),
            "answer",
        )
        cache_store.put(get_write_back_entries(answer_df), version="expires_at")
    return answer_df.select("user_id", "game_id", "distinct_minutes")


def can_play(
    spark: SparkSession,
    table: str,
    user_id: str,
    game_id: str,
    day: datetime.date | None = None,
    limits: Limits = DEFAULT_LIMITS,
    database_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check whether a user may still play a game on a day (default: today)."""
    minutes = F.col("distinct_minutes")
    usage_df = read_user_day(
        spark, table, user_id, day or today(), database_options
    ).agg(
        F.lit(user_id).alias("user_id"),
        F.zeroifnull(F.sum(F.when(F.col("game_id") == game_id, minutes))).alias(
            "current_game_time"
        ),
        F.zeroifnull(F.sum(minutes)).alias("total_play_time"),
    )
    return usage_df.withColumn(
        "can_play", limits.allow("current_game_time", "total_play_time")
    )
