"""Batch lookups of daily play time for a DataFrame of requests.

If the requested game has no row for that day, the lookup falls back to all of the user's games, as it does
when no game is specified. ``match_kind`` records how each request was resolved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.cache import with_cached_minutes
from playtally.operators.hot_keys import lookup_join

_REQUEST_KEY = ["user_id", "game_id", "as_of_date"]


def collect_games_by_day(df: DataFrame, *value_cols: str) -> DataFrame:
    """Collect ``game_id`` and ``value_cols`` into a sorted ``all_games`` array per ``user_id`` and ``as_of_date``."""
    return (
        df.select(
            "user_id", F.col("play_date").alias("as_of_date"), "game_id", *value_cols
        )
        # Repartition first, since partial aggregation into lists would not reduce the shuffle size.
        .repartition("user_id", "as_of_date")
        .groupBy("user_id", "as_of_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("game_id", *value_cols))).alias(
                "all_games"
            )
        )
    )


def with_matched_games(requests: DataFrame) -> DataFrame:
    """Replace each request's ``all_games`` with the matched ``games`` and the ``match_kind``."""
    is_exact = F.array_size("requested") > 0
    match_kind = (
        F.when(F.col("game_id").isNull(), "all")
        .when(is_exact, "exact")
        .otherwise("fallback_all")
    )
    games = F.coalesce(F.when(is_exact, F.col("requested")), "all_games", F.array())
    return (
        requests.withColumn(
            "requested",
            F.filter("all_games", lambda game: game["game_id"] == F.col("game_id")),
        )
        .withColumns({"match_kind": match_kind, "games": games})
        .drop("requested", "all_games")
    )


def _with_stored_games(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Join requests to stored games, pre-aggregated per user and day to avoid fan-out on shared accounts."""
    return with_matched_games(
        lookup_join(
            requests,
            collect_games_by_day(daily, "distinct_minutes"),
            ["user_id", "as_of_date"],
        )
    )


def _answer_requests(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Resolve requests that already have a ``cached_minutes`` column, using the daily table for cache misses."""
    is_cache_hit = F.col("cached_minutes").isNotNull()
    cached_games = F.array(
        F.struct("game_id", F.col("cached_minutes").alias("distinct_minutes"))
    )
    return _with_stored_games(requests, daily).select(
        *(
            name
            for name in requests.columns
            if name not in ("game_id", "cached_minutes")
        ),
        F.inline(F.when(is_cache_hit, cached_games).otherwise(F.col("games"))),
        F.when(is_cache_hit, "cache")
        .otherwise(F.col("match_kind"))
        .alias("match_kind"),
    )


def look_up(
    requests: DataFrame, daily: DataFrame, cache: DataFrame | None = None
) -> DataFrame:
    """Return one row per request and matched game, checking the optional cache before the daily table."""
    if cache is None:
        return _answer_requests(
            requests.withColumn("cached_minutes", F.lit(None).cast("bigint")), daily
        )
    return _answer_requests(with_cached_minutes(requests, cache), daily)


def get_last_served_rows(lookup_results: DataFrame) -> DataFrame:
    """Return the rows that ``look_up`` served from the daily table, each with its latest ``requested_at``."""
    table_results = lookup_results.filter(F.col("match_kind") != "cache")
    return table_results.groupBy(*_REQUEST_KEY, "distinct_minutes").agg(
        F.max("requested_at").alias("requested_at")
    )


def get_rows_served_from_table(
    requests: DataFrame, daily: DataFrame, cache: DataFrame
) -> DataFrame:
    """Compute ``get_last_served_rows`` for callers that do not need the full lookup results.

    Only the latest cache miss per user, game and date affects the result, so misses are deduplicated before
    being exploded into one row per game.
    """
    cache_misses = with_cached_minutes(requests, cache).filter(
        F.col("cached_minutes").isNull()
    )
    return get_last_served_rows(
        look_up(
            cache_misses.groupBy(_REQUEST_KEY).agg(
                F.max("requested_at").alias("requested_at")
            ),
            daily,
        )
    )


def responses(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one nested response per request, bypassing the cache. ``games`` is empty if nothing is found."""
    return _with_stored_games(requests, daily).select(
        "request_id", "user_id", "match_kind", "games"
    )
