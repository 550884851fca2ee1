"""Answering many play-time requests at once as the service would one by one, through a cache that they refill.

Whether a request hits depends on which earlier ones missed and wrote. Going through them in order would put a shared
account into one task, so they are judged together instead. A write by a request can only turn later misses into hits,
which settles nearly all of them in two steps:

1. Requests for all games always write. A lookup that finds such a write, or another job's, hits whatever the rest do.
2. A lookup that finds nothing even if all the remaining ones write, misses whatever they do.

The few that are left are judged again without the writes of those found to hit, and so on until nothing changes. Each
pass is right for longer than the one before. An entry lives for a day, so it takes about two passes for each day that
one date is asked about.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.as_of import highest_before
from playtally.operators.cache import TTL, service_minutes, with_service_key
from playtally.operators.hot_keys import lookup_join
from playtally.operators.lookup import collect_games_by_day, with_matched_games
from playtally.operators.updates import last_update_per_moment
from playtally.schemas import DAILY_KEY
from playtally.sources.scratch import ScratchTables

_LOOKUP_KEY = ["user_id", "game_id", "as_of_date"]
_ANSWER_COLUMNS = [
    "request_id",
    *_LOOKUP_KEY,
    "requested_at",
    "distinct_minutes",
    "match_kind",
]


def answer_in_order(
    requests: DataFrame,
    daily: DataFrame,
    updates: DataFrame,
    entries: DataFrame,
    bench: ScratchTables,
) -> DataFrame:
    """One row per request and returned game, with the requests taken by ``requested_at`` and then by id.

    Each sees ``daily`` with the ``updates`` sent up to its time. ``entries`` are the writes of others to the cache.
    """
    from_table = bench.table(_answer_from_table(requests, daily, updates, bench))
    for_all_games = from_table.filter("match_kind = 'all'")
    others = entries.select(
        "cache_key",
        clock.shift("expires_at", -TTL).alias("requested_at"),
        service_minutes().alias("distinct_minutes"),
    )
    certain = _to_cache_writes(
        with_service_key(for_all_games).unionByName(others, allowMissingColumns=True)
    )
    lookups = highest_before(with_service_key(requests), certain, ["cache_key"])
    lookups = bench.table(lookups.withColumnRenamed("highest", "certain"))

    in_doubt = lookups.filter(~_is_hit(F.col("certain")))
    if_missed = bench.table(
        from_table.filter("match_kind != 'all'").join(
            in_doubt, "request_id", "left_semi"
        )
    )
    misses = bench.table(_drop_cache_hits(if_missed, in_doubt, bench))
    return (
        _find_cache_hits(lookups, misses)
        .select(_ANSWER_COLUMNS)
        .unionByName(misses)
        .unionByName(for_all_games)
    )


def _drop_cache_hits(
    if_missed: DataFrame, lookups: DataFrame, bench: ScratchTables
) -> DataFrame:
    """Of the rows that the lookups would get from the table, those of the lookups that do miss."""
    hits = contested = bench.table(
        _find_cache_hits(lookups, if_missed).select(lookups.columns)
    )
    rivals = bench.table(
        with_service_key(if_missed).join(contested, "cache_key", "left_semi")
    )
    known_hits = (0, None)
    while (
        fingerprint := tuple(
            hits.agg(F.count("*"), F.bit_xor(F.xxhash64("request_id"))).first()
        )
    ) != known_hits:
        known_hits = fingerprint
        hits = bench.table(
            _find_cache_hits(
                contested, rivals.join(hits, "request_id", "left_anti")
            ).select("request_id")
        )
    return if_missed.join(hits, "request_id", "left_anti")


def _answer_from_table(
    requests: DataFrame, daily: DataFrame, updates: DataFrame, bench: ScratchTables
) -> DataFrame:
    """What each request would get from the table as it stood at the time."""
    sent = bench.table(last_update_per_moment(updates))
    keys = (
        daily.select(*DAILY_KEY, F.col("distinct_minutes").alias("stored"))
        .unionByName(sent, allowMissingColumns=True)
        .groupBy(DAILY_KEY)
        .agg(F.max("stored").alias("stored"), F.min("emitted_at").alias("since"))
    )
    existing = F.filter(
        "all_games",
        lambda game: game["stored"].isNotNull()
        | (game["since"] <= F.col("requested_at")),
    )
    with_games = lookup_join(
        requests,
        collect_games_by_day(keys, "stored", "since"),
        ["user_id", "as_of_date"],
    )
    rows = with_matched_games(with_games.withColumn("all_games", existing)).drop(
        "game_id"
    )
    # A plain ``inline`` has a filter put before it, which would choose the games several times over.
    rows = rows.select("*", F.inline_outer("games")).filter(
        "stored IS NOT NULL OR since IS NOT NULL"
    )
    versioned_count = F.struct("update_id", "distinct_minutes")
    counts = sent.select(*DAILY_KEY, "emitted_at", versioned_count).toDF(
        *_LOOKUP_KEY, "at", "value"
    )
    return (
        highest_before(bench.table(rows.drop("games", "since")), counts, _LOOKUP_KEY)
        .withColumn(
            "distinct_minutes", F.coalesce("highest.distinct_minutes", "stored")
        )
        .select(_ANSWER_COLUMNS)
    )


def _to_cache_writes(served: DataFrame) -> DataFrame:
    """Served rows as the history of their cache keys."""
    at = F.col("requested_at").alias("at")
    return served.select(
        "cache_key",
        at,
        "request_id",
        F.struct(at, "request_id", "distinct_minutes").alias("value"),
    )


def _is_hit(write: Column) -> Column:
    """Whether there is a write that is readable and has not expired at the time of the request."""
    is_live = F.coalesce(
        F.col("requested_at") < clock.shift(write["at"], TTL), F.lit(False)
    )
    return write["distinct_minutes"].isNotNull() & is_live


def _find_cache_hits(lookups: DataFrame, misses: DataFrame) -> DataFrame:
    """The lookups that hit, with their answers, given their latest ``certain`` write and the rows served to misses."""
    latest = F.greatest("certain", "highest")
    return (
        highest_before(
            lookups, _to_cache_writes(with_service_key(misses)), ["cache_key"]
        )
        .filter(_is_hit(latest))
        .withColumns(
            {
                "distinct_minutes": latest["distinct_minutes"],
                "match_kind": F.lit("cache"),
            }
        )
    )
