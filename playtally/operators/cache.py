"""Operators on the TTL cache, modelled as a table of entries.

The service and the running processor use different key prefixes and value formats, and the
service reads only its own entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.functions.keys import cache_key
from playtally.functions.text import json_object, parse_strict_json, with_parsed_column
from playtally.operators.hot_keys import lookup_join
from playtally.operators.merge import get_latest_per_key
from playtally.rules import CACHE_TTL_SECONDS, PROCESSOR_KEY_PREFIX, SERVICE_KEY_PREFIX

TTL = CACHE_TTL_SECONDS * clock.SECOND
ENTRY_COLUMNS = ["cache_key", "cache_value", "expires_at"]
SERVICE_VALUE_SCHEMA = "struct<user_id:string, game_id:string, distinct_minutes:bigint>"


def is_live(expires_at: str, as_of: str) -> Column:
    """Check whether an entry was already written and not yet expired at the given time."""
    return (F.col(expires_at) > F.col(as_of)) & (
        F.col(expires_at) <= clock.shift(as_of, TTL)
    )


def drop_expired(entries: DataFrame, now: Column) -> DataFrame:
    """Drop the entries that have expired by ``now``."""
    return entries.filter(F.col("expires_at") > now)


def with_service_entry(
    counts: DataFrame, written_at: Column | str, date_col: str = "play_date"
) -> DataFrame:
    """Add the service's cache entry columns for each count, with the row serialized as a JSON object."""
    return counts.withColumns(
        {
            "cache_key": cache_key(SERVICE_KEY_PREFIX, date_col),
            "cache_value": json_object("user_id", "game_id", "distinct_minutes"),
            "expires_at": clock.shift(written_at, TTL),
        }
    )


def _with_bare_count(counts: DataFrame, written_at: Column | str) -> DataFrame:
    return counts.withColumns(
        {
            "cache_value": F.col("distinct_minutes").cast("string"),
            "expires_at": clock.shift(written_at, TTL),
        }
    )


def processor_entries(counts: DataFrame, written_at: str) -> DataFrame:
    """Build the running processor's plain-count entries, keeping the maximum when ids with colons collide on a key."""
    max_counts = counts.groupBy(cache_key(PROCESSOR_KEY_PREFIX).alias("cache_key")).agg(
        *(F.max(name).alias(name) for name in ("distinct_minutes", written_at))
    )
    return _with_bare_count(max_counts, written_at).select(ENTRY_COLUMNS)


def entries_from_updates(updates: DataFrame) -> DataFrame:
    """Build a processor entry from the highest ``update_id`` per cache key, with ``emitted_at`` as the write time."""
    latest_updates = updates.groupBy(
        cache_key(PROCESSOR_KEY_PREFIX).alias("cache_key")
    ).agg(
        *(
            F.max_by(name, "update_id").alias(name)
            for name in ("update_id", "distinct_minutes", "emitted_at")
        )
    )
    return _with_bare_count(latest_updates, "emitted_at")


def build_warmup_entries(daily: DataFrame, load_time: Column) -> DataFrame:
    """Build service entries for daily rows, written at ``load_time``. Key collisions keep the lowest ``user_id``."""
    first_entry = F.min(F.struct("user_id", "cache_value", "expires_at")).alias("first")
    entries = with_service_entry(daily, load_time).groupBy("cache_key").agg(first_entry)
    return entries.select("cache_key", "first.cache_value", "first.expires_at")


def get_write_back_entries(responses: DataFrame) -> DataFrame:
    """Return one write-back entry per cache key, built from the latest response served from the table."""
    table_responses = responses.filter("match_kind != 'cache'").drop("match_kind")
    key = cache_key(SERVICE_KEY_PREFIX, "as_of_date")
    # All keys share a prefix, so sorting by hash is much faster. Deduplicate before serializing to JSON.
    key_cols = {"key_hash": F.xxhash64(key), "cache_key": key}
    latest = get_latest_per_key(
        table_responses.withColumns(key_cols),
        list(key_cols),
        "requested_at",
        "request_id",
    )
    return with_service_entry(latest, "requested_at", "as_of_date").select(
        ENTRY_COLUMNS
    )


def with_service_key(requests: DataFrame) -> DataFrame:
    """Filter to rows with a ``game_id`` and add the service's ``cache_key``."""
    return requests.filter("game_id IS NOT NULL").withColumn(
        "cache_key", cache_key(SERVICE_KEY_PREFIX, "as_of_date")
    )


def service_minutes() -> Column:
    return parse_strict_json(F.col("cache_value"), "struct<distinct_minutes:bigint>")[
        "distinct_minutes"
    ]


def with_cached_minutes(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Add ``cached_minutes`` from the requested game's service entry, or null if none is live and parseable."""
    entries = cache.filter(F.col("cache_key").startswith(SERVICE_KEY_PREFIX)).select(
        "cache_key", "expires_at", service_minutes().alias("minutes")
    )
    # Requests without a game have a null key. Fall back to the request id, which matches no entry and avoids skew.
    join_key = F.coalesce(
        cache_key(SERVICE_KEY_PREFIX, "as_of_date"), F.col("request_id").cast("string")
    )
    return lookup_join(
        requests.withColumn("cache_key", join_key), entries, ["cache_key"]
    ).select(
        *requests.columns,
        F.when(is_live("expires_at", "requested_at"), F.col("minutes")).alias(
            "cached_minutes"
        )
    )


def upsert_entries(cache: DataFrame, table_responses: DataFrame) -> DataFrame:
    """Upsert rows served from the table into the cache; ``written_minutes`` is set on the writes that were applied.

    The entry with the latest expiry is kept. Ties prefer a new write over the stored entry, then the higher count.
    """
    writes = with_service_entry(table_responses, "requested_at", "as_of_date").select(
        *cache.columns, F.col("distinct_minutes").alias("written_minutes")
    )
    entries = writes.unionByName(cache, allowMissingColumns=True)
    return get_latest_per_key(
        entries, ["cache_key"], "expires_at", "written_minutes", "cache_value"
    )


def _play_time_entries(cache: DataFrame) -> DataFrame:
    """Filter to service and processor entries, adding ``writer`` and ``row_key`` (the key without its prefix)."""
    key = F.col("cache_key")
    is_service = key.startswith(SERVICE_KEY_PREFIX)
    prefix_length = F.when(is_service, len(SERVICE_KEY_PREFIX)).otherwise(
        len(PROCESSOR_KEY_PREFIX)
    )
    return cache.filter(is_service | key.startswith(PROCESSOR_KEY_PREFIX)).withColumns(
        {
            "writer": F.when(is_service, "service").otherwise("processor"),
            "row_key": F.substr(key, prefix_length + 1),
        }
    )


def audit_staleness(cache: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare each cached count with the stored count. Joins on the unsplit key, because ids may contain colons."""
    value = F.col("cache_value")
    cached_minutes = F.when(F.col("writer") == "service", service_minutes()).when(
        value.rlike(r"\A\d{1,18}\z"), value.try_cast("bigint")
    )
    entries = with_parsed_column(
        _play_time_entries(cache), "cached_minutes", cached_minutes
    )
    stored_counts = daily.groupBy(cache_key("").alias("row_key")).agg(
        F.count("*").alias("matches"),
        F.when(F.count("*") == 1, F.max("distinct_minutes")).alias("stored_minutes"),
    )
    status = (
        F.when(F.col("cached_minutes").isNull(), "unreadable")
        .when(F.col("matches").isNull(), "orphan")
        .when(F.col("matches") > 1, "ambiguous")
        .when(F.col("cached_minutes") == F.col("stored_minutes"), "fresh")
        .otherwise("stale")
    )
    return entries.join(stored_counts, "row_key", "left").select(
        "cache_key",
        "writer",
        "cached_minutes",
        "stored_minutes",
        status.alias("status"),
    )


def compute_hit_rates(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Count single-game lookups, cache hits, and misses that a processor entry could have served, per date."""
    expiries = (
        _play_time_entries(cache)
        .groupBy("row_key")
        .pivot("writer", ["service", "processor"])
        .agg(F.max("expires_at"))
    )
    lookups = requests.filter(F.col("game_id").isNotNull()).withColumn(
        "row_key", cache_key("", "as_of_date")
    )
    is_hit = F.coalesce(is_live("service", "requested_at"), F.lit(False))
    return (
        lookup_join(lookups, expiries, ["row_key"])
        .groupBy("as_of_date")
        .agg(
            F.count("*").alias("lookups"),
            F.count_if(is_hit).alias("hits"),
            F.count_if(F.col("service") <= F.col("requested_at")).alias("expired"),
            F.count_if(is_live("processor", "requested_at") & ~is_hit).alias(
                "processor_only"
            ),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("lookups"))
    )
