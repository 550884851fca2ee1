"""Redis cache backend. Requires Redis 7 or later, and the ``redis`` package on the executors."""

from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playtally.functions.clock import from_instant, to_instant
from playtally.sources.cache_table import CacheTable


class Cache(Protocol):
    """Interface for a store of ``(cache_key, cache_value, expires_at)`` entries."""

    def get(self, keys_df: DataFrame) -> DataFrame: ...

    def put(self, entries_df: DataFrame, version: str | None = None) -> None: ...


class CacheServer:
    """A cache backed by the Redis server at a ``redis://`` or ``rediss://`` URL."""

    def __init__(self, url: str, entries_per_request: int = 1_000) -> None:
        self.url = url
        self.entries_per_request = entries_per_request

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Look up entries by the ``cache_key`` column. Redis is queried each time the result is evaluated."""
        url = self.url
        entries_per_request = self.entries_per_request

        # Nested so it is serialized with the task and executors do not need to import this package.
        def fetch_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            import redis

            with redis.Redis.from_url(url) as client, client.pipeline(
                transaction=False
            ) as pipeline:
                for batch in batches:
                    for start in range(0, len(batch), entries_per_request):
                        key_chunk = batch["cache_key"].slice(start, entries_per_request)
                        for key in key_chunk.to_pylist():
                            pipeline.get(key)
                            pipeline.pexpiretime(key)
                        replies = pipeline.execute()
                        result_arrays = pa.array(replies[::2], pa.binary()), pa.array(
                            replies[1::2], pa.int64()
                        )
                        yield pa.record_batch(
                            [key_chunk, *result_arrays],
                            ["cache_key", "value", "expires_ms"],
                        )

        distinct_keys_df = keys_df.select("cache_key").dropna().distinct()
        return (
            distinct_keys_df.mapInArrow(
                fetch_entries, "cache_key string, value binary, expires_ms bigint"
            )
            .dropna()
            .select(
                "cache_key",
                F.col("value").cast("string").alias("cache_value"),
                from_instant(F.timestamp_millis("expires_ms")).alias("expires_at"),
            )
        )

    def put(self, entries_df: DataFrame, version: str | None = None) -> None:
        """Write entries directly from the executors. Expiry times are absolute, so retries are idempotent.

        Redis does not version entries, so ``version`` is ignored and the last write wins.
        """
        url = self.url
        entries_per_request = self.entries_per_request

        def write_partition(rows: Iterator[Row]) -> None:
            import redis

            with redis.Redis.from_url(url) as client, client.pipeline(
                transaction=False
            ) as pipeline:
                for key, value, expires_ms in rows:
                    pipeline.set(key, value, pxat=expires_ms)
                    if len(pipeline) >= entries_per_request:
                        pipeline.execute()
                pipeline.execute()

        entries_df.select(
            "cache_key", "cache_value", F.unix_millis(to_instant("expires_at"))
        ).foreachPartition(write_partition)


def open_cache(spark: SparkSession, location: str | Cache) -> Cache:
    """Return a ``CacheServer`` for a Redis URL or a ``CacheTable`` for a path. Cache instances pass through."""
    if not isinstance(location, str):
        return location
    return (
        CacheServer(location)
        if location.startswith(("redis://", "rediss://"))
        else CacheTable(spark, location)
    )
