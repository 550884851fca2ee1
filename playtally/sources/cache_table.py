"""Keyed table cache backend, partitioned by each key's date suffix."""

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.keys import cache_key_date
from playtally.sources import layouts
from playtally.sources.files import Location
from playtally.sources.keyed_table import (
    KeyedTable,
    TableLayout,
    collect_distinct_dates,
    read_rows,
)


class CacheTable:
    """A cache stored as one row per key. Plain Parquet dumps are also supported, but are read-only."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = layouts.CACHE
    ) -> None:
        self._table = KeyedTable(spark, path, layout)
        self._location = Location(spark, path)

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """Read entries, including expired ones. ``dates`` prunes partitions but is ignored for Parquet dumps."""
        is_dump = not self._table.exists() and any(
            not name.startswith(("_", ".")) for name in self._location.names()
        )
        return self.snapshot() if is_dump else self._table.read(dates).drop("key_date")

    def snapshot(self) -> DataFrame:
        """Read all entries for copying. An invalid path fails rather than being treated as an empty cache."""
        return read_rows(self._table.spark, self._table.path, self._table.layout).drop(
            "key_date"
        )

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Look up entries, including expired ones, by the ``cache_key`` column."""
        dates = collect_distinct_dates(self._dated(keys_df), "key_date")
        return self.read(dates).join(
            keys_df.select("cache_key").distinct(), "cache_key", "left_semi"
        )

    def put(self, entries_df: DataFrame, version: str | None = None) -> None:
        """Upsert one entry per key. If a ``version`` column is given, keep stored entries with a higher version."""
        self._table.upsert(self._dated(entries_df), version=version)

    def replace_all(self, entries_df: DataFrame) -> None:
        """Overwrite the entire cache with the given entries."""
        self._table.replace_all(self._dated(entries_df))

    @staticmethod
    def _dated(df: DataFrame) -> DataFrame:
        return df.withColumn("key_date", cache_key_date())
