"""Access to the daily table, stored in Parquet files or, for a ``jdbc:`` URL, in a database."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.sources import layouts
from playtally.sources.database import DatabaseTable
from playtally.sources.keyed_table import KeyedTable, read_rows


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def open_daily_table(
    spark: SparkSession,
    location: str,
    options: Mapping[str, str] | None = None,
    quarantine_path: str | None = None,
) -> KeyedTable | DatabaseTable:
    """Open the daily table for writing. A database table is created if it does not exist.

    If ``quarantine_path`` is set, rows the database cannot store go to its ``_refused_rows`` subdirectory.
    """
    if not _is_jdbc_url(location):
        return KeyedTable(spark, location, layouts.DAILY)
    quarantine_table = (
        KeyedTable(spark, f"{quarantine_path}/_refused_rows", layouts.DAILY)
        if quarantine_path
        else None
    )
    table = DatabaseTable(spark, location, options, quarantine_table)
    table.create()
    return table


def read_daily_table(
    spark: SparkSession,
    location: str,
    dates: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the daily table, optionally filtered to the given ISO dates. Parquet files need not be partitioned."""
    if _is_jdbc_url(location):
        return DatabaseTable(spark, location, options).read(dates)
    return read_rows(spark, location, layouts.DAILY, dates)


def read_user_day(
    spark: SparkSession,
    location: str,
    user_id: str,
    play_date: datetime.date,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one user's rows for a date, pushing the filter down to the Parquet scan or a primary key lookup."""
    if _is_jdbc_url(location):
        return DatabaseTable(spark, location, options).read_user(
            user_id, play_date.isoformat()
        )
    return read_daily_table(spark, location, [play_date.isoformat()]).filter(
        F.col("user_id") == user_id
    )


def today() -> datetime.date:
    """Return the current play date (UTC)."""
    return datetime.datetime.now(datetime.UTC).date()


def get_latest_date(daily_df: DataFrame) -> datetime.date:
    """Return the latest ``play_date``, or today if there are no rows."""
    return daily_df.agg(F.max("play_date")).first()[0] or today()
