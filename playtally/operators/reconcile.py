"""Reconcile the stored daily table against counts recomputed from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.clock import date_of
from playtally.operators.minutes import compute_daily_minutes
from playtally.operators.records import decode_events
from playtally.schemas import DAILY_KEY


def _counts(daily: DataFrame, alias: str) -> DataFrame:
    return daily.select(*DAILY_KEY, F.col("distinct_minutes").alias(alias))


def find_mismatches(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys where topic and table counts differ, from the topic's first date to the table's last."""
    first_date = records.agg(date_of(F.min("record_time"))).scalar()
    last_date = stored.agg(F.max("play_date")).scalar()
    recomputed = compute_daily_minutes(
        decode_events(records).filter(
            date_of("event_time").between(first_date, last_date)
        )
    )
    stored_in_range = stored.filter(F.col("play_date").between(first_date, last_date))

    table_minutes = F.col("stored_minutes")
    topic_minutes = F.col("recounted_minutes")
    status = (
        F.when(table_minutes.isNull(), "missing_in_table")
        .when(topic_minutes.isNull(), "missing_in_topic")
        .when(table_minutes < topic_minutes, "stored_lower")
        .otherwise("stored_higher")
    )
    return (
        _counts(stored_in_range, "stored_minutes")
        .join(_counts(recomputed, "recounted_minutes"), DAILY_KEY, "full")
        .filter(~table_minutes.eqNullSafe(topic_minutes))
        .withColumn("status", status)
    )


def find_increased_counts(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return recomputed rows that are new or exceed the stored count, which is added as ``old_minutes``.

    Lower counts are ignored because the topic may no longer retain the start of that day.
    """
    return recomputed.join(_counts(stored, "old_minutes"), DAILY_KEY, "left").filter(
        "old_minutes IS NULL OR old_minutes < distinct_minutes"
    )
