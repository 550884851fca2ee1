"""Row-level transformations on typed play events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.clock import (
    MILLISECOND,
    truncate_time,
    date_of,
    to_local_time,
    minute_of_day,
)

REQUIRED_COLUMNS = ["user_id", "game_id", "event_time"]


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Return events with no nulls in the required columns. The counting operators expect only these."""
    return events.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )


def filter_incomplete_events(events: DataFrame) -> DataFrame:
    """Return events with a null required column, adding a ``reason`` that names the first missing one."""
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing_{name}") for name in REQUIRED_COLUMNS)
    )
    return events.filter(
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    ).withColumn("reason", reason)


def with_local_minutes(events: DataFrame) -> DataFrame:
    """Truncate event times to milliseconds and add the local time columns and the UTC ``play_date``."""
    return (
        events.withColumn("event_time", truncate_time("event_time", MILLISECOND))
        .withColumn("local_time", to_local_time("event_time"))
        .withColumns(
            {
                "minute_of_day": minute_of_day("local_time"),
                "local_date": date_of("local_time"),
                "play_date": date_of("event_time"),
            }
        )
    )
