"""Detect events that arrive after their day has closed, evaluated per record in arrival order.

Within a partition, a day closes at the first offset whose timestamp reaches the end of the day plus the grace
period, and that day's events at higher offsets are late. Finding the closing offset per partition and day is a
small aggregation. A running maximum would give the same result but sort each partition in a single task.

These operators take decoded events and scan them more than once, so callers should materialize them first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.minutes import (
    compute_daily_minutes,
    masks_to_daily_rows,
    build_day_masks,
    event_minute_bit,
    with_closed_flag,
    with_play_date,
)
from playtally.rules import CLOSING_GRACE_SECONDS
from playtally.schemas import DAILY_KEY, RECORD_POSITION
from playtally.sources.scratch import materialize

CANDIDATE_GRACE_SECONDS = (0, 5, 60, 3_600, 86_400)


def aggregate_partition_days(
    events: DataFrame, time_col: str, grace_periods: Mapping[str, int], *aggs: Column
) -> DataFrame:
    """Aggregate to one row per partition and ``day`` of ``time_col``, with its ``first_offset`` and ``aggs``.

    Each entry in ``grace_periods`` maps a column name to a grace period in seconds. That column holds the
    day's closing offset under the grace period, or null while the day is open.
    """
    grace_parts = {
        name: divmod(seconds * clock.SECOND, clock.DAY)
        for name, seconds in grace_periods.items()
    }
    day_start = clock.start_of_day(clock.date_of(time_col))
    first_offsets_past_grace = [
        F.min(
            F.when(
                F.col(time_col) >= clock.shift(day_start, remainder),
                F.col("record_offset"),
            )
        ).alias(name)
        for name, (_, remainder) in grace_parts.items()
    ]
    partition_days = events.groupBy(
        "partition_no", clock.date_of(time_col).alias("day")
    ).agg(
        F.min("record_offset").alias("first_offset"), *first_offsets_past_grace, *aggs
    )

    latest_first = Window.partitionBy("partition_no").orderBy(
        F.col("day_number").desc()
    )

    def get_closing_offset(name: str, days_ahead: int) -> Column:
        expiry_day_offset = F.min(name).over(
            latest_first.rangeBetween(-days_ahead, -days_ahead)
        )
        later_day_offset = F.min("first_offset").over(
            latest_first.rangeBetween(Window.unboundedPreceding, -days_ahead - 1)
        )
        return F.least(expiry_day_offset, later_day_offset)

    closing_offsets = {
        name: get_closing_offset(name, whole_days + 1)
        for name, (whole_days, _) in grace_parts.items()
    }
    return (
        partition_days.withColumn("day_number", F.unix_date("day"))
        .withColumns(closing_offsets)
        .drop("day_number")
    )


def with_late_flags(
    events: DataFrame, grace_periods_by_col: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Add late flag columns, specified as ``{time column: {flag name: grace period in seconds}}``."""
    flagged = events
    for time_col, grace_periods in grace_periods_by_col.items():
        closing_offsets = materialize(
            aggregate_partition_days(events, time_col, grace_periods).drop(
                "first_offset"
            ),
            "closing-offsets",
        )
        flags = {
            name: F.coalesce(F.col("record_offset") > F.col(name), F.lit(False))
            for name in grace_periods
        }
        flagged = (
            flagged.withColumn("day", clock.date_of(time_col))
            .join(closing_offsets, ["partition_no", "day"])
            .withColumns(flags)
            .drop("day")
        )
    return flagged


def find_late_events(
    events: DataFrame, grace_seconds: int = CLOSING_GRACE_SECONDS
) -> DataFrame:
    """Find events that the final processor (event time, with grace) or running processor (record time) would drop."""
    flagged = with_late_flags(
        events,
        {
            "event_time": {"late_by_event_time": grace_seconds},
            "record_time": {"late_by_record_time": 0},
        },
    )
    return (
        flagged.filter("late_by_event_time OR late_by_record_time")
        .select(
            *RECORD_POSITION,
            "user_id",
            "game_id",
            "late_by_event_time",
            "late_by_record_time",
        )
        .distinct()
    )


def compute_lost_minutes(
    events: DataFrame, grace_seconds: Sequence[int] = CANDIDATE_GRACE_SECONDS
) -> DataFrame:
    """For each grace period, count the late events, the minutes lost by dropping them and the affected keys."""
    late_flags = {f"late_{seconds}": seconds for seconds in grace_seconds}
    flagged = with_late_flags(events, {"event_time": late_flags})

    def aggregate_by_grace_period(df: DataFrame, **metrics: str) -> DataFrame:
        metric_structs = [
            F.struct(
                F.lit(seconds).alias("grace_seconds"),
                *(
                    F.expr(f"coalesce({sql.format(flag)}, 0)").alias(name)
                    for name, sql in metrics.items()
                ),
            )
            for flag, seconds in late_flags.items()
        ]
        return df.agg(F.array(*metric_structs).alias("figures")).select(
            F.inline("figures")
        )

    late_records = (
        flagged.filter(" OR ".join(late_flags))
        .select(*RECORD_POSITION, *late_flags)
        .distinct()
    )

    def count_minutes(condition: Column) -> Column:
        return F.bit_count(F.bit_or(F.when(condition, F.col("bit")).otherwise(0)))

    total = count_minutes(F.lit(True))
    lost_per_key = (
        with_play_date(flagged)
        .withColumn("bit", event_minute_bit())
        .groupBy(*DAILY_KEY, F.hour("event_time"))
        .agg(
            total.alias("minutes"),
            *((total - count_minutes(~F.col(flag))).alias(flag) for flag in late_flags),
        )
        .groupBy(DAILY_KEY)
        .agg(*(F.sum(name).alias(name) for name in ["minutes", *late_flags]))
    )
    losses = aggregate_by_grace_period(
        lost_per_key,
        all_minutes="sum(minutes)",
        lost_minutes="sum({})",
        affected_keys="count_if({} > 0)",
    )
    return aggregate_by_grace_period(late_records, late_events="count_if({})").join(
        losses, "grace_seconds"
    )


def _drop_late_events(
    events: DataFrame, time_col: str, grace_seconds: int
) -> DataFrame:
    return with_late_flags(events, {time_col: {"is_late": grace_seconds}}).filter(
        "NOT is_late"
    )


def compute_on_time_final_rows(
    events: DataFrame, grace_seconds: int = CLOSING_GRACE_SECONDS
) -> DataFrame:
    """Compute daily rows for closed days by event time, excluding late events.

    Unlike streaming output, the result does not depend on micro-batch boundaries.
    """
    daily = compute_daily_minutes(
        _drop_late_events(events, "event_time", grace_seconds)
    )
    return (
        with_closed_flag(daily, events, grace_seconds)
        .filter("is_closed")
        .drop("is_closed")
    )


def compute_on_time_running_rows(events: DataFrame) -> DataFrame:
    """Compute daily rows for all days by record time, excluding records that arrived after one from a later day."""
    return compute_daily_minutes(
        _drop_late_events(events, "record_time", grace_seconds=0),
        "record_time",
        label_hours=0,
    )


def recount_late_keys(
    events: DataFrame, grace_seconds: int = CLOSING_GRACE_SECONDS
) -> DataFrame:
    """Recompute full daily rows, including late events, for only the keys that have a late event."""
    flagged = with_play_date(
        with_late_flags(events, {"event_time": {"is_late": grace_seconds}})
    )
    day_masks = build_day_masks(
        flagged, DAILY_KEY, F.bool_or("is_late").alias("is_affected")
    )
    return masks_to_daily_rows(day_masks.filter("is_affected").drop("is_affected"))


def time_basis_differences(events: DataFrame) -> DataFrame:
    """Return the keys whose minute count depends on whether the date comes from event time or record time."""
    count_cols = ["minutes_by_event_time", "minutes_by_record_time"]
    stacked = events.withColumn("bit", event_minute_bit()).select(
        "user_id",
        "game_id",
        F.hour("event_time").alias("hour"),
        F.expr("stack(2, date(event_time), bit, 0L, date(record_time), 0L, bit)").alias(
            "play_date", *count_cols
        ),
    )
    return (
        stacked.groupBy(*DAILY_KEY, "hour")
        .agg(*(F.bit_count(F.bit_or(name)).alias(name) for name in count_cols))
        .groupBy(DAILY_KEY)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("minutes_by_event_time != minutes_by_record_time")
    )
