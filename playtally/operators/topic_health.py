"""Operational metrics for the topic: load, duplicates, latency, hot keys and replay offsets.

The topic has only a few partitions, so data is aggregated to one row per hour or day before it is grouped
or sorted by partition alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.estimates import estimate_percentiles
from playtally.operators.lateness import aggregate_partition_days
from playtally.operators.records import decode_events
from playtally.rules import CLOSING_GRACE_SECONDS
from playtally.schemas import RECORD_POSITION
from playtally.sources.scratch import materialize

OFFSET_BLOCK_BITS = 20


def compute_partition_health(records: DataFrame) -> DataFrame:
    """Compute hourly load, redeliveries, producer retries and key skew for each partition.

    A producer retry has the same key, value and time at a new offset, so each such group has one original. Values are
    reduced to a digest and a length and shuffled once: sorting a group by offset reveals both retries and
    redeliveries. Each group contains only duplicates of one record, so a hot key is spread across all tasks.
    """
    digest = F.unhex(F.sha2("record_value", 256)).alias("digest")
    size = F.zeroifnull(F.octet_length("record_value")).alias("size")
    # Put record_time first because it resolves most sort comparisons.
    duplicate_window = Window.partitionBy(
        "record_time", "partition_no", "record_key", "digest"
    ).orderBy("record_offset")
    deliveries = records.select(
        "partition_no", "record_key", size, "record_time", digest, "record_offset"
    ).withColumns(
        {
            "is_original": F.row_number().over(duplicate_window) == 1,
            "is_new_offset": ~F.lag("record_offset")
            .over(duplicate_window)
            .eqNullSafe(F.col("record_offset")),
        }
    )
    hour_start = clock.truncate_time("record_time", clock.HOUR).alias("hour_start")
    key_stats = deliveries.groupBy("partition_no", hour_start, "record_key").agg(
        F.count("*").alias("delivered_rows"),
        F.count_if("is_new_offset").alias("records"),
        F.count_if("is_original").alias("originals"),
        F.sum(F.when(F.col("is_new_offset"), F.col("size")).otherwise(0)).alias(
            "value_bytes"
        ),
    )
    has_null_key = F.col("record_key").isNull()
    return key_stats.groupBy("partition_no", "hour_start").agg(
        F.sum("delivered_rows").alias("delivered_rows"),
        F.sum("records").alias("records"),
        F.sum(F.col("records") - F.col("originals")).alias("retried_records"),
        F.sum(F.when(has_null_key, F.col("records")).otherwise(0)).alias(
            "keyless_records"
        ),
        F.sum("value_bytes").alias("value_bytes"),
        F.max(F.when(has_null_key, 0).otherwise(F.col("records"))).alias(
            "top_key_records"
        ),
    )


def estimate_delay_percentiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from event time to record time, in ms, per partition and record date."""
    delays = events.select(
        *RECORD_POSITION,
        clock.date_of("record_time").alias("record_date"),
        clock.elapsed(
            "event_time",
            clock.truncate_time("record_time", clock.MILLISECOND),
            clock.MILLISECOND,
        ).alias("ms"),
    )
    return estimate_percentiles(
        delays.distinct(), ["partition_no", "record_date"], "ms", count_as="event_count"
    )


def compute_replay_ranges(
    records: DataFrame,
    grace_seconds: int = CLOSING_GRACE_SECONDS,
    block_bits: int = OFFSET_BLOCK_BITS,
) -> DataFrame:
    """Compute the offset range to replay, its record count and the closing offset per partition and play date."""
    events = decode_events(records).select(*RECORD_POSITION, "event_time").distinct()
    partition_days = aggregate_partition_days(
        events,
        "event_time",
        {"closing_offset": grace_seconds},
        F.max("record_offset").alias("last_offset"),
        F.count("*").alias("day_events"),
    )
    ranges = materialize(
        partition_days.withColumnRenamed("day", "play_date"), "offset-ranges"
    )
    return _with_records_in_range(ranges, records, block_bits).select(
        "partition_no",
        "play_date",
        "first_offset",
        "last_offset",
        "day_events",
        "records_in_range",
        "closing_offset",
    )


def _with_records_in_range(
    ranges: DataFrame, records: DataFrame, block_bits: int
) -> DataFrame:
    """Count the records in each offset range without comparing every record with every range.

    Offsets are bucketed into blocks. Interior blocks contribute pre-aggregated counts, so only the two
    boundary blocks of a range need a record-level join.
    """
    positions = records.select(
        *RECORD_POSITION, F.shiftright("record_offset", block_bits).alias("block")
    )
    first_block = F.shiftright("first_offset", block_bits)
    last_block = F.shiftright("last_offset", block_bits)

    block_counts = positions.groupBy("partition_no", "block").agg(
        F.count_distinct("record_offset").alias("records")
    )
    interior_counts = ranges.join(block_counts, "partition_no").filter(
        (F.col("block") > first_block) & (F.col("block") < last_block)
    )
    boundary_counts = (
        ranges.withColumn(
            "block", F.explode(F.array_distinct(F.array(first_block, last_block)))
        )
        .join(positions, ["partition_no", "block"])
        .filter(
            F.col("record_offset").between(F.col("first_offset"), F.col("last_offset"))
        )
        .groupBy(ranges.columns)
        .agg(F.count_distinct("record_offset").alias("records"))
    )
    partial_counts = interior_counts.drop("block").unionByName(boundary_counts)
    return partial_counts.groupBy(ranges.columns).agg(
        F.sum("records").alias("records_in_range")
    )
