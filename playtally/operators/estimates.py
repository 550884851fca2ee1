"""Approximate aggregations using mergeable, bounded-size sketches built map-side before the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.clock import week_start
from playtally.session import shuffle_partitions
from playtally.sources.scratch import materialize

PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# 2**14 one-byte registers: at most about 16 KB per sketch, with a standard error of 0.8%.
PLAYER_SKETCH_BITS = 14
ACTIVE_PERIOD_DAYS = (1, 7, 28)
# This many counters per potential hot key keeps the estimation error below an eighth of the hot key threshold.
COUNTERS_PER_HOT_KEY = 30


def estimate_percentiles(
    df: DataFrame, key: Sequence[str], value_col: str, count_as: str
) -> DataFrame:
    """Compute the exact row count and approximate p50, p90 and p99 per key, in columns named ``p<N>_<value_col>``."""
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    return df.groupBy(*key).agg(
        F.count("*").alias(count_as),
        *(
            estimates[i].alias(f"p{percentile}_{value_col}")
            for i, percentile in enumerate(PERCENTILES)
        ),
    )


def estimate_minutes_percentiles(daily: DataFrame) -> DataFrame:
    """Estimate percentiles of daily minutes per game and week, among active players."""
    active_rows = daily.filter("distinct_minutes > 0").select(
        "game_id",
        week_start("play_date").alias("week_start"),
        F.col("distinct_minutes").alias("minutes"),
    )
    return estimate_percentiles(
        active_rows, ["game_id", "week_start"], "minutes", count_as="player_days"
    )


def estimate_hot_keys(records: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Find record keys whose fraction of keyed rows is about ``threshold`` or more, in one pass with no row shuffle.

    The reporting cutoff is 75% of the threshold, so estimation error cannot cause a false negative.
    A large scan produces too many sketches for one task, so several tasks merge them and their estimates are summed.
    """
    counters = math.ceil(COUNTERS_PER_HOT_KEY / threshold)
    partial_top_k = materialize(
        records.filter(F.col("record_key").isNotNull())
        .withColumn(
            "merger", F.spark_partition_id() % shuffle_partitions(records.sparkSession)
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k(record_key, {counters}, {counters}) AS top"),
            F.count("*").alias("keyed_rows"),
        ),
        "key-summaries",
    )
    return (
        partial_top_k.select(F.inline("top").alias("record_key", "rows"))
        .groupBy("record_key")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("total_rows", partial_top_k.agg(F.sum("keyed_rows")).scalar())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * 0.75 * threshold)
    )


def build_player_sketches(daily: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active players per game and day."""
    # Hash the IDs first because the sketch ignores the empty string, which is a valid user ID.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), PLAYER_SKETCH_BITS)
    return (
        daily.filter("distinct_minutes > 0")
        .groupBy("game_id", "play_date")
        .agg(sketch.alias("players"))
    )


def estimate_active_players(
    sketches: DataFrame, period_days: Sequence[int] = ACTIVE_PERIOD_DAYS
) -> DataFrame:
    """Merge sketches to estimate each game's distinct players over trailing periods ending on each active date."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("players")))
        ).alias(f"players_{days}d")
        for days in period_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(period_days) - 1)))
        )
        .groupBy("game_id", F.date_add("play_date", age).alias("play_date"))
        .agg(*estimates, F.min(age).alias("days_since_played"))
        .filter("days_since_played = 0")
        .drop("days_since_played")
    )
