"""Compare estimates with exact results on inputs large enough to make the sketches lossy."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from playtally import schemas
from playtally.operators import estimates
from playtally.plans import plain_sql, reports, topic
from tests.awkward_tables import awkward_tables
from tests.support import DAY_1, make_daily_row, create_dataframe, run_duckdb_query

SKETCH_HEADER_BYTES = 40


def assert_percentiles(result_df, values_by_key):
    """Assert that counts are exact and percentile estimates are within the rank error tolerance.

    ``result_df`` has two key columns, the count, and the p50, p90 and p99 estimates.
    ``values_by_key`` maps each key to its input values.
    """
    rows = result_df.collect()
    assert Counter(tuple(row[:3]) for row in rows) == Counter(
        (*key, len(values)) for key, values in values_by_key.items()
    )
    for row in rows:
        values = sorted(values_by_key[tuple(row[:2])])
        assert values[0] <= row[3] <= row[4] <= row[5] <= values[-1]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )


def assert_active_players(result_df, daily_rows):
    players = defaultdict(set)
    for user, game, day, minutes, *_ in daily_rows:
        if minutes > 0:
            players[game, day].add(user)
    rows = result_df.collect()
    assert Counter(tuple(row[:2]) for row in rows) == Counter(list(players))
    for game, day, *estimated_counts in rows:
        for window_days, estimate in zip((1, 7, 28), estimated_counts, strict=True):
            exact_count = len(
                set().union(
                    *(
                        players.get((game, day - timedelta(days_ago)), ())
                        for days_ago in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_minutes_percentiles_are_within_rank_tolerance(spark):
    rng = random.Random(1)
    rows = [
        make_daily_row(int(rng.expovariate(1 / 200)), str(user))
        for user in range(60_000)
    ]
    rows += awkward_tables()["daily_play_time"]
    minutes_by_key = defaultdict(list)
    for _, game, day, minutes, *_ in rows:
        if minutes > 0:
            minutes_by_key[game, day - timedelta(day.weekday())].append(minutes)

    assert_percentiles(
        estimates.estimate_minutes_percentiles(
            create_dataframe(spark, schemas.DAILY_PLAY_TIME, rows)
        ),
        minutes_by_key,
    )


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_delay_percentiles_are_within_rank_tolerance(spark, data_dirs, data):
    delays_by_key = defaultdict(list)
    for row in run_duckdb_query(
        data_dirs[data], plain_sql.build_statement("decode_events")
    ).to_pylist():
        delay_ms = (row["record_time"] - row["event_time"]) // timedelta(milliseconds=1)
        delays_by_key[row["partition_no"], row["record_time"].date()].append(delay_ms)

    assert_percentiles(
        topic.approx_delay_percentiles(spark, data_dirs[data]), delays_by_key
    )


def test_low_cardinality_player_counts_are_exact_for_edge_case_ids(spark, data_dirs):
    result_df = reports.approx_active_players(spark, data_dirs["awkward"])

    assert_active_players(result_df, awkward_tables()["daily_play_time"])


def test_high_cardinality_player_counts_are_estimated_from_bounded_sketches(spark):
    rows = [
        make_daily_row(1, str(user), day=DAY_1 + timedelta(day_offset))
        for day_offset in (0, 6, 7, 27, 28)
        for user in range(day_offset * 1_000, day_offset * 1_000 + 20_000)
    ]

    sketches_df = estimates.build_player_sketches(
        create_dataframe(spark, schemas.DAILY_PLAY_TIME, rows)
    )

    (max_sketch_bytes,) = sketches_df.agg(F.max(F.length("players"))).first()
    assert max_sketch_bytes <= 2**estimates.PLAYER_SKETCH_BITS + SKETCH_HEADER_BYTES
    assert_active_players(estimates.estimate_active_players(sketches_df), rows)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    hot_key_counts = {"guest": 60_000, "": 2_000, "Guest ": 2_001, "🎮": 5_000}
    keys = [
        *Counter({**hot_key_counts, "lukewarm": 999}).elements(),
        *map(str, range(130_000)),
        *[None] * 9_000,
    ]
    random.Random(2).shuffle(keys)

    result_rows = estimates.estimate_hot_keys(
        create_dataframe(spark, "record_key string", [(key,) for key in keys])
    ).collect()

    assert sorted(row.record_key for row in result_rows) == sorted(hot_key_counts)
    for key, estimated_rows, total_rows in result_rows:
        assert total_rows == 200_000
        assert abs(estimated_rows - hot_key_counts[key]) <= 0.0025 * total_rows
