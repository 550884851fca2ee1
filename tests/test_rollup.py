"""Tests for the daily, weekly and monthly player rollups."""

import re
from datetime import date

from playtally import schemas
from playtally.operators.daily_reports import rollup_by_period
from tests.support import (
    to_multiset,
    make_daily_row,
    create_dataframe,
    get_physical_plan,
)

JANUARY = date(2024, 1, 1)
MONDAY = date(2024, 1, 29)
WEDNESDAY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
ROWS = [
    make_daily_row(60, day=WEDNESDAY),
    make_daily_row(1, game="g2", day=WEDNESDAY),
    make_daily_row(2, day=FEBRUARY),
    make_daily_row(0, "u2", day=WEDNESDAY),
    make_daily_row(4, "u2", day=FEBRUARY),
]


def test_counts_players_with_one_sort_and_no_aggregation_on_user_id(spark):
    plan = get_physical_plan(
        rollup_by_period(create_dataframe(spark, schemas.DAILY_PLAY_TIME, ROWS))
    )

    aggregates = re.findall(r"Aggregate\(.*", plan)
    assert aggregates
    assert not any("user_id" in aggregate for aggregate in aggregates)
    assert len(re.findall("- Sort ", plan)) == 1


def test_counts_player_once_per_period_when_week_spans_two_months(spark):
    rollup_df = rollup_by_period(create_dataframe(spark, schemas.DAILY_PLAY_TIME, ROWS))

    assert to_multiset(
        rollup_df.filter("game_id IS NULL").drop("game_id")
    ) == to_multiset(
        [
            ("day", WEDNESDAY, 61, 1, 1, 1),
            ("day", FEBRUARY, 6, 2, 2, 0),
            ("week", MONDAY, 67, 2, 3, 1),
            ("month", JANUARY, 61, 1, 1, 1),
            ("month", FEBRUARY, 6, 2, 2, 0),
        ]
    )
