from collections import Counter

import pytest

from playtally import Limits, schemas
from playtally.jobs import one_user, service
from playtally.operators.limit_checks import answer_from_table, answer_from_updates
from playtally.operators.limit_effects import split_allowed_and_excess
from playtally.operators.requests import filter_limit_checks
from playtally.plans import inputs, plain_sql
from playtally.plans.service import restriction_at_request_time
from playtally.session import session_settings
from tests.awkward_tables import awkward_tables
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    make_daily_row,
    create_dataframe,
    datetime_at,
    make_request,
    run_duckdb_query,
    update,
)

# Each case: (the day's stored minutes by game, requested game, expected (game minutes, total minutes, can_play)).
CASES = [
    ({}, "g1", (0, 0, True)),
    ({"g1": 59}, "g1", (59, 59, True)),
    ({"g1": 60}, "g1", (60, 60, False)),
    ({"g1": 59, "g2": 60}, "g1", (59, 119, True)),
    ({"g1": 59, "g2": 61}, "g1", (59, 120, False)),
    ({"g1": 70}, "g2", (0, 70, True)),
    ({"g1": 70, "g2": 50}, "g3", (0, 120, False)),
    ({"": 60}, "", (60, 60, False)),
]
STORED_ROWS = [
    make_daily_row(minutes, f"u{case_id}", game)
    for case_id, (minutes_by_game, _, _) in enumerate(CASES)
    for game, minutes in minutes_by_game.items()
]
STORED_ROWS.append(make_daily_row(500, "u0", day=DAY_2))


def make_limit_checks(spark, requests):
    return filter_limit_checks(
        create_dataframe(spark, schemas.SERVICE_REQUESTS, requests)
    )


def test_denies_play_when_limit_is_exactly_reached(spark):
    requests = [
        make_request(case_id, "restriction", f"u{case_id}", game)
        for case_id, (_, game, _) in enumerate(CASES)
    ]

    answers_df = answer_from_table(
        make_limit_checks(spark, requests),
        create_dataframe(spark, schemas.DAILY_PLAY_TIME, STORED_ROWS),
    )

    expected = [
        (case_id, f"u{case_id}", game, DAY_1, *answer)
        for case_id, (_, game, answer) in enumerate(CASES)
    ]
    assert to_multiset(answers_df) == to_multiset(expected)


def test_single_user_limit_check_matches_batch(spark, at):
    table_path = at.add("daily_play_time", STORED_ROWS)

    for case_id, (_, game, expected) in enumerate(CASES):
        assert to_multiset(
            one_user.can_play(spark, table_path, f"u{case_id}", game, DAY_1)
        ) == to_multiset([(f"u{case_id}", *expected)])


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="at least one minute"):
        Limits(per_game=0)


def test_rerun_with_different_limits_overwrites_answers(spark, at):
    invalid_request = make_request(2, "restriction", game=None)
    requests_path = at.add(
        "service_requests",
        [make_request(1, "restriction"), invalid_request, make_request(3, "play_time")]
        * 2,
    )
    table_path = at.add("daily_play_time", [make_daily_row(30)])

    for limits, can_play in [(Limits(), True), (Limits(per_game=30), False)]:
        answers_table = service.answer_limit_checks(
            spark, requests_path, table_path, at("answers"), at("invalid"), limits
        )
        assert to_multiset(
            answers_table.read().select("request_id", "can_play")
        ) == to_multiset([(1, can_play)])

    assert to_multiset(
        spark.read.parquet(at("invalid")).select("request_id")
    ) == to_multiset([(2,)])


def test_block_list_export_rejects_existing_output(spark, at):
    table_path = at.add(
        "daily_play_time",
        [
            make_daily_row(60),
            make_daily_row(90, day=DAY_2),
            make_daily_row(60, "u2", day=DAY_2),
        ],
    )

    assert (
        service.export_block_list(spark, table_path, at("blocked")).read().count() == 3
    )
    with pytest.raises(FileExistsError):
        service.export_block_list(spark, table_path, at("blocked"), Limits(per_game=90))
    block_list = service.export_block_list(
        spark, table_path, at("fewer"), Limits(per_game=90)
    )

    assert to_multiset(block_list.read()) == to_multiset(
        [("u1", DAY_2, 90, False, ["g1"])]
    )
    assert block_list.dates() == [str(DAY_2)]


def test_stale_out_of_order_update_is_ignored(spark):
    updates = [
        update(1, 10, datetime_at(DAY_1, "10:00")),
        update(3, 60, datetime_at(DAY_1, "11:00")),
        update(2, 20, datetime_at(DAY_1, "12:00")),
    ]
    request_times = ["09:59:59.999", "10:00", "11:00", "12:00"]
    requests = [
        make_request(i, "restriction", asked=datetime_at(DAY_1, request_time))
        for i, request_time in enumerate(request_times)
    ]

    answers_df = answer_from_updates(
        make_limit_checks(spark, requests),
        create_dataframe(spark, schemas.DAILY_UPDATES, updates),
    )

    assert to_multiset(
        answers_df.select("request_id", "current_game_time")
    ) == to_multiset([(0, 0), (1, 10), (2, 60), (3, 60)])


@pytest.mark.parametrize("tasks", [1, 300])
def test_point_in_time_answers_are_independent_of_salting(spark, data_dirs, tasks):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        answers = to_multiset(restriction_at_request_time(spark, data_dirs["awkward"]))

    assert answers == to_multiset(
        run_duckdb_query(
            data_dirs["awkward"],
            plain_sql.build_statement("restriction_at_request_time"),
        )
    )


@pytest.mark.parametrize("limits", [Limits(), Limits(10, 25), Limits(30, 20)])
def test_excess_matches_minute_by_minute_limit_enforcement(spark, data_dirs, limits):
    active_minutes = {
        (event_time.replace(second=0, microsecond=0), game, user)
        for user, _, game, event_time in awkward_tables()["play_events"]
        if None not in (user, game, event_time)
    }
    played_per_game = Counter()
    allowed_per_game = Counter()
    allowed_per_day = Counter()
    for minute, game, user in sorted(active_minutes):
        game_key = (user, game, minute.date())
        day_key = (user, minute.date())
        played_per_game[game_key] += 1
        if (
            allowed_per_game[game_key] < limits.per_game
            and allowed_per_day[day_key] < limits.per_day
        ):
            allowed_per_game[game_key] += 1
            allowed_per_day[day_key] += 1

    result_df = split_allowed_and_excess(
        inputs.read_play_events(spark, data_dirs["awkward"]), limits
    )

    assert to_multiset(result_df) == to_multiset(
        [
            (*key, count, allowed_per_game[key], count - allowed_per_game[key])
            for key, count in played_per_game.items()
        ]
    )
