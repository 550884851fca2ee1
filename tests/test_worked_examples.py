"""Edge-case tests that run queries on small inputs and compare the results with hand-computed rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from playtally import schemas
from playtally.plans.catalog import QUERIES
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    make_daily_row,
    event,
    event_json,
    datetime_at,
    make_raw_record,
    make_record,
    make_request,
    update,
    write_tables,
)

# TILDE sorts before DIE in UTF-8, but after it in UTF-16.
TILDE, DIE = "～", "🎲"
JAN_29 = date(2024, 1, 29)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
EXAMPLES = {}


def register_example(query, expected, **tables):
    EXAMPLES[query] = (tables, expected)


def date_from_offset(days):
    """Return the date the given number of days after DAY_1, which is a Monday."""
    return DAY_1 + timedelta(days)


def make_minute_range(start, count):
    return [start + timedelta(minutes=offset) for offset in range(count)]


def make_play_events(start, minutes, user="u1", game="g1", role=None):
    return [
        event(event_time, user, game, role)
        for event_time in make_minute_range(start, minutes)
    ]


def make_restriction_request(
    request_id, time_str="10:00", game="g1", user="u1", day=DAY_1
):
    return make_request(
        request_id, "restriction", user, game, day, datetime_at(DAY_1, time_str)
    )


def make_play_time_request(request_id, requested_at, game="g1", user="u1"):
    return make_request(request_id, "play_time", user, game, DAY_1, requested_at)


register_example(
    "user_daily_totals",
    [
        ("u1", DAY_1, 121, 2, 61, 0),
        ("u1 ", DAY_1, 0, 0, 0, 120),
        ("u1", DAY_2, 119, 1, 119, 1),
    ],
    daily_play_time=[
        *(make_daily_row(minutes, game=str(minutes)) for minutes in (0, 60, 61)),
        make_daily_row(0, "u1 "),
        make_daily_row(119, day=DAY_2),
    ],
)
register_example(
    "play_time_rollup",
    [
        *(
            (*period, *metrics)
            for period in [("day", JAN_31), ("month", DAY_1)]
            for metrics in [
                ("g1", 60, 1, 1, 1),
                ("", 59, 1, 1, 0),
                (None, 119, 1, 1, 1),
            ]
        ),
        *(
            (grain, FEB_1, game, 1, 1, 1, 0)
            for grain in ("day", "month")
            for game in ("g1", None)
        ),
        ("week", JAN_29, "g1", 61, 1, 2, 1),
        ("week", JAN_29, "", 59, 1, 1, 0),
        ("week", JAN_29, None, 120, 1, 2, 1),
    ],
    daily_play_time=[
        make_daily_row(60, day=JAN_31),
        make_daily_row(59, game="", day=JAN_31),
        make_daily_row(1, day=FEB_1),
        make_daily_row(0, "u2", day=FEB_1),
    ],
)
register_example(
    "trailing_week_minutes",
    [
        ("u1", date_from_offset(0), 1, 1, 1, 0),
        ("u1", date_from_offset(6), 2, 3, 2, 0),
        ("u1", date_from_offset(7), 4, 6, 2, 1),
        ("u1", date_from_offset(13), 0, 4, 1, 3),
        ("u1", date_from_offset(14), 8, 8, 1, 6),
    ],
    daily_play_time=[
        make_daily_row(minutes, day=date_from_offset(n))
        for n, minutes in {0: 1, 6: 2, 7: 4, 13: 0, 14: 8}.items()
    ],
)
register_example(
    "top_players_per_game",
    [
        ("g1", DAY_1, 1, "z", 61, 0),
        *(
            ("g1", DAY_1, rank, user, 60, 1)
            for rank, user in enumerate(f"ABCDEFaé{TILDE}", 2)
        ),
        ("g1", date_from_offset(7), 1, "z", 1, 0),
    ],
    daily_play_time=[
        *(make_daily_row(60, user) for user in f"{DIE}{TILDE}éaFEDCBA"),
        *(
            make_daily_row(minutes, "z", day=date_from_offset(n))
            for n, minutes in {0: 59, 6: 2, 7: 1}.items()
        ),
        make_daily_row(0, "idle", day=date_from_offset(7)),
    ],
)
register_example(
    "cohort_retention",
    [
        (date_from_offset(0), True, 0, 2, 2, 1.0),
        (date_from_offset(0), True, 1, 2, 0, 0.0),
        (date_from_offset(0), True, 2, 2, 1, 0.5),
        (date_from_offset(7), False, 0, 1, 1, 1.0),
        (date_from_offset(7), False, 1, 1, 1, 1.0),
    ],
    daily_play_time=[
        make_daily_row(60),
        make_daily_row(1, day=date_from_offset(14)),
        *(make_daily_row(40, "u2", game, date_from_offset(6)) for game in "abc"),
        *(
            make_daily_row(minutes, "u3", day=date_from_offset(n))
            for n, minutes in {0: 0, 7: 59, 14: 60, 21: 0}.items()
        ),
    ],
)
register_example(
    "games_sharing_daily_limit",
    [
        ("a", TILDE, 1, 1, 1, 1 / 3),
        ("a", DIE, 1, 1, 1, 1 / 2),
        (TILDE, DIE, 2, 1, 1, 2 / 3),
    ],
    daily_play_time=[
        *(
            make_daily_row(minutes, game=game)
            for game, minutes in {TILDE: 1, DIE: 1, "a": 118}.items()
        ),
        *(
            make_daily_row(minutes, game=game, day=DAY_2)
            for game, minutes in {TILDE: 59, DIE: 60}.items()
        ),
        *(
            make_daily_row(minutes, "u2", game)
            for game, minutes in {TILDE: 5, DIE: 0}.items()
        ),
    ],
)
register_example(
    "limit_streaks",
    [
        ("u1", date_from_offset(0), date_from_offset(1), 2, 180, False),
        ("u1", date_from_offset(3), date_from_offset(3), 1, 60, False),
        ("u2", date_from_offset(4), date_from_offset(4), 1, 60, True),
    ],
    daily_play_time=[
        *(
            make_daily_row(minutes, day=date_from_offset(n))
            for n, minutes in {0: 60, 3: 60, 4: 59}.items()
        ),
        *(make_daily_row(40, game=game, day=date_from_offset(1)) for game in "abc"),
        make_daily_row(60, "u2", day=date_from_offset(4)),
    ],
)

_FIVE_LATER = datetime_at(DAY_2, "00:02:30.5")
_TOO_LATE = datetime_at(DAY_2, "00:07:30.500001")
register_example(
    "play_sessions",
    [
        ("u1", "g1", datetime_at(DAY_1, "23:57"), _FIVE_LATER, 3, 2, 330),
        ("u1", "g1", _TOO_LATE, _TOO_LATE, 1, 1, 0),
    ],
    play_events=[
        event(event_time, role=role)
        for event_time in (
            datetime_at(DAY_1, "23:57"),
            datetime_at(DAY_1, "23:57:30.5"),
            _FIVE_LATER,
            _TOO_LATE,
        )
        for role in ("r1", None)
    ],
)
register_example(
    "peak_concurrent_players",
    [("g1", DAY_1, 2, datetime_at(DAY_1, "10:01"), 5, 5 / 1440)],
    play_events=[
        event(datetime_at(DAY_1, time_str), user)
        for time_str, users in {
            "10:00": "a",
            "10:00:59.999999": "a",
            "10:01": "aA",
            "10:02:30": "Ab",
        }.items()
        for user in users
    ],
)
register_example(
    "local_hour_profile",
    [
        (
            "g1",
            weekday,
            hour,
            *{(1, 0): (3, 2, 0.75), (7, 23): (1, 1, 0.25)}.get(
                (weekday, hour), (0, 0, 0.0)
            ),
        )
        for weekday in range(1, 8)
        for hour in range(24)
    ],
    play_events=[
        *make_play_events(datetime_at(date_from_offset(6), "16:59"), 2),
        event(datetime_at(date_from_offset(6), "17:00"), "u2"),
        event(datetime_at(date_from_offset(-1), "17:00")),
    ],
)
register_example(
    "local_day_totals",
    [("u1", DAY_1, 1, 0, 0, 61, False), ("u1", DAY_2, 120, 60, 61, 60, True)],
    play_events=[
        event(datetime_at(DAY_1, "16:59:59")),
        *make_play_events(datetime_at(DAY_1, "23:00"), 120),
    ],
)
register_example(
    "simultaneous_play",
    [("u1", DAY_1, 120, 119, 1, 2, True), ("u3", DAY_1, 3, 1, 1, 3, False)],
    play_events=[
        *make_play_events(datetime_at(DAY_1, "10:00"), 60),
        *make_play_events(datetime_at(DAY_1, "10:59"), 60, game="g2"),
        event(datetime_at(DAY_1, "10:00:59"), "u2"),
        event(datetime_at(DAY_1, "10:01"), "u2", "g2"),
        *(event(datetime_at(DAY_1), "u3", game) for game in "abc"),
    ],
)
register_example(
    "next_game_after_limit",
    [
        (
            "u1",
            "g1",
            DAY_1,
            datetime_at(DAY_1, "10:59:30"),
            1,
            TILDE,
            datetime_at(DAY_1, "10:59:30.000001"),
        ),
        ("u2", "g1", DAY_1, datetime_at(DAY_1, "23:59"), 0, None, None),
    ],
    play_events=[
        *make_play_events(datetime_at(DAY_1, "10:00:30"), 61),
        *(
            event(datetime_at(DAY_1, f"10:59:{s}"), game=game)
            for s in ("10", "30", "30.000001")
            for game in (DIE, TILDE)
        ),
        *make_play_events(datetime_at(DAY_1, "23:00"), 60, "u2"),
        event(datetime_at(DAY_2), "u2", "g2"),
        *make_play_events(datetime_at(DAY_1), 59, "u3"),
    ],
)
register_example(
    "linked_accounts",
    [
        ("b", "B", 3, 1),
        ("c", "B", 3, 2),
        ("B", "B", 3, 1),
        *((user, user, 1, 0) for user in "def"),
    ],
    play_events=[
        *(
            event(datetime_at(DAY_1), user_role[0], role=user_role[1:])
            for user_role in ["b1", "c1", "c2", "B2", "e", "f"]
        ),
        event(datetime_at(DAY_1), "d", "g2"),
        event(None, "a"),
    ],
)
register_example(
    "linked_account_totals",
    [("a", DAY_1, 2, 60, True), ("a", DAY_2, 2, 59, False), ("a", DAY_3, 1, 60, False)],
    play_events=[
        *make_play_events(datetime_at(DAY_1, "10:00"), 30, "a", role="shared"),
        *make_play_events(datetime_at(DAY_1, "10:30"), 30, "b", role="shared"),
        *make_play_events(datetime_at(DAY_2, "10:00"), 30, "a"),
        *make_play_events(datetime_at(DAY_2, "10:29"), 30, "b"),
        *make_play_events(datetime_at(DAY_3), 60, "b"),
        *make_play_events(datetime_at(DAY_3), 60, "alone"),
    ],
)

register_example(
    "limit_what_if",
    [
        (game_limit, total_limit, 3, *denials)
        for game_limits, total_limits, denials in [
            ((30, 60), (60, 120), (2, 1, 1)),
            ((30, 60), (180, 240), (1, 1, 0)),
            ((90, 120), (60, 120), (2, 1, 2)),
            ((90, 120), (180, 240), (0, 0, 0)),
        ]
        for game_limit in game_limits
        for total_limit in total_limits
    ],
    daily_play_time=[make_daily_row(60), make_daily_row(60, game="g2")],
    service_requests=[
        make_restriction_request(1),
        make_restriction_request(2, game=""),
        make_restriction_request(3, user="u2"),
        make_restriction_request(4, game=None),
    ]
    * 2,
)
register_example(
    "restriction_at_request_time",
    [
        (1, "u1", "g1", 59, 119, True),
        (2, "u1", "g1", 60, 120, False),
        (3, "u1", "g3", 0, 120, False),
        (4, "u1", "g1", 0, 0, True),
    ],
    play_events=[
        *make_play_events(datetime_at(DAY_1, "10:00:30"), 60),
        *make_play_events(datetime_at(DAY_1, "10:00"), 60, game="g2"),
    ],
    service_requests=[
        make_restriction_request(1, "10:59:29.999"),
        make_restriction_request(2, "10:59:30"),
        make_restriction_request(3, "10:59:30", "g3"),
        make_restriction_request(4, "12:00", day=DAY_2),
    ],
)
register_example(
    "restriction_missed_by_delay",
    [(2, 59, 60, True), (3, 59, 60, False)],
    topic_records=[
        *(
            make_record(offset, event_time)
            for offset, event_time in enumerate(
                make_minute_range(datetime_at(DAY_1, "10:00"), 59)
            )
        ),
        make_record(99, datetime_at(DAY_1, "10:59"), sent=datetime_at(DAY_1, "11:05")),
    ],
    service_requests=[
        make_restriction_request(1, "10:58:59.999"),
        make_restriction_request(2, "10:59"),
        make_restriction_request(3, "11:04:59.999", "g2"),
        make_restriction_request(4, "11:05"),
    ],
)
register_example(
    "limit_enforcement_audit",
    [("g1", DAY_1, 59, 2, 2, 1), ("g2", DAY_1, 0, 1, 58, 1)],
    play_events=[
        *make_play_events(datetime_at(DAY_1, "10:00"), 62),
        *make_play_events(datetime_at(DAY_1, "12:00"), 59, game="g2"),
        event(datetime_at(DAY_1, "10:00"), "u2"),
    ],
    service_requests=[
        make_restriction_request(1, "10:00"),
        make_restriction_request(2, "10:59"),
        make_restriction_request(3, "12:57", "g2"),
        make_restriction_request(4, "09:00", user="u2", day=DAY_2),
    ],
)
register_example(
    "play_time_responses",
    [
        (1, "u1", "exact", [(DIE, 0)]),
        (2, "u1", "fallback_all", [(TILDE, 7), (DIE, 0)]),
        (3, "u1", "all", [(TILDE, 7), (DIE, 0)]),
        (4, "U1", "fallback_all", []),
        (5, "U1", "all", []),
    ],
    daily_play_time=[
        make_daily_row(0, game=DIE),
        make_daily_row(7, game=TILDE),
        make_daily_row(9, day=DAY_2),
    ],
    service_requests=[
        make_request(request_id, "play_time", *request_args)
        for request_id, request_args in enumerate(
            [("u1", DIE), ("u1", "g1"), ("u1", ""), ("U1", "g1"), ("U1", None)], 1
        )
    ],
)
_CACHE_AUDIT_CASES = {
    "user_game_time:u1:g1": ('{"distinct_minutes": 5}', "service", 5, 5, "fresh"),
    "game_time:u1:g1": ("004", "processor", 4, 5, "stale"),
    "game_time:a:b:c": ("1", "processor", 1, None, "ambiguous"),
    "game_time:u9:g1": ("9" * 18, "processor", 10**18 - 1, None, "orphan"),
    "game_time:u8:g1": ("1" * 19, "processor", None, None, "unreadable"),
    "user_game_time:a:b:c": ("1", "service", None, None, "unreadable"),
}
register_example(
    "cache_staleness_audit",
    [
        (f"{key}:{DAY_1}", *expected)
        for key, (_, *expected) in _CACHE_AUDIT_CASES.items()
    ],
    daily_play_time=[
        make_daily_row(5),
        make_daily_row(1, "a:b", "c"),
        make_daily_row(1, "a", "b:c"),
    ],
    cache_entries=[
        ("x", "1", datetime_at(DAY_1)),
        *(
            (f"{key}:{DAY_1}", row[0], datetime_at(DAY_1))
            for key, row in _CACHE_AUDIT_CASES.items()
        ),
    ],
)
register_example(
    "cache_hit_rates",
    [(DAY_1, 5, 2, 2, 1, 0.4)],
    cache_entries=[
        (f"user_game_time:u1:g1:{DAY_1}", "", datetime_at(DAY_2, "10:00")),
        (f"game_time:u1:g1:{DAY_1}", "", datetime_at(DAY_2, "11:00")),
    ],
    service_requests=[
        make_play_time_request(1, datetime_at(DAY_1, "09:59:59.999")),
        make_play_time_request(2, datetime_at(DAY_1, "10:00")),
        make_play_time_request(3, datetime_at(DAY_2, "09:59:59.999")),
        make_play_time_request(4, datetime_at(DAY_2, "10:00")),
        make_play_time_request(5, datetime_at(DAY_2, "11:00")),
        make_play_time_request(6, datetime_at(DAY_2), game=""),
    ],
)

register_example(
    "topic_partition_health",
    [
        (0, datetime_at(DAY_1), 7, 6, 2, 3, 6, 3),
        (0, datetime_at(DAY_1, "01:00"), 1, 1, 0, 1, 0, 0),
    ],
    topic_records=[
        *(make_raw_record(offset, "é") for offset in (1, 1, 2)),
        make_raw_record(3, "é", datetime_at(DAY_1, "00:59:59.999")),
        *(
            make_raw_record(offset, value, key=None)
            for offset, value in {4: None, 5: None, 6: ""}.items()
        ),
        make_raw_record(7, None, datetime_at(DAY_1, "01:00"), key=None),
    ],
)
_MIDNIGHT_BOUNDARY_RECORDS = [
    make_record(10, datetime_at(DAY_1, "10:00")),
    make_record(20, datetime_at(DAY_2, "00:00:04.999")),
    make_raw_record(30, "", datetime_at(DAY_2)),
    make_record(40, datetime_at(DAY_1, "10:01")),
    make_record(50, datetime_at(DAY_2, "00:00:05")),
    make_record(60, datetime_at(DAY_1, "10:02")),
    make_record(70, datetime_at(DAY_1, "10:03"), partition=1),
]
register_example(
    "replay_offset_ranges",
    [
        (0, DAY_1, 10, 60, 3, 6, 50),
        (0, DAY_2, 20, 50, 2, 4, None),
        (1, DAY_1, 70, 70, 1, 1, None),
    ],
    topic_records=_MIDNIGHT_BOUNDARY_RECORDS * 2,
)
register_example(
    "on_time_final_minutes",
    [make_daily_row(3)],
    topic_records=_MIDNIGHT_BOUNDARY_RECORDS,
)
register_example(
    "on_time_running_minutes",
    [make_daily_row(2, label="00:00"), make_daily_row(1, day=DAY_2, label="00:00")],
    topic_records=_MIDNIGHT_BOUNDARY_RECORDS,
)
register_example(
    "time_basis_differences",
    [("u1", "g1", DAY_1, 2, 0), ("u1", "g1", DAY_2, 1, 2)],
    topic_records=[
        *(
            make_record(offset, event_time, sent=datetime_at(DAY_2, "12:00"))
            for offset, event_time in enumerate(
                make_minute_range(datetime_at(DAY_1, "10:00"), 2)
            )
        ),
        make_record(5, datetime_at(DAY_2, "10:00")),
        make_record(6, datetime_at(DAY_3)),
    ],
)

register_example(
    "stream_late_drop",
    [("u1", "g1", DAY_1, 2), ("u1", "g1", DAY_2, 1)],
    topic_records=[
        make_record(1, datetime_at(DAY_1, "10:00")),
        make_record(2, datetime_at(DAY_2, "00:00:04.999")),
        make_record(3, datetime_at(DAY_3, "00:00:05"), partition=1),
        make_record(4, datetime_at(DAY_1, "10:01"), sent=datetime_at(DAY_3, "23:00")),
        make_record(
            5, datetime_at(DAY_1, "10:02"), sent=datetime_at(date_from_offset(3))
        ),
        make_record(
            6, datetime_at(DAY_2, "10:02"), sent=datetime_at(date_from_offset(3))
        ),
    ],
)
register_example(
    "stream_stop_and_resume",
    [("u1", "g1", DAY_1, 1, 2), ("u2", "g1", DAY_1, None, 1)],
    topic_records=[
        make_record(1, datetime_at(DAY_1, "11:59:59.999")),
        make_record(2, datetime_at(DAY_1, "12:00"), "u2"),
        make_record(3, datetime_at(DAY_1, "11:59"), sent=datetime_at(DAY_1, "13:00")),
        make_record(4, datetime_at(DAY_1, "13:00")),
        make_raw_record(5, None, datetime_at(date_from_offset(3), "12:00")),
    ],
)
register_example(
    "stream_cache_outage",
    [
        ("stale", "g1", DAY_1, 2, 1),
        ("missing", "g1", DAY_2, 1, None),
        ("healed", "g1", DAY_2, 1, 1),
        ("a:b", "c", DAY_3, 2, 2),
        ("a", "b:c", DAY_3, 1, 2),
    ],
    topic_records=[
        make_record(1, datetime_at(DAY_1, "11:59:59.999"), "stale"),
        make_record(2, datetime_at(DAY_1, "12:00"), "stale"),
        make_record(3, datetime_at(DAY_2, "11:59:59.999"), "missing"),
        make_record(4, datetime_at(DAY_2, "11:00"), "healed"),
        make_record(
            5, datetime_at(DAY_2, "11:00"), "healed", sent=datetime_at(DAY_2, "12:00")
        ),
        make_record(6, datetime_at(DAY_3, "11:00"), "a:b", "c"),
        make_record(7, datetime_at(DAY_3, "11:01"), "a:b", "c"),
        make_record(8, datetime_at(DAY_3, "12:00"), "a", "b:c"),
    ],
)
register_example(
    "stream_unique_events",
    [
        ("u1", "r1", "g1", datetime_at(DAY_1, "10:00:00.001"), DAY_1),
        ("u1", "r1", "g1", datetime_at(DAY_1, "10:00:00.002"), DAY_1),
        ("u1", None, "g1", datetime_at(DAY_1, "10:00:00.002"), DAY_1),
    ],
    topic_records=[
        make_record(1, datetime_at(DAY_1, "10:00:00.001")),
        make_record(
            2,
            datetime_at(DAY_1, "10:00:00.001999"),
            sent=datetime_at(DAY_3),
            partition=2,
        ),
        make_record(3, datetime_at(DAY_1, "10:00:00.002")),
        make_raw_record(4, event_json(datetime_at(DAY_1, "10:00:00.002"), role=None)),
        make_raw_record(
            5, '{"game_id":"g1","user_id":"u1","event_time":"2024-01-01T10:00:00.002"}'
        ),
    ],
)
register_example(
    "stream_updates_to_cache",
    [
        (f"game_time:u1:g1:{DAY_1}", "0", datetime_at(DAY_2, "00:00:01")),
        (f"game_time:a:b:c:{DAY_1}", "2", datetime_at(DAY_3)),
    ],
    daily_updates=[
        update(2, 0, datetime_at(DAY_1, "00:00:01")),
        update(1, 50, datetime_at(DAY_2)),
        update(3, 7, datetime_at(DAY_1), user="expired"),
        update(4, 9, datetime_at(DAY_2), user="a", game="b:c"),
        update(5, 2, datetime_at(DAY_2), user="a:b", game="c"),
        update(6, 1, datetime_at(DAY_3), user=None),
    ],
)
register_example(
    "stream_user_totals",
    [("u1", DAY_1, 120, 1, True, 3), ("u2", DAY_1, 119, 1, False, 4)],
    daily_play_time=[
        make_daily_row(100),
        make_daily_row(60, game="g2"),
        make_daily_row(500, "u3"),
    ],
    daily_updates=[
        update(2, 59),
        update(1, 200),
        update(3, 1, game="g3"),
        update(4, 119, user="u2"),
        update(5, 9, game=None),
    ],
)
register_example(
    "stream_denial_rates",
    [
        (datetime_at(DAY_1, "10:00"), "g1", 4, 2, 2, 3, 0.75),
        (datetime_at(DAY_1, "11:00"), "g1", 1, 0, 0, 0, 0.0),
    ],
    daily_play_time=[
        make_daily_row(minutes, user, game)
        for user, minutes_per_game in {
            "a": (60, 59),
            "b": (59, 61),
            "c": (60, 60),
            "d": (59, 60),
        }.items()
        for game, minutes in zip(("g1", "g2"), minutes_per_game, strict=True)
    ],
    service_requests=[
        *(
            make_restriction_request(request_id, "10:59:59.999", user=user)
            for request_id, user in enumerate("abcd")
        ),
        *[make_restriction_request(9, "11:00", user="c", day=DAY_2)] * 2,
    ],
)
register_example(
    "stream_play_after_check",
    [
        (1, "u1", "g1", datetime_at(DAY_1, "23:55:00.000999"), 0),
        (1, "u1", "g1", datetime_at(DAY_2, "00:05"), 600_000),
        (2, "u1", "g1", datetime_at(DAY_2, "00:05"), 540_000),
        (2, "u1", "g1", datetime_at(DAY_2, "00:05:00.000001"), 540_000),
    ],
    service_requests=[
        make_restriction_request(1, "23:55"),
        make_restriction_request(2, "23:56", day=DAY_3),
        make_restriction_request(3, "23:55", "g2"),
    ]
    * 2,
    play_events=[
        event(datetime_at(*day_and_time), role=role)
        for day_and_time in [
            (DAY_1, "23:55"),
            (DAY_1, "23:55:00.000999"),
            (DAY_2, "00:05"),
            (DAY_2, "00:05:00.000001"),
        ]
        for role in ("r1", "r2")
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected query. Use a thread pool because small queries mostly wait on query planning."""

    def run_query(query, tmp_dir):
        data_dir = write_tables(
            tmp_dir, dict.fromkeys(schemas.SCHEMAS_BY_TABLE, ()) | EXAMPLES[query][0]
        )
        return to_multiset(QUERIES[query](spark.newSession(), data_dir))

    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(run_query, query, tmp_path_factory.mktemp(query))
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == to_multiset(EXAMPLES[query][1])
