"""Small input tables covering many edge cases. All IDs and malformed payloads are synthetic.

The dates include 2024-03-10, when daylight saving time skips the 02:00 hour in the test session's time zone.
"""

import functools
import json
import random
from datetime import date, datetime, timedelta

from tests.support import (
    make_daily_row,
    event,
    event_json,
    datetime_at,
    make_raw_record,
    make_request,
    update,
)

USERS = [
    "guest",
    "ann",
    "Ann",
    "ann ",
    "a-b",
    "a",
    "a:b",
    "é",
    "é",
    "～",
    "🎮",
    'q"\\',
    "",
    "u" * 310,
]
GAMES = ["chess", "Chess", "b-c", "c", "b:c", "", "null", "42", "～", "🎲"]
DAYS = [date(2024, 3, 7) + timedelta(days=offset) for offset in range(6)]
COLLIDING_IDS = [("a:b", "c"), ("a", "b:c"), ("a-b", "c"), ("a", "b-c")]

MINUTE = timedelta(minutes=1)
MILLISECOND = timedelta(milliseconds=1)
MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_RECORD_VALUES = [
    None,
    "",
    " \t\r\n",
    "null",
    "7",
    '[{"user_id": "ann", "game_id": "c", "event_time": "2024-03-08T10:00"}]',
    "{'user_id': 'ann', 'game_id': 'c', 'event_time': '2024-03-08T10:00'}",
    '{"user_id": "ann", "game_id": "c", "event_time": "2024-03-08T10:00"',
    '{"user_id": "ann", "game_id": "c", "event_time": "2024-03-08T10:00"} {}',
    '{"USER_ID": "ann", "game_id": "c", "event_time": "2024-03-08T10:00"}',
    '{"user_id": "ann", "game_id": "c", "event_time": "2024-03-08T10:00Z"}',
    '{"user_id": "ann", "role_id": "r", "game_id": "c", "event_time": "2024-02-30T10:00:00"}',
    ' {"event_time": "2024-03-08T10:01", "game_id": 42, "user_id": true, "more": {"user_id": "x"}}\n',
    '{"user_id":"\\u0061nn","game_id":"c","event_time":"2024-03-08T10:02:59.999999999"}',
]
EDGE_CASE_CACHE_VALUES = [
    "",
    "12",
    "-3",
    "1" * 19,
    "[]",
    '{"distinct_minutes": "5"}',
    '{"distinct_minutes": 5.5}',
    '{"dis',
]
EDGE_CASE_STATES = [
    None,
    "[]",
    "[1, 2",
    "[1440]",
    "[-1]",
    "[3, 3, 0]",
    '["5"]',
    "[1.5]",
    "[null]",
    "null",
    "{}",
    "[1]]",
]


def _generate_play_events(rng):
    rows = []

    def add_events(user, game, start, count, interval=MINUTE, role=None):
        rows.extend(event(start + i * interval, user, game, role) for i in range(count))

    for user, minutes in [("ann", 59), ("Ann", 60), ("ann ", 61)]:
        add_events(user, "chess", datetime_at(DAYS[3], "01:30:10"), minutes)
        add_events(user, "🎲", datetime_at(DAYS[3], "01:30:10"), 60)
        add_events(user, "～", datetime_at(DAYS[3], "02:29:40"), minutes - 59)
    add_events("a", "c", datetime_at(DAYS[1], "22:50"), 135)
    add_events("a-b", "c", datetime_at(DAYS[2], "16:50"), 4, interval=5 * MINUTE)
    add_events(
        "a:b", "c", datetime_at(DAYS[2], "16:50"), 4, interval=5 * MINUTE + MICROSECOND
    )
    add_events(
        "guest",
        "chess",
        datetime_at(DAYS[2], "23:59:59.9995"),
        4,
        interval=250 * MICROSECOND,
    )
    add_events("guest", "chess", datetime(1969, 12, 31, 23, 58, 30, 1500), 3)
    add_events("guest", "chess", datetime(2000, 1, 1), 2)
    for _ in range(70):
        start = datetime_at(
            rng.choice(DAYS[:-1]), rng.choice(["01:40", "16:20", "22:30"])
        )
        start += rng.randrange(3_600_000_000) * MICROSECOND
        user, role = rng.choice([*USERS, *["guest"] * 7]), rng.choice(
            [None, "", "r1", "r2", "r3"]
        )
        add_events(
            user,
            rng.choice(GAMES),
            start,
            rng.choice([1, 3, 20, 95]),
            timedelta(seconds=45),
            role,
        )
    for null_index in range(4):
        rows += [
            (*row[:null_index], None, *row[null_index + 1 :])
            for row in rng.sample(rows, 4)
        ]
    return rows


def _truncate_to_millis(timestamp):
    return timestamp - timestamp.microsecond % 1000 * MICROSECOND


def _generate_topic_records(rng, events):
    delays = [
        timedelta(seconds=seconds)
        for seconds in [*[1] * 12, -120, 7, 90, 4_000, 100_000]
    ]
    messages = [
        (datetime_at(DAYS[1], "10:05"), None, value)
        for value in EDGE_CASE_RECORD_VALUES
    ]
    for user, role, game, event_time in events:
        record_time = max(
            event_time or datetime_at(DAYS[0]), datetime_at(DAYS[0])
        ) + rng.choice(delays)
        messages.append(
            (
                _truncate_to_millis(record_time),
                user,
                event_json(event_time, user, game, role),
            )
        )
    messages += rng.sample(messages, 30)
    messages.sort(key=lambda message: message[0] + rng.randrange(3) * MINUTE)
    return [
        make_raw_record(
            i * 2_999, value, record_time, key, partition=len(key or "") % 3
        )
        for i, (record_time, key, value) in enumerate(messages)
    ]


def _generate_daily_play_time(rng):
    days = [DAYS[3] - timedelta(days=offset) for offset in range(45) if offset != 9]
    keys = [(user, game, DAYS[3]) for user, game in COLLIDING_IDS]
    for i, user in enumerate(USERS):
        for day in days[i % 3 * 2 : 45 - 2 * i]:
            keys += [
                (user, game, day)
                for game in rng.sample(GAMES, rng.choice([0, 1, 2, 3]))
            ]
    return [
        make_daily_row(
            rng.choice([0, 1, 30, 59, 60, 61]),
            *key,
            label=rng.choice(["00:00", "07:00"]),
        )
        for key in dict.fromkeys(keys)
    ]


def _generate_daily_updates(rng):
    pairs = [
        *COLLIDING_IDS,
        *[("guest", "chess")] * 4,
        ("guest", ""),
        ("ann", "c"),
        ("ann ", "c"),
        (None, "c"),
    ]
    rows = []
    for i in range(400):
        (user, game), day = rng.choice([*pairs, ("ann", None)]), DAYS[1 + i // 100]
        minutes = 2**31 if i % 97 == 0 else rng.choice([0, 30, 59, 60, 60, 61])
        emitted_at = (
            datetime_at(day, "01:50") + (i % 100 // 3 + rng.randrange(3)) * MINUTE
        )
        rows.append(
            update(
                3 * i,
                minutes,
                emitted_at,
                user=user,
                game=game,
                day=day,
                label=f"0{i % 2 * 7}:00",
            )
        )
    return rows


def _generate_service_requests(rng, events, updates):
    samples = [
        (user, game, timestamp) for user, _, game, timestamp in rng.sample(events, 300)
    ]
    samples += [(row[1], row[2], row[-1]) for row in rng.sample(updates, 150)]
    rows = []
    for user, game, timestamp in samples:
        requested_at = _truncate_to_millis(
            timestamp or datetime_at(DAYS[0])
        ) - rng.choice([0 * MINUTE, MILLISECOND, 10 * MINUTE])
        day = requested_at.date() + timedelta(days=rng.choice([0, 0, 0, 0, 1, -1]))
        game = rng.choice([game, game, game, None, "", "unknown"])
        rows.append(
            make_request(
                -len(rows),
                rng.choice(["play_time", "restriction"]),
                user or "",
                game,
                day,
                requested_at,
            )
        )
    return rows


def _generate_cache_entries(rng, requests):
    ttls = [
        -MINUTE,
        0 * MINUTE,
        MILLISECOND,
        timedelta(hours=24),
        timedelta(hours=24) + MILLISECOND,
    ]
    entries = {
        key: ("1", datetime_at(DAYS[-1], "23:00"))
        for key in ["session:9", "game_time:", "game_time:x:y:2024-13-45"]
    }
    for _, _, user, game, day, requested_at in rng.sample(requests, 300):
        minutes = rng.choice([0, 59, 60])
        prefix, value = rng.choice(
            [("user_game_time", {"distinct_minutes": minutes}), ("game_time", minutes)]
        )
        cache_value = (
            rng.choice(EDGE_CASE_CACHE_VALUES)
            if rng.random() < 0.3
            else json.dumps(value)
        )
        entries[f"{prefix}:{user}:{game}:{day}"] = (
            cache_value,
            requested_at + rng.choice(ttls),
        )
    return [(key, *entry) for key, entry in entries.items()]


def _generate_window_states(rng):
    keys = [
        "",
        "lone",
        "-",
        *(f"{user}-{game}" for user in USERS[:6] for game in GAMES[:4]),
    ]
    states = [
        (
            rng.choice(keys),
            datetime_at(rng.choice(DAYS[:2])),
            json.dumps(rng.sample(range(1440), 200)),
        )
        for _ in range(100)
    ]
    states += [
        (key, datetime_at(DAYS[0]), payload)
        for key, payload in zip(keys[2:], EDGE_CASE_STATES, strict=False)
    ]
    return [(2 * i, *state) for i, state in enumerate(states)]


@functools.cache
def awkward_tables():
    """Return ``{table: rows}`` with rows in random order, including duplicates wherever a table allows them."""
    rng = random.Random(7)
    events = _generate_play_events(rng)
    updates = _generate_daily_updates(rng)
    requests = _generate_service_requests(rng, events, updates)
    logs = {
        "play_events": events,
        "topic_records": _generate_topic_records(rng, events),
        "daily_updates": updates,
        "service_requests": requests,
        "window_states": _generate_window_states(rng),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in logs.items()
    }
    tables |= {
        "daily_play_time": _generate_daily_play_time(rng),
        "cache_entries": _generate_cache_entries(rng, requests),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
