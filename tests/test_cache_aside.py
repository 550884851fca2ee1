"""Compare streaming play-time answers with a reference implementation that processes requests sequentially."""

import json
import random
from datetime import timedelta

import pytest

from playtally import schemas
from playtally.jobs import one_user, service
from playtally.operators import as_of, cache_aside
from playtally.sources import layouts
from playtally.sources.cache_table import CacheTable
from playtally.streaming.play_time import serve_play_time
from playtally.streaming.runtime import run_flows
from tests.awkward_tables import COLLIDING_IDS, awkward_tables
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    make_daily_row,
    create_dataframe,
    datetime_at,
    make_request,
    update,
)

DAY = timedelta(days=1)


def parse_cached_minutes(cache_value):
    try:
        minutes = json.loads(cache_value)["distinct_minutes"]
    except (ValueError, TypeError, KeyError):
        return None
    return minutes if type(minutes) is int else None


def simulate_requests_sequentially(tables):
    cache_writes = [
        (expires_at - DAY, 0, 0, key, value)
        for key, value, expires_at in tables["cache_entries"]
    ]
    requests = [
        (row[5], 1, row[0], *row[2:5])
        for row in set(tables["service_requests"])
        if row[1] == "play_time"
    ]
    cache, answers = {}, []
    for now, is_request, request_id, *payload in sorted(
        cache_writes + requests, key=lambda event: event[:3]
    ):
        if not is_request:
            cache[payload[0]] = (now, parse_cached_minutes(payload[1]))
            continue
        user, game, day = payload
        written_at, minutes = cache.get(
            f"user_game_time:{user}:{game}:{day}", (now, None)
        )
        if game and minutes is not None and now < written_at + DAY:
            answers.append((request_id, user, game, minutes, "cache"))
            continue
        visible_updates = [
            row[1:]
            for row in sorted(tables["daily_updates"], key=lambda row: row[0])
            if row[-1] <= now
        ]
        rows = [
            row
            for row in tables["daily_play_time"] + visible_updates
            if (row[0], row[2]) == (user, day)
        ]
        minutes_by_game = {row[1]: row[3] for row in rows if row[1] is not None}
        match_kind = (
            "all"
            if not game
            else "exact" if game in minutes_by_game else "fallback_all"
        )
        for matched_game in [game] if match_kind == "exact" else minutes_by_game:
            answers.append(
                (
                    request_id,
                    user,
                    matched_game,
                    minutes_by_game[matched_game],
                    match_kind,
                )
            )
            cache[f"user_game_time:{user}:{matched_game}:{day}"] = (
                now,
                minutes_by_game[matched_game],
            )
    return answers


def crowded_tables():
    """Build tables with four days of requests for a few colliding cache keys.

    Timestamps fall on three-hour boundaries so that writes and expirations coincide.
    """
    rng = random.Random(5)
    id_pairs = [*COLLIDING_IDS[:2], ("a", "x"), ("a:b", "y")]

    def random_timestamp():
        return datetime_at(DAY_1) + timedelta(hours=3 * rng.randrange(32))

    def random_ids(choices):
        return dict(zip(("user", "game"), rng.choice(choices), strict=True))

    keys = [f"user_game_time:{pair}:{DAY_1}" for pair in ("a:b:c", "a:x", "a:gone")]
    values = ["cut off", '{"distinct_minutes": 500}', '{"distinct_minutes": 600}']
    requested_pairs = [*id_pairs * 9, ("a", "gone"), ("a:b", None)]
    return {
        "daily_play_time": [make_daily_row(1, "a:b", "c")],
        "daily_updates": [
            update(i, 10 + i, random_timestamp(), **random_ids(id_pairs))
            for i in range(24)
        ],
        "service_requests": [
            make_request(
                i, "play_time", asked=random_timestamp(), **random_ids(requested_pairs)
            )
            for i in range(150)
        ],
        "cache_entries": [
            (key, value, random_timestamp() + DAY)
            for key, value in zip(keys, values, strict=True)
        ],
    }


def serve_requests(spark, at, requests):
    requests_path = at.add("service_requests", requests)
    flows = serve_play_time(
        spark,
        requests_path,
        at("daily_updates"),
        at("daily_play_time"),
        at("cache"),
        at("answers"),
    )
    run_flows(flows, at("progress"))
    return to_multiset(
        at.table(spark, "answers", layouts.PLAY_TIME_ANSWERS).drop("as_of_date")
    )


@pytest.mark.parametrize(
    ("make_tables", "instalments"), [(awkward_tables, 1), (crowded_tables, 2)]
)
def test_streaming_answers_match_sequential_reference(
    spark, at, make_tables, instalments
):
    tables = make_tables()
    for name in ("daily_play_time", "daily_updates"):
        at.add(name, tables[name])
    CacheTable(spark, at("cache")).put(
        create_dataframe(spark, schemas.CACHE_ENTRIES, tables["cache_entries"])
    )
    requests = sorted(tables["service_requests"], key=lambda row: (row[5], row[0]))

    for batch_number in range(1, instalments + 1):
        answers = serve_requests(
            spark, at, requests[: len(requests) * batch_number // instalments]
        )

    assert answers == to_multiset(simulate_requests_sequentially(tables))


def test_chained_expirations_do_not_rescan_all_cache_writes(spark, at, monkeypatch):
    game_rows = [make_daily_row(i, "guest", f"g{i}") for i in range(20)]
    all_games_requests = [
        make_request(100 + i, "play_time", "guest", None) for i in range(50)
    ]
    chained_requests = [
        make_request(i, "play_time", asked=datetime_at(DAY_1) + i * timedelta(hours=18))
        for i in range(6)
    ]
    tables = {
        "daily_play_time": [make_daily_row(1), *game_rows],
        "daily_updates": [update(1, 7, datetime_at(DAY_2))],
        "service_requests": [
            *chained_requests,
            *all_games_requests,
            make_request(200, "play_time", "guest", "g3"),
        ],
        "cache_entries": [],
    }
    for name in ("daily_play_time", "daily_updates"):
        at.add(name, tables[name])
    history_sizes = []

    def highest_before_spy(requests, history, key):
        history_sizes.append(history.count())
        return as_of.highest_before(requests, history, key)

    monkeypatch.setattr(cache_aside, "highest_before", highest_before_spy)

    assert serve_requests(spark, at, tables["service_requests"]) == to_multiset(
        simulate_requests_sequentially(tables)
    )
    assert sum(history_sizes) < 1.1 * len(game_rows) * len(all_games_requests)


def test_highest_before_returns_max_prior_value_for_hot_and_regular_keys(spark):
    rng = random.Random(3)

    def random_key_and_timestamp():
        key = rng.choice(["hot", str(rng.randrange(30))])
        return key, datetime_at(DAY_1) + rng.randrange(80) * timedelta(milliseconds=250)

    requests = [(*random_key_and_timestamp(), request_id) for request_id in range(200)]
    history = [
        (
            *random_key_and_timestamp(),
            rng.choice([None, request_id]),
            rng.randrange(1000),
        )
        for request_id in range(1, 200)
    ]

    def get_expected_max(key, requested_at, request_id):
        prior_values = (
            row[3]
            for row in history
            if row[0] == key and (row[1], row[2] or -1) < (requested_at, request_id)
        )
        return max(prior_values, default=None)

    result_df = as_of.highest_before(
        create_dataframe(
            spark, "key string, requested_at timestamp_ntz, request_id bigint", requests
        ),
        create_dataframe(
            spark,
            "key string, at timestamp_ntz, request_id bigint, value bigint",
            history,
        ),
        ["key"],
    )

    assert to_multiset(result_df) == to_multiset(
        [(*row, get_expected_max(*row)) for row in requests]
    )


def test_stream_batch_and_single_lookup_share_cache_across_crash_recovery(spark, at):
    table_path = at.add(
        "daily_play_time",
        [make_daily_row(1), make_daily_row(2, game="g2"), make_daily_row(3, game="g3")],
    )
    at.add("daily_updates", [update(i, 10 * i, game=f"g{i}") for i in (1, 2, 3)])

    def get_play_time(game, now):
        return to_multiset(
            one_user.play_time(spark, table_path, "u1", game, DAY_1, at("cache"), now)
        )

    assert get_play_time("g1", datetime_at(DAY_1, "11:00")) == to_multiset(
        [("u1", "g1", 1)]
    )
    expected = to_multiset([(1, "u1", "g1", 1, "cache"), (2, "u1", "g2", 20, "exact")])
    assert (
        serve_requests(
            spark,
            at,
            [make_request(1, "play_time"), make_request(2, "play_time", game="g2")],
        )
        == expected
    )
    at.forget_last_commits()
    assert serve_requests(spark, at, []) == expected

    assert get_play_time("g2", datetime_at(DAY_2, "11:59")) == to_multiset(
        [("u1", "g2", 20)]
    )
    requests_path = at.add(
        "service_requests",
        [make_request(3, "play_time", game="g3", asked=datetime_at(DAY_2))],
    )
    batch_df = service.answer_play_time(
        spark, requests_path, at("cache"), table_path, at("batch")
    ).read()
    assert to_multiset(
        batch_df.select("distinct_minutes", "match_kind")
    ) == to_multiset([(1, "cache"), (20, "cache"), (3, "exact")])
    assert to_multiset(
        CacheTable(spark, at("cache")).read().select("expires_at")
    ) == to_multiset(
        [
            (datetime_at(DAY_2, "11:00"),),
            (datetime_at(DAY_2, "12:00"),),
            (datetime_at(DAY_3),),
        ]
    )
