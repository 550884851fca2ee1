import json
from datetime import timedelta, timezone

import pytest

from playtally import schemas
from playtally.jobs import one_user, service
from playtally.operators.cache import entries_from_updates
from playtally.operators.lookup import look_up
from playtally.operators.requests import filter_play_time_requests
from playtally.sources import layouts
from playtally.sources.cache_table import CacheTable
from playtally.sources.keyed_table import KeyedTable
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

STORED_ROWS = [make_daily_row(10), make_daily_row(0, game="g2")]
BOTH_GAMES = [("g1", 10), ("g2", 0)]
# Each case: (requested (user, game, date), expected (game, minutes) rows, expected match kind).
CASES = [
    (("u1", "g1", DAY_1), [("g1", 10)], "exact"),
    (("u1", "g2", DAY_1), [("g2", 0)], "exact"),
    (("u1", "g9", DAY_1), BOTH_GAMES, "fallback_all"),
    (("u1", None, DAY_1), BOTH_GAMES, "all"),
    (("u1", "", DAY_1), BOTH_GAMES, "all"),
    (("u2", "g1", DAY_1), [], None),
    (("u1", "g1", DAY_2), [], None),
]


def make_service_cache_entry(minutes, expires_at, user="u1", game="g1"):
    value = json.dumps(
        {"user_id": user, "game_id": game, "distinct_minutes": minutes},
        separators=(",", ":"),
    )
    return (f"user_game_time:{user}:{game}:{DAY_1}", value, expires_at)


def run_lookups(spark, requests, cache_entries=None):
    requests_df = filter_play_time_requests(
        create_dataframe(spark, schemas.SERVICE_REQUESTS, requests)
    )
    cache_df = cache_entries and create_dataframe(
        spark, schemas.CACHE_ENTRIES, cache_entries
    )
    result_df = look_up(
        requests_df,
        create_dataframe(spark, schemas.DAILY_PLAY_TIME, STORED_ROWS),
        cache_df,
    )
    return to_multiset(
        result_df.select("request_id", "game_id", "distinct_minutes", "match_kind")
    )


def test_unmatched_game_falls_back_to_all_games(spark):
    requests = [
        make_request(case_id, "play_time", *lookup_key)
        for case_id, (lookup_key, _, _) in enumerate(CASES)
    ]

    expected = [
        (case_id, *row, match_kind)
        for case_id, (_, expected_rows, match_kind) in enumerate(CASES)
        for row in expected_rows
    ]
    assert run_lookups(spark, requests * 2) == to_multiset(expected)


def test_single_user_lookup_matches_batch(spark, at):
    table_path = at.add("daily_play_time", STORED_ROWS)

    for lookup_key, expected_rows, _ in CASES:
        assert to_multiset(
            one_user.play_time(spark, table_path, *lookup_key).drop("user_id")
        ) == to_multiset(expected_rows)


def test_cache_hits_from_write_time_until_just_before_expiry(spark):
    request_times = [
        datetime_at(DAY_1, "09:59:59.999"),
        datetime_at(DAY_1, "10:00"),
        datetime_at(DAY_2, "09:59:59.999"),
        datetime_at(DAY_2, "10:00"),
    ]
    requests = [
        make_request(i, "play_time", asked=request_time)
        for i, request_time in enumerate(request_times)
    ]

    assert run_lookups(
        spark, requests, [make_service_cache_entry(7, datetime_at(DAY_2, "10:00"))]
    ) == to_multiset(
        [
            (0, "g1", 10, "exact"),
            (1, "g1", 7, "cache"),
            (2, "g1", 7, "cache"),
            (3, "g1", 10, "exact"),
        ]
    )


def test_ignores_processor_cache_entries_and_entries_with_empty_game_id(spark):
    entries = [
        (f"game_time:u1:g1:{DAY_1}", "7", datetime_at(DAY_2)),
        make_service_cache_entry(7, datetime_at(DAY_2), game=""),
    ]

    assert run_lookups(
        spark,
        [make_request(1, "play_time"), make_request(2, "play_time", game="")],
        entries,
    ) == to_multiset(
        [(1, "g1", 10, "exact"), (2, "g1", 10, "all"), (2, "g2", 0, "all")]
    )


def test_answer_play_time_and_refresh_cache_write_same_entries(spark, data_dirs, at):
    tables = ("service_requests", "cache_entries", "daily_play_time")
    input_paths = [f"{data_dirs['awkward']}/{table}.parquet" for table in tables]

    service.answer_play_time(spark, *input_paths, at("answers"), at("after_answers"))
    refreshed_cache = service.refresh_cache(spark, *input_paths, at("refreshed"))

    assert to_multiset(
        CacheTable(spark, at("after_answers"), layouts.REFRESHED_CACHE).read()
    ) == to_multiset(refreshed_cache.read())


def test_warm_cache_loads_one_day_and_keeps_lowest_user_id_on_key_collision(spark, at):
    table_path = at.add(
        "daily_play_time",
        [
            make_daily_row(1, "a:b", "c"),
            make_daily_row(2, "a", "b:c"),
            make_daily_row(3, day=DAY_2),
        ],
    )
    local_evening = datetime_at(DAY_1, "19:00").replace(
        tzinfo=timezone(timedelta(hours=7))
    )

    service.warm_cache(spark, table_path, at("cache"), DAY_1, local_evening)

    assert to_multiset(CacheTable(spark, at("cache")).read()) == to_multiset(
        [make_service_cache_entry(2, datetime_at(DAY_2, "12:00"), "a", "b:c")]
    )


def test_eviction_keeps_only_unexpired_entries(spark, at):
    unexpired_entries = [
        make_service_cache_entry(1, datetime_at(DAY_2, "00:00:00.000001")),
        ("other:program", "", datetime_at(DAY_2, "05:00")),
    ]
    cache_path = at.add(
        "cache_entries",
        [
            *unexpired_entries,
            make_service_cache_entry(2, datetime_at(DAY_2), game="g2"),
        ],
    )

    assert to_multiset(
        service.evict_expired(spark, cache_path, at("kept"), datetime_at(DAY_2)).read()
    ) == to_multiset(unexpired_entries)


@pytest.mark.parametrize("target", [None, "kept"])
def test_repeated_eviction_removes_expired_entries_and_stale_updates_stay_ignored(
    spark, at, target
):
    def cache_updates(table_name, *updates):
        entries_df = entries_from_updates(
            create_dataframe(spark, schemas.DAILY_UPDATES, updates)
        )
        CacheTable(spark, at(table_name), layouts.VERSIONED_CACHE).put(
            entries_df, version="update_id"
        )

    cache_updates(
        "cache",
        update(1, 1),
        update(2, 2, datetime_at(DAY_2), user="u2"),
        update(9, 50, datetime_at(DAY_3), day=DAY_3),
    )

    for now, expected_count in [(datetime_at(DAY_2), 2), (datetime_at(DAY_3), 1)]:
        pruned_cache = service.evict_expired(
            spark, at("cache"), target and at(target), now
        )
        assert pruned_cache.read().count() == expected_count
    cache_updates(target or "cache", update(3, 5, datetime_at(DAY_3), day=DAY_3))

    assert to_multiset(pruned_cache.read().select("cache_value")) == to_multiset(
        [("50",)]
    )
    assert KeyedTable(spark, at(target or "cache"), layouts.CACHE).dates() == [
        str(DAY_3)
    ]
