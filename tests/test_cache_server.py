"""Tests for CacheServer using a fake Redis client that logs each write request to a file."""

import json
from datetime import UTC

import pytest

from playtally import schemas
from playtally.jobs import one_user
from playtally.jobs.service import answer_play_time, warm_cache
from playtally.sources.cache_server import CacheServer
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    make_daily_row,
    create_dataframe,
    datetime_at,
    make_request,
)

FAKE_REDIS_SOURCE = """
import contextlib, json


class Redis(list):
    @classmethod
    def from_url(cls, url):
        client = cls()
        client.path, client.replies = url.removeprefix("redis://"), []
        return contextlib.nullcontext(client)

    def pipeline(self, transaction):
        return contextlib.nullcontext(self)

    def set(self, name, value, pxat):
        self.append([name, value, pxat])

    def entry(self, name):
        with open(self.path) as requests:
            stored = {key: (value.encode(), pxat) for line in requests for key, value, pxat in json.loads(line)}
        return stored.get(name, (None, -2))

    def get(self, name):
        self.replies.append(self.entry(name)[0])

    def pexpiretime(self, name):
        self.replies.append(self.entry(name)[1])

    def execute(self):
        if self:
            with open(self.path, "a") as requests:
                print(json.dumps(self), file=requests)
        self.clear()
        replies, self.replies = self.replies, []
        return replies
"""


@pytest.fixture(scope="module", autouse=True)
def stand_in(spark, tmp_path_factory):
    module_path = tmp_path_factory.mktemp("client") / "redis.py"
    module_path.write_text(FAKE_REDIS_SOURCE)
    spark.sparkContext.addPyFile(str(module_path))


def test_entries_are_written_in_bounded_batches_with_expiry(spark, at):
    url = f"redis://{at('requests')}"
    expires_ms = datetime_at(DAY_2).replace(tzinfo=UTC).timestamp() * 1000
    entries_df = create_dataframe(
        spark, schemas.CACHE_ENTRIES, [(key, "1", datetime_at(DAY_2)) for key in "abc"]
    ).coalesce(1)

    CacheServer(url, entries_per_request=2).put(entries_df)
    warm_cache(
        spark,
        at.add("daily_play_time", [make_daily_row(5)]),
        url,
        DAY_1,
        datetime_at(DAY_1),
    )

    assert [
        json.loads(line) for line in (at.folder / "requests").read_text().splitlines()
    ] == [
        [["a", "1", expires_ms], ["b", "1", expires_ms]],
        [["c", "1", expires_ms]],
        [
            [
                f"user_game_time:u1:g1:{DAY_1}",
                '{"user_id":"u1","game_id":"g1","distinct_minutes":5}',
                expires_ms,
            ]
        ],
    ]
    keys_df = create_dataframe(
        spark, "cache_key string", [(key,) for key in [*"abccd", None]]
    )
    assert to_multiset(
        CacheServer(url, entries_per_request=2).get(keys_df)
    ) == to_multiset(entries_df)


def test_single_and_batch_lookups_read_and_populate_cache(spark, at):
    url = f"redis://{at('requests')}"
    warm_cache(
        spark,
        at.add("daily_play_time", [make_daily_row(5)]),
        url,
        DAY_1,
        datetime_at(DAY_1),
    )
    table_path = f"{at.add('daily_play_time', [make_daily_row(9, game=game) for game in ('g1', 'g2', 'g3')])}/part-1.parquet"
    requests_path = at.add(
        "service_requests",
        [make_request(i, "play_time", game=f"g{i}") for i in (1, 2, 3)],
    )

    single_lookup_dfs = [
        one_user.play_time(
            spark, table_path, "u1", game, DAY_1, url, datetime_at(DAY_1, "11:00")
        )
        for game in ("g1", "g2")
    ]
    batch_df = answer_play_time(
        spark, requests_path, url, table_path, at("answers")
    ).read()

    assert [df.first().distinct_minutes for df in single_lookup_dfs] == [5, 9]
    assert to_multiset(
        batch_df.select("distinct_minutes", "match_kind")
    ) == to_multiset([(5, "cache"), (9, "cache"), (9, "exact")])
    assert f"user_game_time:u1:g3:{DAY_1}" in (at.folder / "requests").read_text()
