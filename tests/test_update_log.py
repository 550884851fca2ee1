from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from playtally import schemas
from playtally.plans import plain_sql, streams
from playtally.streaming.processors import log_count_updates
from playtally.streaming.update_log import with_update_ids
from tests.support import (
    to_multiset,
    make_daily_row,
    create_dataframe,
    run_duckdb_query,
    update,
)


def test_each_minute_increments_count_on_first_arrival_with_deterministic_ids(
    spark, data_dirs
):
    arrivals_by_key = defaultdict(dict)
    for event in run_duckdb_query(
        data_dirs["awkward"], plain_sql.build_statement("decode_events")
    ).to_pylist():
        record_time, minute = event["record_time"], event["event_time"].strftime(
            "%H:%M"
        )
        minutes = arrivals_by_key[
            event["user_id"], event["game_id"], record_time.date()
        ]
        minutes[minute] = min(record_time, minutes.get(minute, record_time))
    expected = [
        (
            *make_daily_row(count, *key, label="00:00"),
            record_time.replace(microsecond=0),
        )
        for key, minutes in arrivals_by_key.items()
        for count, record_time in enumerate(sorted(minutes.values()), 1)
    ]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 2)

    rows, rerun_rows = (
        to_multiset(streams.stream_count_updates(session, data_dirs["awkward"]))
        for session in (spark, other_session)
    )

    assert rows == rerun_rows
    assert to_multiset([row[1:] for row in rows.elements()]) == to_multiset(expected)
    assert len({row[0] for row in rows}) == len(expected)
    counts_by_key = defaultdict(list)
    for _, user, game, day, minutes, *_ in sorted(rows):
        counts_by_key[user, game, day].append(minutes)
    assert all(counts == sorted(counts) for counts in counts_by_key.values())


def test_update_id_overflow_raises_even_with_ansi_mode_disabled(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", False)

    with pytest.raises(PySparkException, match="run out"):
        with_update_ids(
            create_dataframe(
                non_ansi_session, schemas.DAILY_PLAY_TIME, [make_daily_row(1)]
            ),
            2**63 - 1,
        ).collect()
