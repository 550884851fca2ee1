"""Test that streaming jobs match the batch result given out-of-order micro-batches and a simulated crash."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F

from playtally.plans import plain_sql
from playtally.sources import layouts, parts
from playtally.sources.files import Location
from playtally.sources.topic import read_topic
from playtally.streaming import checks, events, updates
from playtally.streaming.runtime import run_flows
from tests.awkward_tables import awkward_tables
from tests.support import (
    DAY_1,
    Workspace,
    to_multiset,
    event,
    datetime_at,
    run_duckdb_query,
)

NUM_BATCHES = 3

# Maps each query to its streaming input tables and a function that builds the job from the test workspace.
JOBS = {
    "stream_unique_events": (
        ["topic_records"],
        lambda spark, at: events.archive_events(
            spark, at("topic_records"), at("output"), at("quarantine")
        ),
    ),
    "stream_limit_alerts": (
        ["play_events"],
        lambda spark, at: events.raise_limit_alerts(
            spark, at("play_events"), at("output"), at("state")
        ),
    ),
    "stream_live_players": (
        ["play_events"],
        lambda spark, at: events.count_live_players(
            spark, at("play_events"), at("output"), at("state")
        ),
    ),
    "stream_updates_to_cache": (
        ["daily_updates"],
        lambda spark, at: updates.cache_counts(
            spark, at("daily_updates"), at("output")
        ),
    ),
    "stream_user_totals": (
        ["daily_updates"],
        lambda spark, at: updates.maintain_user_totals(
            spark, at("daily_updates"), at("daily_play_time"), at("output"), at("state")
        ),
    ),
    "stream_restriction_answers": (
        ["service_requests", "daily_updates"],
        lambda spark, at: checks.answer_checks(
            spark,
            at("service_requests"),
            at("daily_updates"),
            at("output"),
            at("state"),
        ),
    ),
    "stream_denial_rates": (
        ["service_requests"],
        lambda spark, at: checks.watch_denials(
            spark,
            at("service_requests"),
            at("daily_play_time"),
            at("output"),
            at("state"),
        ),
    ),
    "stream_play_after_check": (
        ["service_requests", "play_events"],
        lambda spark, at: checks.match_play_after_checks(
            spark, at("service_requests"), at("play_events"), at("output"), at("state")
        ),
    ),
}
OUTPUTS = {
    "stream_unique_events": layouts.EVENT_ARCHIVE,
    "stream_limit_alerts": layouts.LIMIT_ALERTS,
    "stream_live_players": layouts.LIVE_PLAYERS,
    "stream_updates_to_cache": layouts.CACHE,
    "stream_user_totals": layouts.USER_TOTALS,
    "stream_restriction_answers": layouts.LIMIT_ANSWERS,
    "stream_denial_rates": layouts.DENIAL_RATES,
    "stream_play_after_check": layouts.PLAY_AFTER_CHECKS,
}


def feed_in_instalments(spark, at, query):
    tables, (streaming_inputs, build_job) = awkward_tables(), JOBS[query]
    at.add("daily_play_time", tables["daily_play_time"])
    for batch_index in range(NUM_BATCHES):
        for name in streaming_inputs:
            at.add(name, tables[name][batch_index::NUM_BATCHES])
        run_flows(build_job(spark, at), at("progress"))
        if batch_index == 1:
            at.forget_last_commits()
    return at


@pytest.fixture(scope="module")
def fed(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, with ``MAX_PARTS`` set to 2 to force compaction of every table."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if "fed" in item.fixturenames
    ]
    workspaces = {query: Workspace(tmp_path_factory.mktemp(query)) for query in queries}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(parts, "MAX_PARTS", 2)
        return {
            query: pool.submit(feed_in_instalments, spark.newSession(), at, query)
            for query, at in workspaces.items()
        }


@pytest.mark.parametrize("query", JOBS)
def test_stream_matches_batch_result_after_crash_and_compaction(
    spark, data_dirs, fed, query
):
    tables, at = awkward_tables(), fed[query].result()

    partition_dirs = [
        *at.folder.glob("output/*_date=*"),
        *at.folder.glob("state/**/*_date=*"),
    ]
    assert (
        max(
            len(parts.DatePartition(Location(spark, str(path))).parts)
            for path in partition_dirs
        )
        <= 2
    )
    output_df = at.table(spark, "output", OUTPUTS[query])
    expected = run_duckdb_query(data_dirs["awkward"], plain_sql.build_statement(query))
    if query == "stream_updates_to_cache":
        last_update_time = max(
            row[-1] for row in tables["daily_updates"] if None not in row
        )
        output_df = output_df.filter(
            F.col("expires_at") > F.lit(str(last_update_time)).cast("timestamp_ntz")
        )
    assert to_multiset(output_df.select(expected.column_names)) == to_multiset(expected)


def test_alert_is_emitted_in_the_minute_the_limit_is_reached(spark, at):
    def run_alert_batch(minutes):
        events_path = at.add(
            "play_events",
            [event(datetime_at(DAY_1, f"10:{minute:02}:30")) for minute in minutes],
        )
        run_flows(
            events.raise_limit_alerts(spark, events_path, at("output"), at("state")),
            at("progress"),
        )
        return to_multiset(at.table(spark, "output", layouts.LIMIT_ALERTS))

    assert not run_alert_batch(range(59))
    assert run_alert_batch([58, 59]) == to_multiset(
        [("u1", DAY_1, "game", "g1", datetime_at(DAY_1, "10:59:30"))]
    )


def test_live_counts_update_sliding_windows_across_hour_boundary(spark, at):
    for user, time_str in [("u1", "10:59"), ("u2", "11:00")]:
        events_path = at.add("play_events", [event(datetime_at(DAY_1, time_str), user)])
        run_flows(
            events.count_live_players(spark, events_path, at("output"), at("state")),
            at("progress"),
        )

    expected_counts = {"10:45": 1, "10:50": 2, "10:55": 2, "11:00": 1}
    assert to_multiset(
        at.table(spark, "output", layouts.LIVE_PLAYERS).select(
            "window_start", "players"
        )
    ) == to_multiset(
        [(datetime_at(DAY_1, start), count) for start, count in expected_counts.items()]
    )


def test_live_counts_handle_min_and_max_dates(spark, at):
    for user in ("u1", "u2"):
        events_path = at.add(
            "play_events",
            [
                event(datetime_at(date.min, "00:30"), user),
                event(datetime_at(date.max, "23:30"), user),
            ],
        )
        run_flows(
            events.count_live_players(spark, events_path, at("output"), at("state")),
            at("progress"),
        )

    assert to_multiset(
        at.table(spark, "output", layouts.LIVE_PLAYERS).select("window_date", "players")
    ) == to_multiset([(date.min, 2), (date.max, 2)] * 3)


def test_publisher_sends_each_file_once(spark, at):
    for user in ("u1", None, "u2"):
        events_path = at.add("play_events", [event(datetime_at(DAY_1), user)])
        run_flows(
            events.publish_events(spark, events_path, at("topic")), at("progress")
        )

    assert to_multiset(
        read_topic(spark, at("topic")).select("record_key")
    ) == to_multiset([("u1",), ("u2",)])
