import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from playtally.sources.cache_table import CacheTable
from playtally.sources.daily_store import open_daily_table
from playtally.sources.topic import stream_topic
from playtally.streaming.processors import (
    final_processor,
    read_open_days,
    running_processor,
)
from playtally.streaming.runtime import build_batch_flow, request_stop, run_flows
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    make_daily_row,
    datetime_at,
    make_raw_record,
    make_record,
    update,
)


def stored(spark, at):
    return to_multiset(open_daily_table(spark, at("daily")).read())


def run_final(spark, at, *records):
    run_flows(
        final_processor(
            spark, at.add("topic_records", records), at("daily"), at("quarantine")
        ),
        at("progress"),
    )
    return stored(spark, at)


def run_running(spark, at, *records):
    topic_path = at.add("topic_records", records)
    run_flows(
        running_processor(
            spark, topic_path, at("daily"), at("cache"), at("quarantine")
        ),
        at("progress"),
    )
    return stored(spark, at)


def test_final_processor_emits_day_on_window_close_and_drops_late_events(spark, at):
    assert not run_final(
        spark,
        at,
        make_record(1, datetime_at(DAY_1, "10:00")),
        make_record(2, datetime_at(DAY_2, "00:00:04.999")),
    )
    assert to_multiset(read_open_days(spark, at("progress"))) == to_multiset(
        [("u1", "g1", DAY_1, [1020], 1), ("u1", "g1", DAY_2, [420], 1)]
    )

    closing_batch = [
        make_record(3, datetime_at(DAY_1, "10:00:30")),
        make_record(4, datetime_at(DAY_1, "11:00")),
        make_record(5, datetime_at(DAY_2, "00:00:05")),
    ]
    assert run_final(spark, at, *closing_batch) == to_multiset([make_daily_row(2)])
    partition_files = at.data_files(f"daily/play_date={DAY_1}")

    assert run_final(
        spark,
        at,
        make_record(6, datetime_at(DAY_1, "12:00")),
        make_record(7, datetime_at(DAY_3, "01:00")),
    ) == to_multiset([make_daily_row(2), make_daily_row(1, day=DAY_2)])
    assert at.data_files(f"daily/play_date={DAY_1}") == partition_files
    assert to_multiset(read_open_days(spark, at("progress"))) == to_multiset(
        [("u1", "g1", DAY_3, [480], 1)]
    )


def test_running_processor_caches_counts_with_one_day_ttl(spark, at):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    run_running(spark, at, make_record(1, datetime_at(DAY_1, "10:00")))
    run_running(spark, at, make_record(2, datetime_at(DAY_1, "10:01")))

    ((key, value, expires_at),) = CacheTable(spark, at("cache")).read().collect()

    assert (key, value) == (f"game_time:u1:g1:{DAY_1}", "2")
    assert (
        started_at
        <= expires_at - timedelta(days=1)
        <= datetime.now(UTC).replace(tzinfo=None)
    )


def test_cache_write_failure_is_logged_and_processing_continues(spark, at, caplog):
    (at.folder / "cache").write_text("a file where the folder should be")

    assert run_running(spark, at, make_record(1, datetime_at(DAY_1))) == to_multiset(
        [make_daily_row(1, label="00:00")]
    )
    assert "batch 0 were not cached" in caplog.text


@pytest.mark.parametrize("run", [run_final, run_running])
def test_replay_after_crash_between_write_and_commit_is_idempotent(spark, at, run):
    rows_before_crash = run(
        spark,
        at,
        make_record(1, datetime_at(DAY_1, "10:00")),
        make_raw_record(2, None),
        make_record(3, datetime_at(DAY_2, "10:00")),
    )

    at.forget_last_commits()

    assert rows_before_crash
    assert run(spark, at) == rows_before_crash
    assert to_multiset(
        spark.read.parquet(at("quarantine")).select("record_offset", "reason")
    ) == to_multiset([(2, "empty")])


def test_processor_with_trigger_interval_runs_until_new_stop_request(spark, at):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            at.folder / "progress" / "running_counts" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    flows = running_processor(
        spark,
        at.add("topic_records", [make_record(1, datetime_at(DAY_1, "10:00"))]),
        at("daily"),
    )
    request_stop(spark, at("progress"))
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(run_flows, flows, at("progress"), "200 milliseconds")
        try:
            wait_for_batch(0)
            at.add("topic_records", [make_record(2, datetime_at(DAY_1, "10:01"))])
            wait_for_batch(1)
        finally:
            request_stop(spark, at("progress"))
        future.result()

    assert not spark.streams.active
    assert stored(spark, at) == to_multiset([make_daily_row(2, label="00:00")])


def test_graceful_shutdown_waits_for_in_flight_write(spark, at):
    stop_event, written_counts = threading.Event(), []

    def write_batch(batch_df, _):
        stop_event.set()
        time.sleep(2)
        written_counts.append(batch_df.count())

    records_df = stream_topic(
        spark, at.add("topic_records", [make_record(1, datetime_at(DAY_1))])
    )
    run_flows(
        [build_batch_flow("slow", records_df, write_batch)],
        at("progress"),
        "200 milliseconds",
        stop_event,
    )

    assert written_counts == [1]
    assert (at.folder / "progress" / "slow" / "commits" / "0").exists()


def test_flow_failure_stops_other_flows(spark, at):
    def fail_batch(*_):
        raise OSError("made-up failure")

    records_df = stream_topic(
        spark, at.add("topic_records", [make_record(1, datetime_at(DAY_1))])
    )
    flows = [
        build_batch_flow("healthy", records_df, lambda *_: None),
        build_batch_flow("failing", records_df, fail_batch),
    ]

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_flows(flows, at("progress"), every="200 milliseconds")

    assert not spark.streams.active
