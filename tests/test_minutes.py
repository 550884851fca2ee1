from datetime import timedelta

import pytest

from playtally import schemas
from playtally.jobs import ingest
from playtally.operators import minutes
from playtally.operators.events import with_local_minutes
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    make_daily_row,
    event,
    create_dataframe,
    datetime_at,
    make_record,
)

MIDNIGHT_BOUNDARY_CASES = {
    datetime_at(DAY_1, "16:59:59"): (1439, DAY_1, DAY_1),
    datetime_at(DAY_1, "17:00:00"): (0, DAY_2, DAY_1),
    datetime_at(DAY_1, "17:00:59.999999"): (0, DAY_2, DAY_1),
    datetime_at(DAY_1, "23:59:59.999"): (419, DAY_2, DAY_1),
    datetime_at(DAY_2, "00:00:00"): (420, DAY_2, DAY_2),
}


def make_events_df(spark, timestamps):
    return create_dataframe(
        spark, schemas.PLAY_EVENTS, [event(timestamp) for timestamp in timestamps]
    )


def test_minute_of_day_uses_local_time_and_play_date_uses_utc(spark):
    result_df = with_local_minutes(make_events_df(spark, MIDNIGHT_BOUNDARY_CASES))

    assert to_multiset(
        result_df.select("minute_of_day", "local_date", "play_date")
    ) == to_multiset(MIDNIGHT_BOUNDARY_CASES.values())


@pytest.mark.parametrize(("label_hours", "label"), [(7, "07:00"), (0, "00:00")])
def test_counts_distinct_minutes(spark, label_hours, label):
    daily_df = minutes.compute_daily_minutes(
        make_events_df(spark, [*MIDNIGHT_BOUNDARY_CASES] * 2), label_hours=label_hours
    )

    assert to_multiset(daily_df) == to_multiset(
        [make_daily_row(3, label=label), make_daily_row(1, day=DAY_2, label=label)]
    )


def test_full_day_of_continuous_play_covers_every_minute(spark):
    events_df = make_events_df(
        spark,
        [
            datetime_at(DAY_1) + timedelta(seconds=seconds)
            for seconds in range(0, 86_400, 20)
        ],
    )

    assert minutes.compute_daily_minutes(events_df).first().distinct_minutes == 1440
    assert minutes.build_minute_sets(events_df).first().minutes == list(range(1440))
    assert minutes.build_activity_masks(events_df).first().mask_hex == "ff" * 180


def test_minute_sets_match_saved_state_format(spark):
    assert to_multiset(
        minutes.build_minute_sets(make_events_df(spark, MIDNIGHT_BOUNDARY_CASES))
    ) == to_multiset(
        [
            ("u1", "g1", DAY_1, "u1-g1", [0, 419, 1439], "[0,419,1439]", 3),
            ("u1", "g1", DAY_2, "u1-g1", [420], "[420]", 1),
        ]
    )


def test_add_to_masks_merges_new_events_and_ignores_duplicates(spark, at):
    events_path = at.add(
        "play_events",
        [event(datetime_at(DAY_1, "17:00")), event(datetime_at(DAY_1, "17:09"))],
    )
    topic_path = at.add(
        "topic_records",
        [
            make_record(1, datetime_at(DAY_1, "17:09"), game="g2"),
            make_record(2, datetime_at(DAY_1, "16:59")),
        ],
    )

    ingest.add_to_masks(spark, at("masks"), events=events_path)
    ingest.add_to_masks(spark, at("masks"), topic=topic_path)
    masks_table = ingest.add_to_masks(spark, at("masks"), events=events_path)

    expected = (1 << 0 | 1 << 9 | 1 << 1439).to_bytes(180, "little").hex()
    assert to_multiset(masks_table.read()) == to_multiset([("u1", DAY_1, expected, 3)])


@pytest.mark.parametrize(
    ("latest", "is_closed"), [("00:00:04.999999", False), ("00:00:05", True)]
)
def test_daily_window_closes_after_five_second_grace_period(spark, latest, is_closed):
    events_df = make_events_df(
        spark, [datetime_at(DAY_1, "10:00"), datetime_at(DAY_2, latest)]
    )

    flagged_df = minutes.with_closed_flag(
        minutes.compute_daily_minutes(events_df), events_df
    )

    assert to_multiset(flagged_df.select("play_date", "is_closed")) == to_multiset(
        [(DAY_1, is_closed), (DAY_2, False)]
    )


def test_backfill_rerun_overwrites_rows_and_quarantine(spark, at):
    for batch in (
        [event(datetime_at(DAY_1, "10:00")), event(None)],
        [event(datetime_at(DAY_1, "10:01")), event(datetime_at(DAY_2, "01:00"))],
    ):
        table = ingest.backfill(
            spark, at.add("play_events", batch), at("daily"), at("quarantine")
        )

    assert to_multiset(table.read()) == to_multiset(
        [(*make_daily_row(2), True), (*make_daily_row(1, day=DAY_2), False)]
    )
    assert to_multiset(spark.read.parquet(at("quarantine"))) == to_multiset(
        [(*event(None), "missing_event_time")]
    )
