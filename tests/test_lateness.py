import pytest

from playtally import schemas
from playtally.operators import lateness
from playtally.operators.records import decode_events
from playtally.operators.topic_health import compute_replay_ranges
from playtally.plans import plain_sql
from playtally.plans.inputs import topic_records
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    create_dataframe,
    datetime_at,
    make_record,
    run_duckdb_query,
)


def decode_records(spark, records):
    return decode_events(create_dataframe(spark, schemas.TOPIC_RECORDS, records))


@pytest.mark.parametrize(
    ("second", "late_by_event_time"), [("00:00:04.999", False), ("00:00:05", True)]
)
def test_five_second_grace_period_applies_only_to_event_time(
    spark, second, late_by_event_time
):
    records = [
        make_record(1, datetime_at(DAY_1, "10:00")),
        make_record(2, datetime_at(DAY_2, second)),
        make_record(3, datetime_at(DAY_1, "11:00")),
    ]

    assert to_multiset(
        lateness.find_late_events(decode_records(spark, records))
    ) == to_multiset([(0, 3, "u1", "g1", late_by_event_time, True)])


def test_out_of_order_events_across_partitions_or_within_a_day_are_not_late(spark):
    records = [
        make_record(1, datetime_at(DAY_3), partition=1),
        make_record(2, datetime_at(DAY_1, "23:00")),
        make_record(3, datetime_at(DAY_1, "01:00")),
    ]

    assert lateness.find_late_events(decode_records(spark, records)).isEmpty()


def test_minute_is_lost_only_if_all_its_events_are_late(spark):
    timestamps = [
        datetime_at(DAY_1, "10:00"),
        datetime_at(DAY_2, "00:01"),
        datetime_at(DAY_1, "10:00:30"),
        datetime_at(DAY_1, "10:01"),
    ]
    events_df = decode_records(
        spark,
        [make_record(offset, timestamp) for offset, timestamp in enumerate(timestamps)]
        * 2,
    )

    assert to_multiset(
        lateness.compute_lost_minutes(events_df, [60, 61])
    ) == to_multiset([(60, 2, 3, 1, 1), (61, 0, 3, 0, 0)])


@pytest.mark.parametrize("block_bits", [0, 13, 62])
def test_replay_ranges_are_independent_of_block_size(spark, data_dirs, block_bits):
    ranges_df = compute_replay_ranges(
        topic_records(spark, data_dirs["awkward"]), block_bits=block_bits
    )

    assert to_multiset(ranges_df) == to_multiset(
        run_duckdb_query(
            data_dirs["awkward"], plain_sql.build_statement("replay_offset_ranges")
        )
    )
