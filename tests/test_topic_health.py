from playtally import schemas
from playtally.operators.topic_health import compute_partition_health
from tests.support import (
    DAY_1,
    to_multiset,
    create_dataframe,
    datetime_at,
    make_raw_record,
)


def health(spark, records):
    return to_multiset(
        compute_partition_health(
            create_dataframe(spark, schemas.TOPIC_RECORDS, records).repartition(3)
        )
    )


def test_distinguishes_retries_from_redeliveries_among_records_with_same_timestamp(
    spark,
):
    payloads = {1: "a", 2: "b", 3: "a", 4: None, 5: "", 6: "a", 7: None}
    records = [
        make_raw_record(offset, payloads[offset])
        for offset in (6, 3, 7, 1, 3, 2, 4, 3, 5, 1)
    ]

    assert health(spark, records) == to_multiset(
        [(0, datetime_at(DAY_1), 10, 7, 3, 0, 4, 7)]
    )


def test_groups_records_with_null_timestamp_partition_and_key(spark):
    records = [
        make_raw_record(offset, "ab", sent=None, key=None, partition=None)
        for offset in (1, 1, 2)
    ]

    assert health(spark, records) == to_multiset([(None, None, 3, 2, 1, 2, 4, 0)])


def test_record_count_excludes_null_offsets_and_counts_reused_offset_once_per_payload(
    spark,
):
    records = [
        make_raw_record(None, "a"),
        make_raw_record(None, "a"),
        make_raw_record(1, "a"),
        make_raw_record(1, "bc"),
    ]

    assert health(spark, records) == to_multiset(
        [(0, datetime_at(DAY_1), 4, 2, 0, 0, 3, 2)]
    )
