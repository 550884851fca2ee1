from datetime import UTC

import pytest

from playtally.jobs import ingest
from playtally.sources import topic
from tests.support import (
    DAY_1,
    to_multiset,
    event,
    datetime_at,
    make_raw_record,
    make_record,
)

TOPIC_URI = "kafka://one:9092,two:9092/play"


def test_consumer_starts_at_earliest_offset_and_accepts_extra_options():
    assert topic.consumer_options(f"{TOPIC_URI}?groupIdPrefix=minutes") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "play",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "1000000",
        "groupIdPrefix": "minutes",
    }


def test_producer_uses_acks_all_compression_and_retries():
    assert topic.producer_options(TOPIC_URI) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "play",
        "kafka.acks": "all",
        "kafka.compression.type": "snappy",
        "kafka.retries": "3",
    }


@pytest.mark.parametrize("location", ["kafka://one:9092", "kafka:///play"])
def test_kafka_uri_requires_bootstrap_servers_and_topic(location):
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        topic.consumer_options(location)


def test_kafka_connector_rows_convert_to_records_and_back(spark):
    record_time = datetime_at(DAY_1, "10:00:00.123")
    kafka_df = spark.createDataFrame(
        [("é".encode(), b"{}", "play", 2, 9, record_time.replace(tzinfo=UTC))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )

    records_df = topic.from_kafka(kafka_df)

    assert to_multiset(records_df) == to_multiset(
        [make_raw_record(9, "{}", record_time, key="é", partition=2)]
    )
    assert topic.to_kafka(records_df).first().asDict() == {"key": "é", "value": "{}"}


def test_publish_reports_null_key_count_and_appends_after_existing_offsets(spark, at):
    events_path = at.add(
        "play_events",
        [
            event(datetime_at(DAY_1)),
            event(datetime_at(DAY_1)),
            event(datetime_at(DAY_1), user=None),
        ],
    )

    def read_offsets():
        return sorted(
            row.record_offset for row in topic.read_topic(spark, at("topic")).collect()
        )

    assert ingest.publish(spark, events_path, at("topic")) == 1
    initial_offsets = read_offsets()
    ingest.publish(spark, events_path, at("topic"))

    assert read_offsets()[:2] == initial_offsets
    assert len(set(read_offsets())) == 4


def test_file_backed_topic_preserves_input_order(spark, at):
    users = [f"u{minute}" for minute in range(60)]
    events_path = at.add(
        "play_events",
        [
            event(datetime_at(DAY_1, f"10:{minute:02}"), user)
            for minute, user in enumerate(users)
        ],
    )

    ingest.publish(spark, events_path, at("topic"))

    assert [
        row.record_key
        for row in topic.read_topic(spark, at("topic"))
        .orderBy("record_offset")
        .collect()
    ] == users


def test_decode_and_quarantine_reruns_add_only_new_records(spark, at):
    initial_records = [make_record(1, datetime_at(DAY_1)), make_raw_record(2, "")]
    for batch in (
        initial_records * 2,
        [*initial_records, make_record(3, datetime_at(DAY_1)), make_raw_record(4, "")],
    ):
        topic_path = at.add("topic_records", batch)
        events_table = ingest.decode_topic(spark, topic_path, at("events"))
        quarantine_table = ingest.quarantine_topic(spark, topic_path, at("quarantine"))

    assert to_multiset(events_table.read().select("record_offset")) == to_multiset(
        [(1,), (3,)]
    )
    assert to_multiset(quarantine_table.read().select("record_offset")) == to_multiset(
        [(2,), (4,)]
    )
