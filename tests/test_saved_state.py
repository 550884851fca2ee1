from playtally import schemas
from playtally.jobs.ingest import take_over_state
from playtally.operators.records import decode_events
from playtally.operators.saved_state import find_misparsed_keys, get_live_states
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    create_dataframe,
    datetime_at,
    make_record,
)


def make_state_change(change_id, key, minutes_json):
    return (change_id, key, datetime_at(DAY_1), minutes_json)


def test_live_states_use_latest_version_per_key(spark):
    # The truncated JSON is synthetic test data.
    latest_by_key = {
        "u-g": "[9, 3, 9]",
        "a-b-c": "[]",
        "": "[1, 2",
        "u-h": "[1440]",
        "u-deleted": None,
    }
    changelog = [
        make_state_change(index, key, "[7]") for index, key in enumerate(latest_by_key)
    ]
    changelog += [
        make_state_change(10 + index, key, payload)
        for index, (key, payload) in enumerate(latest_by_key.items())
    ]

    states_df = get_live_states(
        create_dataframe(spark, schemas.WINDOW_STATES, changelog * 2)
    )

    assert to_multiset(states_df.drop("window_start")) == to_multiset(
        [
            ("u-g", 10, "u", "g", True, [3, 9], 2),
            ("a-b-c", 11, "a", "b", False, [], 0),
            ("", 12, "", None, False, None, None),
            ("u-h", 13, "u", "h", True, None, None),
        ]
    )


def test_reports_hyphenated_ids_with_their_misparsed_ids(spark):
    records = [
        make_record(1, datetime_at(DAY_1), "a-b", "c"),
        make_record(2, datetime_at(DAY_2), "a-b", "c"),
        make_record(3, datetime_at(DAY_1), "a", "b"),
    ]

    misparsed_df = find_misparsed_keys(
        decode_events(create_dataframe(spark, schemas.TOPIC_RECORDS, records))
    )

    assert to_multiset(misparsed_df) == to_multiset(
        [("a-b", "c", "a-b-c", 2, 2, "a", "b")]
    )


def test_merged_state_can_be_used_as_saved_state_in_next_run(spark, at):
    states_path = at.add(
        "window_states",
        [
            make_state_change(1, "u1-g1", "[420, 421]"),
            make_state_change(2, "u2-g1", "[-1]"),
        ],
    )
    first_batch_path = at.add(
        "topic_records",
        [
            make_record(1, datetime_at(DAY_1, "00:01")),
            make_record(2, datetime_at(DAY_1, "00:02")),
        ],
    )
    take_over_state(
        spark, states_path, first_batch_path, at("united"), at("unreadable")
    )
    second_batch_path = f"{at.add('topic_records', [make_record(3, datetime_at(DAY_1, '00:03'))])}/part-1.parquet"

    merged_table = take_over_state(
        spark, at("united"), second_batch_path, at("united_again"), at("unreadable")
    )

    assert to_multiset(
        merged_table.read().select(
            "state_key", "minutes_json", "saved_minutes", "distinct_minutes"
        )
    ) == to_multiset([("u1-g1", "[420,421,422,423]", 3, 4)])
    assert to_multiset(
        spark.read.parquet(at("unreadable")).select("change_id")
    ) == to_multiset([(2,)])
