import json
from datetime import date, datetime, timedelta

from playtally import schemas
from playtally.operators.records import (
    decode_events,
    encode_events,
    find_rejected_records,
)
from tests.awkward_tables import GAMES, USERS
from tests.support import (
    DAY_1,
    to_multiset,
    event,
    create_dataframe,
    datetime_at,
    make_raw_record,
)


def value(**overrides):
    defaults = {
        "user_id": "u1",
        "role_id": "r1",
        "game_id": "g1",
        "event_time": "2024-01-01T10:00:00",
    }
    return json.dumps(defaults | overrides)


def make_records_df(spark, payloads):
    return create_dataframe(
        spark,
        schemas.TOPIC_RECORDS,
        [make_raw_record(offset, payload) for offset, payload in enumerate(payloads)],
    )


TEN_AM = datetime_at(DAY_1, "10:00")
VALID_PAYLOADS = {
    value(): event(TEN_AM),
    f"\n {value()}\t": event(TEN_AM),
    value(extra=[1, {"user_id": None}], long="x" * 20_000): event(TEN_AM),
    value(user_id="u-1", game_id="", role_id=None): event(TEN_AM, "u-1", "", None),
    value(user_id=True, game_id=42, role_id=-7): event(TEN_AM, "true", "42", "-7"),
    **{
        value()
        .replace('"u1"', number)
        .replace('"g1"', f"\n{number} "): event(TEN_AM, number, number)
        for number in ["0.0001", "1.50", "1e3", "-0", "1E+400", "9" * 30]
    },
    value(user_id='a":1,', game_id=":2}"): event(TEN_AM, 'a":1,', ":2}"),
    value(user_id='"\\🎮 ', game_id="null"): event(TEN_AM, '"\\🎮 ', "null"),
    value(event_time="2024-01-01T10:00"): event(TEN_AM),
    value(event_time="2024-01-01T10:00:00.5"): event(
        datetime_at(DAY_1, "10:00:00.500")
    ),
    value(event_time="2024-01-01T23:59:59.999999999"): event(
        datetime_at(DAY_1, "23:59:59.999")
    ),
    value(event_time="2024-03-10T02:30:00"): event(datetime(2024, 3, 10, 2, 30)),
    '{"event_time":"2024-01-01T10:00","game_id":"g1","user_id":"u1"}': event(
        TEN_AM, role=None
    ),
}
# These malformed payloads are synthetic test data.
INVALID_PAYLOADS = {
    None: "empty",
    "": "empty",
    " \t\r\n": "empty",
    "not json": "bad_json",
    "null": "bad_json",
    '"text"': "bad_json",
    '""': "bad_json",
    "[]": "bad_json",
    f"[{value()}]": "bad_json",
    value()[:-1]: "bad_json",
    value()[:-1] + ",}": "bad_json",
    value() + "}": "bad_json",
    value() + value(): "bad_json",
    f"{value()},{value()}": "bad_json",
    value() + '], "more": [1': "bad_json",
    value() + '],"complete":true}': "bad_json",
    value().replace('"', "'"): "bad_json",
    value().replace("u1", "u\t1"): "bad_json",
    value(extra=float("nan")): "bad_json",
    **{
        value().replace('"u1"', number): "bad_json"
        for number in ["01", "1.", "+1", "1e"]
    },
    "{}": "missing_user_id",
    value(user_id=None, game_id=None): "missing_user_id",
    value().replace("user_id", "User_Id"): "missing_user_id",
    f'{{"event": {value()}}}': "missing_user_id",
    value(game_id=None, event_time=None): "missing_game_id",
    **{
        value(event_time=invalid_time): "bad_event_time"
        for invalid_time in [
            None,
            1704103200,
            "2024-01-01",
            "2024-01-01 10:00:00",
            "2024-01-01T10:00:00Z",
            "2024-01-01T10:00:00+07:00",
            "2024-01-01T10:00:00\n",
            "2024-01-01T10:00:00.",
            "2024-01-01T10:00:00.1234567890",
            "2024-1-1T10:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T10:60:00",
            "2024-01-01T10:00:60",
        ]
    },
}


def test_valid_records_decode_to_events(spark):
    records_df = make_records_df(spark, VALID_PAYLOADS)

    decoded_df = decode_events(records_df).drop("partition_no", "record_time")

    assert to_multiset(decoded_df) == to_multiset(
        [(offset, *expected) for offset, expected in enumerate(VALID_PAYLOADS.values())]
    )
    assert find_rejected_records(records_df).isEmpty()


def test_invalid_records_are_rejected_with_raw_payload_and_first_failure_reason(spark):
    records_df = make_records_df(spark, INVALID_PAYLOADS)

    assert to_multiset(
        find_rejected_records(records_df).select("record_value", "reason")
    ) == to_multiset(INVALID_PAYLOADS.items())
    assert decode_events(records_df).isEmpty()


def test_accepts_valid_calendar_dates_and_rejects_invalid_ones(spark):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    valid_dates = {str(date(2023, 1, 1) + timedelta(step)) for step in range(365 + 366)}
    records_df = make_records_df(
        spark, [value(event_time=f"{day}T23:59:59.000001") for day in dates]
    )

    def collect_dates(df):
        return {dates[offset] for (offset,) in df.select("record_offset").collect()}

    assert collect_dates(decode_events(records_df)) == valid_dates
    assert collect_dates(find_rejected_records(records_df)) == set(dates) - valid_dates


def test_encoded_events_round_trip(spark):
    timestamps = [
        TEN_AM,
        datetime_at(DAY_1, "10:00:00.120"),
        datetime_at(DAY_1, "10:00:00.000001"),
        datetime(2024, 3, 10, 2, 30),
        None,
    ]
    rows = [
        event(ts, user, game, game)
        for ts in timestamps
        for user in USERS
        for game in [*GAMES, "\t\n", None]
    ]

    encoded = encode_events(
        create_dataframe(spark, schemas.PLAY_EVENTS, [*rows, event(TEN_AM, user=None)])
    ).collect()

    payloads = [json.loads(row.record_value) for row in encoded]
    assert to_multiset(payloads) == to_multiset(
        [(*ids, ts and ts.isoformat()) for *ids, ts in rows]
    )
    assert {tuple(payload) for payload in payloads} == {
        ("user_id", "role_id", "game_id", "event_time")
    }
    assert [row.record_key for row in encoded] == [
        payload["user_id"] for payload in payloads
    ]
    assert len({(row.record_key, row.partition_no) for row in encoded}) == len(USERS)
    assert {row.partition_no for row in encoded} == {0, 1, 2}
