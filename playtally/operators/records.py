"""Serialize play events to topic records and deserialize them. All operators also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.text import (
    format_iso_time,
    json_object,
    parse_iso_time,
    parse_strict_json,
    with_parsed_column,
    quote_json_numbers,
)
from playtally.rules import TOPIC_PARTITIONS
from playtally.schemas import RECORD_POSITION

_FIELD_NAMES = ["user_id", "role_id", "game_id", "event_time"]
EVENT_JSON_SCHEMA = f"struct<{', '.join(f'{name}:string' for name in _FIELD_NAMES)}>"

# Nearly all records are in canonical form: the four fields in order, as strings without escapes.
_UNESCAPED_TEXT_PATTERN = r'[^"\\\x00-\x1f]*+'
_NON_LEAP_DATE_PATTERN = (
    r"2\d{3}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
)
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"


def _is_canonical_json(
    value: Column, time_pattern: str = _UNESCAPED_TEXT_PATTERN
) -> Column:
    """Check whether a value is in canonical form and its event time matches ``time_pattern``."""
    field_patterns = zip(
        _FIELD_NAMES, [*[_UNESCAPED_TEXT_PATTERN] * 3, time_pattern], strict=True
    )
    body_pattern = ", ?".join(
        f'"{name}": ?"{pattern}"' for name, pattern in field_patterns
    )
    return value.rlike(rf"\A\{{{body_pattern}\}}\z")


def encode_events(
    events: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Encode events as JSON records keyed and partitioned by user, dropping events with a null ``user_id``."""
    event_time = format_iso_time(F.col("event_time")).alias("event_time")
    return events.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("record_key"),
        json_object("user_id", "role_id", "game_id", event_time).alias("record_value"),
        F.pmod(F.hash("user_id"), F.lit(num_partitions)).alias("partition_no"),
    )


def with_json_fields(records: DataFrame) -> DataFrame:
    """Add ``members``: a struct of the four event fields as strings, or null if the value is not a JSON object.

    As a fast path, canonical values are split on quotes. Only the remaining values need the JSON parser.
    """
    value = F.col("record_value")
    tokens = F.col("pieces")
    tokenized = records.withColumn(
        "pieces", F.when(_is_canonical_json(value), F.split(value, '"'))
    )
    fast_path_fields = F.struct(
        *(tokens[4 * index + 3].alias(name) for index, name in enumerate(_FIELD_NAMES))
    )
    # Inside a conditional, the parser would run once per reference to its result, so always run it, mostly on null.
    parsed_fields = parse_strict_json(
        F.when(tokens.isNull(), quote_json_numbers(value)), EVENT_JSON_SCHEMA
    )
    return with_parsed_column(
        tokenized,
        "members",
        F.coalesce(parsed_fields, F.when(tokens.isNotNull(), fast_path_fields)),
    ).drop("pieces")


def _parse_records(records: DataFrame) -> DataFrame:
    return with_parsed_column(
        with_json_fields(records),
        "event_time",
        parse_iso_time(F.col("members.event_time")),
    )


def _is_valid_event() -> Column:
    return F.expr(
        "members.user_id IS NOT NULL AND members.game_id IS NOT NULL AND event_time IS NOT NULL"
    )


def decode_events(records: DataFrame) -> DataFrame:
    """Decode valid records into events, keeping each record's partition and offset.

    Redelivered records are not deduplicated. Duplicates do not affect minute counts, so only callers
    that count records incur the cost of a ``distinct``.
    """
    return (
        _parse_records(records)
        .filter(_is_valid_event())
        .select(
            *RECORD_POSITION,
            "record_time",
            "members.user_id",
            "members.role_id",
            "members.game_id",
            "event_time",
        )
    )


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that ``decode_events`` drops, each with the first matching rejection reason.

    A regex prefilter excludes clearly valid records, so only the remaining candidates are parsed.
    """
    value = F.col("record_value")
    candidates = records.filter(
        value.isNull()
        | ~_is_canonical_json(value, f"{_NON_LEAP_DATE_PATTERN}T{_TIME_OF_DAY_PATTERN}")
    )
    reason = (
        F.when(value.isNull() | value.rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(F.col("members").isNull(), "bad_json")
        .when(F.col("members.user_id").isNull(), "missing_user_id")
        .when(F.col("members.game_id").isNull(), "missing_game_id")
        .otherwise("bad_event_time")
    )
    return (
        _parse_records(candidates)
        .filter(~_is_valid_event())
        .select(
            *RECORD_POSITION,
            "record_time",
            "record_key",
            "record_value",
            reason.alias("reason"),
        )
    )
