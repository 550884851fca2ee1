"""Strict parsing and formatting of the JSON and ISO timestamps in records, cache values and state."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm[:ss[.fraction]] without a time zone. Year 0000 is invalid.
ISO_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"

_SECONDS_LENGTH = len("yyyy-MM-ddTHH:mm:ss")
_MILLISECONDS_LENGTH = len("yyyy-MM-ddTHH:mm:ss.SSS")
_MICROSECONDS_LENGTH = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")

_JSON_WHITESPACE = r"[ \t\n\r]*+"
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# A random field name that producers cannot predict, so a payload cannot spoof its envelope.
_SENTINEL = f"seal_{secrets.token_hex(4)}"


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null unless it is exactly one JSON value of that type.

    On its own, ``from_json`` ignores trailing content and returns partial results for corrupt records.
    Wrapping the text in an envelope detects both: the envelope's sentinel field directly follows the
    parsed value only if there is no trailing content.
    """
    parsed = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":{{"text":['),
            text,
            F.lit(f'],"{_SENTINEL}":null}}}}'),
        ),
        f"{_SENTINEL} map<string, array<{data_type}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    envelope = parsed[_SENTINEL]
    is_well_formed = parsed["damage"].isNull() & (
        F.map_keys(envelope) == F.lit(["text", _SENTINEL])
    )
    return F.when(
        is_well_formed & (F.size(envelope["text"]) == 1), F.get(envelope["text"], 0)
    )


def quote_json_numbers(text: Column) -> Column:
    """Quote numeric field values in JSON text, so that ``1.50`` is not read back as ``1.5``.

    A quote that follows a letter or digit is neither escaped nor the start of a string, so strings are unaffected.
    """
    return F.regexp_replace(
        text,
        rf'"(?<=\w"){_JSON_WHITESPACE}:{_JSON_WHITESPACE}({_JSON_NUMBER})(?=\s*+[,}}])',
        '":"$1"',
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp, truncated to milliseconds. Returns null for other formats and invalid timestamps."""
    return F.when(
        text.rlike(rf"\A{ISO_TIME_PATTERN}\z"),
        F.substring(text, 1, _MILLISECONDS_LENGTH).try_cast("timestamp_ntz"),
    )


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp as an ISO string with six fractional digits, or none if the fraction is zero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        F.length(text) > _SECONDS_LENGTH, F.rpad(text, _MICROSECONDS_LENGTH, "0")
    ).otherwise(text)


def json_object(*cols: Column | str) -> Column:
    """Serialize columns to a JSON object in the given order, including null fields."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def with_parsed_column(df: DataFrame, col_name: str, parse_expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines an ordinary column's expression at every reference in a filter, which would
    parse the same text several times. Filters cannot be pushed below the ``explode`` generator used here.
    """
    return df.withColumn(col_name, parse_expr).withColumn(
        col_name, F.explode(F.array(col_name))
    )
