"""Bitmask representation of sets of minutes.

An *hour mask* is a bigint whose bit ``m`` is set if minute ``m`` of the hour was active. A *day mask*
is an array of 24 hour masks. Set union is a bitwise OR, so counting distinct minutes is an ordinary
hash aggregate with a fixed-size buffer: it partially aggregates before the shuffle, ignores duplicates,
works on streams, and costs the same for an account with a billion events as for one with ten.

The functions take column names and build SQL strings, as most of them repeat a term 24 times.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = range(24)


def _join_hourly_terms(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(h=hour) for hour in HOURS)


def minute_bit(minute_of_hour: Column) -> Column:
    """Return an hour mask with only the given minute's bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), minute_of_hour)


def day_mask(hour_col: str, hour_mask_col: str) -> Column:
    """Aggregate hour masks into a day mask with a bitwise OR per hour."""
    return F.expr(
        f"array({_join_hourly_terms(f'bit_or(if({hour_col} = {{h}}, {hour_mask_col}, 0L))')})"
    )


def union_masks(mask_col: str) -> Column:
    """Aggregate day masks into their union."""
    return F.expr(f"array({_join_hourly_terms(f'bit_or({mask_col}[{{h}}])')})")


def mask_size(mask_col: str) -> Column:
    """Count the active minutes in a day mask."""
    return F.expr(_join_hourly_terms(f"bit_count({mask_col}[{{h}}])", " + ")).cast(
        "bigint"
    )


def mask_to_minutes(mask_col: str) -> Column:
    """Return the active minutes of day in a day mask, in ascending order."""
    return F.expr(
        f"""flatten(transform(
              filter(sequence(0, 23), h -> {mask_col}[h] != 0),
              h -> filter(sequence(h * 60, h * 60 + 59), m -> getbit({mask_col}[h], m % 60) = 1)))"""
    )
