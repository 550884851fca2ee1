"""Composite string keys for the cache and the running processor's saved state.

Ids may contain the separators, so keys built from different ids can collide. Jobs therefore group by the
id columns and build these keys only where an external format requires them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STATE_KEY_SEPARATOR = "-"
_DATE_LENGTH = len("yyyy-MM-dd")


def cache_key(prefix: str, date_col: str = "play_date") -> Column:
    """Build a cache key: ``prefix`` followed by ``USER:GAME:yyyy-MM-dd``, or null if an id is null."""
    colon = F.lit(":")
    return F.concat(
        F.lit(prefix),
        "user_id",
        colon,
        "game_id",
        colon,
        F.col(date_col).cast("string"),
    )


def cache_key_date(key_col: str = "cache_key") -> Column:
    """Parse a cache key's date suffix. Keys without one, such as other applications', default to 1970-01-01."""
    suffix = F.right(key_col, F.lit(_DATE_LENGTH))
    parsed_date = F.when(
        suffix.rlike(r"\A[1-9]\d{3}-\d\d-\d\d\z"), suffix.try_cast("date")
    )
    return F.coalesce(parsed_date, F.expr("DATE '1970-01-01'"))


def state_key() -> Column:
    """Build a state key of the form ``USER-GAME``."""
    return F.concat("user_id", F.lit(STATE_KEY_SEPARATOR), "game_id")


def split_state_key(key_col: str = "state_key") -> Column:
    """Split a state key on every separator. The ids are unambiguous only if there are exactly two parts."""
    return F.split(key_col, STATE_KEY_SEPARATOR)
