"""Business rules shared by all jobs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# These values must be consistent across the topic, the processors and the service.
LOCAL_OFFSET_HOURS = 7
CLOSING_GRACE_SECONDS = 5
CACHE_TTL_SECONDS = 86_400
SERVICE_KEY_PREFIX = "user_game_time:"
PROCESSOR_KEY_PREFIX = "game_time:"
TOPIC_PARTITIONS = 3


@dataclass(frozen=True)
class Limits:
    """Daily play-time limits in minutes. A user who is exactly at a limit is blocked from further play."""

    per_game: int = 60
    per_day: int = 120

    def __post_init__(self) -> None:
        if self.per_game < 1 or self.per_day < 1:
            raise ValueError(f"limits must be at least one minute, got {self}")

    def reached(self, game_minutes_col: str, total_minutes_col: str) -> Column:
        """Return a predicate that is true when either column is at or above its limit."""
        return (F.col(game_minutes_col) >= self.per_game) | (
            F.col(total_minutes_col) >= self.per_day
        )

    def allow(self, game_minutes_col: str, total_minutes_col: str) -> Column:
        """Return a predicate that is true when both columns are below their limits."""
        return ~self.reached(game_minutes_col, total_minutes_col)


DEFAULT_LIMITS = Limits()
