"""Filter the service's request log by endpoint. Duplicate log entries count as a single request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_limit_check() -> Column:
    """Check whether a log entry is a ``restriction`` request with a non-null ``game_id``. An empty string is valid."""
    return (F.col("endpoint") == "restriction") & F.col("game_id").isNotNull()


def filter_limit_checks(request_log: DataFrame) -> DataFrame:
    """Return the distinct valid limit checks."""
    return request_log.filter(is_limit_check()).drop("endpoint").distinct()


def filter_invalid_limit_checks(request_log: DataFrame) -> DataFrame:
    """Return the distinct limit checks with a null ``game_id``."""
    return request_log.filter(
        (F.col("endpoint") == "restriction") & F.col("game_id").isNull()
    ).distinct()


def filter_play_time_requests(request_log: DataFrame) -> DataFrame:
    """Return the distinct play-time requests. An empty ``game_id`` means all games and is normalized to null."""
    return (
        request_log.filter(F.col("endpoint") == "play_time")
        .drop("endpoint")
        .withColumn("game_id", F.nullif("game_id", F.lit("")))
        .distinct()
    )


def get_requested_user_days(requests: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, play_date)`` pairs referenced by the requests."""
    return requests.select("user_id", F.col("as_of_date").alias("play_date")).distinct()
