"""Point-in-time lookups of counts and other values as of each request's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions import clock
from playtally.operators.hot_keys import salt_hot_keys, with_hot_key_flag
from playtally.schemas import DAILY_KEY, USER_DAY_KEY


def sums_at_request_time(
    checks: DataFrame, changes: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Add to each check the running sums of its user's changes on its date, up to and including ``requested_at``.

    ``changes`` has the daily key, a timestamp ``at`` and the measures. Each measure produces two columns:
    ``game_<measure>`` for the requested game and ``total_<measure>`` for all games.

    Joining checks to changes would be quadratic for a shared account, so the two are unioned and summed over a window.
    The length of a day bounds its changes but not its checks, so user-days with very many checks are salted.
    """
    requests = checks.withColumns(
        {"play_date": F.col("as_of_date"), "at": F.col("requested_at")}
    )
    requests, salted_changes = salt_hot_keys(
        requests, changes.select(*DAILY_KEY, "at", *measures), USER_DAY_KEY
    )
    running_sums = [
        F.zeroifnull(
            F.sum(measure).over(Window.partitionBy(*key, "salt").orderBy("at"))
        ).alias(f"{scope}_{measure}")
        for scope, key in {"game": DAILY_KEY, "total": USER_DAY_KEY}.items()
        for measure in measures
    ]
    return (
        salted_changes.unionByName(requests, allowMissingColumns=True)
        .repartition(*USER_DAY_KEY, "salt")
        .select(*checks.columns, *running_sums)
        .filter(F.col("request_id").isNotNull())
    )


def highest_before(
    requests: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``highest``, the maximum ``value`` in the history for each request's key before that request.

    ``history`` has the key, ``value``, a timestamp ``at`` and the ``request_id`` that produced the row, if any. On a
    timestamp tie, a row is visible to requests with a higher id, or to all requests if its id is null.

    The inputs are unioned into one timeline that is shuffled and sorted once. Both may be skewed, so hot keys are
    bucketed by second. Each bucket starts with a null-timestamp row that carries forward the maximum of earlier ones.
    """
    timeline = requests.withColumn("at", F.col("requested_at")).unionByName(
        history, allowMissingColumns=True
    )
    second_bucket = F.when(F.col("is_hot"), clock.time_bucket("at", clock.SECOND))
    timeline = with_hot_key_flag(timeline, key).withColumn("second", second_bucket)
    preceding_frame = Window.unboundedPreceding, -1
    is_history = F.col("value").isNotNull()
    prior_max = F.max(F.max("value")).over(
        Window.partitionBy(*key).orderBy("second").rowsBetween(*preceding_frame)
    )
    carry_forward = (
        timeline.filter("is_hot")
        .groupBy(*key, "second")
        .agg(prior_max.alias("value"))
        .filter(is_history)
    )
    # Keys often share a prefix, so sorting by their hash first avoids most string comparisons.
    window = Window.partitionBy(F.xxhash64(*key), *key, "second").orderBy(
        "at", "request_id", is_history
    )
    return (
        timeline.unionByName(carry_forward, allowMissingColumns=True)
        .withColumn(
            "highest", F.max("value").over(window.rowsBetween(*preceding_frame))
        )
        .filter(~is_history)
        .select(*requests.columns, "highest")
    )
