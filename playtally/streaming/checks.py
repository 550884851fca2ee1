"""Streaming jobs that answer limit checks, monitor denial rates and audit play events after a check.

These jobs use no watermark and never drop late data. State is stored in date-partitioned tables, and each
micro-batch reads only the partitions it needs.
"""

import posixpath
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas
from playtally.functions import clock
from playtally.operators.enforcement import AUDIT_WINDOW, join_events_after_checks
from playtally.operators.hot_keys import lookup_join
from playtally.operators.limit_checks import (
    answer_from_updates,
    count_hourly_denials,
    with_stored_minutes,
)
from playtally.operators.minutes import with_play_date
from playtally.operators.requests import get_requested_user_days, is_limit_check
from playtally.operators.updates import last_update_per_moment
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.schemas import USER_DAY_KEY
from playtally.session import persisted
from playtally.sources import layouts
from playtally.sources.daily_store import read_daily_table
from playtally.sources.keyed_table import KeyedTable, collect_distinct_dates
from playtally.sources.parquet import stream_parquet
from playtally.streaming.events import stream_events
from playtally.streaming.runtime import Flow, build_batch_flow
from playtally.streaming.updates import stream_updates

_CHECK_COLUMNS = ["request_id", "user_id", "game_id", "as_of_date", "requested_at"]


def _stream_checks(spark: SparkSession, requests: str) -> DataFrame:
    return (
        stream_parquet(spark, requests, schemas.SERVICE_REQUESTS)
        .filter(is_limit_check())
        .select(_CHECK_COLUMNS)
    )


def _with_request_date(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn("request_date", clock.date_of(time_column))


def answer_checks(
    spark: SparkSession,
    requests: str,
    updates: str,
    output: str,
    state: str,
    limits: Limits = DEFAULT_LIMITS,
) -> list[Flow]:
    """Answer each limit check using the minute counts as of its request time.

    Checks are answered immediately. If an update emitted before a check arrives late, the stored answer is
    corrected, so the final result does not depend on how the two streams interleave.
    """
    answers_table = KeyedTable(spark, output, layouts.TIMESTAMPED_LIMIT_ANSWERS)
    updates_log = KeyedTable(spark, state, layouts.UPDATES_LOG)

    def find_stale_checks(updates_df: DataFrame) -> DataFrame:
        earliest_updates_df = updates_df.groupBy(
            "user_id", F.col("play_date").alias("as_of_date")
        ).agg(F.min("emitted_at").alias("since"))
        answers_df = lookup_join(
            answers_table.read(collect_distinct_dates(updates_df)),
            earliest_updates_df,
            ["user_id", "as_of_date"],
            "inner",
        )
        return answers_df.filter("requested_at >= since").select(_CHECK_COLUMNS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = batch_df.filter(F.col("update_id").isNotNull())
        new_checks_df = batch_df.filter(F.col("request_id").isNotNull()).select(
            _CHECK_COLUMNS
        )
        with persisted(batch_df), persisted(
            new_checks_df.unionByName(find_stale_checks(updates_df)).distinct()
        ) as checks_df:
            updates_log.append(
                last_update_per_moment(updates_df), condense=last_update_per_moment
            )
            matching_updates_df = updates_log.read(
                collect_distinct_dates(checks_df, "as_of_date")
            ).join(get_requested_user_days(checks_df), USER_DAY_KEY, "left_semi")
            answers_table.upsert(
                answer_from_updates(checks_df, matching_updates_df, limits)
            )

    combined_df = _stream_checks(spark, requests).unionByName(
        stream_updates(spark, updates), allowMissingColumns=True
    )
    return [
        build_batch_flow(
            "limit_answers", combined_df.drop("window_start", "window_end"), write_batch
        )
    ]


def watch_denials(
    spark: SparkSession,
    requests: str,
    table: str,
    output: str,
    state: str,
    limits: Limits = DEFAULT_LIMITS,
    database_options: Mapping[str, str] | None = None,
) -> list[Flow]:
    """Maintain hourly denial metrics per game, broken down by limit type.

    Each check is evaluated once, against the daily table at processing time. Each micro-batch recomputes the
    aggregates for the affected hours and games.
    """
    rates_table = KeyedTable(spark, output, layouts.DENIAL_RATES)
    evaluated_table = KeyedTable(spark, state, layouts.EVALUATED_CHECKS)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        hourly_df = batch_df.distinct().withColumn(
            "hour_start", clock.truncate_time("requested_at", clock.HOUR)
        )
        with persisted(_with_request_date(hourly_df, "hour_start")) as checks_df:
            daily_df = read_daily_table(
                spark,
                table,
                collect_distinct_dates(checks_df, "as_of_date"),
                database_options,
            )
            evaluated_table.insert_new(
                with_stored_minutes(
                    checks_df,
                    daily_df.join(
                        get_requested_user_days(checks_df), USER_DAY_KEY, "left_semi"
                    ),
                )
            )
            keys_df = checks_df.select(*rates_table.layout.key).distinct()
            affected_checks_df = evaluated_table.read(
                collect_distinct_dates(checks_df, "request_date")
            ).join(keys_df, keys_df.columns, "left_semi")
            rates_table.upsert(
                _with_request_date(
                    count_hourly_denials(affected_checks_df, limits), "hour_start"
                )
            )

    return [
        build_batch_flow("denial_rates", _stream_checks(spark, requests), write_batch)
    ]


def _collect_dates_with_offset(
    df: DataFrame, time_column: str, offset: timedelta
) -> list[str]:
    """Collect the distinct dates of the timestamps before and after shifting by ``offset`` (less than one day)."""
    date_array = F.array(
        clock.date_of(time_column), clock.date_of(clock.shift(time_column, offset))
    )
    return collect_distinct_dates(df.select(F.explode(date_array).alias("play_date")))


def match_play_after_checks(
    spark: SparkSession, requests: str, events: str, output: str, state: str
) -> list[Flow]:
    """Join each limit check to events for the same user and game in the following ten minutes.

    Each match is written once, by the micro-batch in which the second of its two rows arrives.
    """
    matches_table = KeyedTable(spark, output, layouts.PLAY_AFTER_CHECKS)
    checks_log = KeyedTable(spark, posixpath.join(state, "checks"), layouts.CHECKS_LOG)
    events_log = KeyedTable(spark, posixpath.join(state, "events"), layouts.EVENTS_LOG)

    def filter_to_batch_keys(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return existing_df.join(
            batch_df.select("user_id", "game_id").distinct(),
            ["user_id", "game_id"],
            "left_semi",
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        checks_df = (
            batch_df.select("request_id", "user_id", "game_id", "requested_at")
            .dropna()
            .distinct()
        )
        events_df = (
            batch_df.select("user_id", "game_id", "event_time").dropna().distinct()
        )
        with persisted(checks_df), persisted(events_df):
            prior_checks_df = filter_to_batch_keys(
                events_df,
                checks_log.read(
                    _collect_dates_with_offset(events_df, "event_time", -AUDIT_WINDOW)
                ),
            )
            prior_events_df = filter_to_batch_keys(
                checks_df,
                events_log.read(
                    _collect_dates_with_offset(checks_df, "requested_at", AUDIT_WINDOW)
                ),
            )
            new_check_matches_df = join_events_after_checks(
                checks_df, events_df.unionByName(prior_events_df.drop("play_date"))
            )
            new_event_matches_df = join_events_after_checks(prior_checks_df, events_df)
            matches_table.insert_new(
                with_play_date(
                    new_check_matches_df.unionByName(new_event_matches_df).distinct()
                )
            )
            checks_log.append(_with_request_date(checks_df, "requested_at"))
            events_log.append(with_play_date(events_df))

    combined_df = _stream_checks(spark, requests).unionByName(
        stream_events(spark, events), allowMissingColumns=True
    )
    return [build_batch_flow("play_after_checks", combined_df, write_batch)]
