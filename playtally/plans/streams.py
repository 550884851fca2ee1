"""Queries that run a streaming job with the input tables as its backlog and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.jobs.deployment import topic_to_answers
from playtally.operators.cache import drop_expired
from playtally.operators.updates import has_key
from playtally.plans.inputs import copy_daily_table, new_scratch_paths
from playtally.schemas import DAILY_KEY, DAILY_UPDATES
from playtally.sources import layouts
from playtally.sources.cache_table import CacheTable
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.parquet import read_parquet, read_table, table_path, write_new
from playtally.streaming import checks, events, play_time, processors, replay, updates
from playtally.streaming.runtime import run_flows


def stream_final_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the daily table after the final processor upserts the topic's closed daily windows."""
    daily_path, quarantine_path, checkpoint_path = new_scratch_paths(
        spark, "daily", "quarantine", "progress"
    )
    daily_table = copy_daily_table(spark, data_dir, daily_path)
    run_flows(
        processors.final_processor(
            spark, table_path(data_dir, "topic_records"), daily_path, quarantine_path
        ),
        checkpoint_path,
    )
    return daily_table.read()


def stream_running_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the daily table after the running processor upserts all counts from the topic."""
    daily_path, cache_path, quarantine_path, checkpoint_path = new_scratch_paths(
        spark, "daily", "cache", "quarantine", "progress"
    )
    daily_table = copy_daily_table(spark, data_dir, daily_path)
    topic_path = table_path(data_dir, "topic_records")
    run_flows(
        processors.running_processor(
            spark, topic_path, daily_path, cache_path, quarantine_path
        ),
        checkpoint_path,
    )
    return daily_table.read()


def stream_open_day_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily windows still open in the final processor's state store after it consumes the backlog."""
    daily_path, checkpoint_path = new_scratch_paths(spark, "daily", "progress")
    run_flows(
        processors.final_processor(
            spark, table_path(data_dir, "topic_records"), daily_path
        ),
        checkpoint_path,
    )
    return processors.read_open_days(spark, checkpoint_path)


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final processor's closed daily windows after replaying the topic one day at a time."""
    (daily_path,) = new_scratch_paths(spark, "daily")
    daily_table = replay.replay_by_day(
        spark, table_path(data_dir, "topic_records"), daily_path
    )
    return daily_table.read().select(*DAILY_KEY, "distinct_minutes")


def stream_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running processor's counts when stopped three days before the topic ends, and after a restart."""
    (daily_path,) = new_scratch_paths(spark, "daily")
    return replay.simulate_restart(
        spark, table_path(data_dir, "topic_records"), daily_path
    )


def topic_to_restriction_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all limit checks after the running processor has updated the daily table."""
    (output_path,) = new_scratch_paths(spark, "deployment")
    input_paths = (
        table_path(data_dir, table)
        for table in ("topic_records", "daily_play_time", "service_requests")
    )
    return topic_to_answers(spark, *input_paths, output_path).read().drop("as_of_date")


def stream_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event archive with redeliveries and producer retries deduplicated."""
    output_path, quarantine_path, checkpoint_path = new_scratch_paths(
        spark, "archive", "quarantine", "progress"
    )
    run_flows(
        events.archive_events(
            spark, table_path(data_dir, "topic_records"), output_path, quarantine_path
        ),
        checkpoint_path,
    )
    return KeyedTable(spark, output_path, layouts.EVENT_ARCHIVE).read()


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per user, day and limit reached."""
    output_path, state_path, checkpoint_path = new_scratch_paths(
        spark, "alerts", "state", "progress"
    )
    run_flows(
        events.raise_limit_alerts(
            spark, table_path(data_dir, "play_events"), output_path, state_path
        ),
        checkpoint_path,
    )
    return KeyedTable(spark, output_path, layouts.LIMIT_ALERTS).read()


def stream_live_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per game in 15-minute windows that slide every 5 minutes."""
    output_path, state_path, checkpoint_path = new_scratch_paths(
        spark, "players", "state", "progress"
    )
    run_flows(
        events.count_live_players(
            spark, table_path(data_dir, "play_events"), output_path, state_path
        ),
        checkpoint_path,
    )
    return (
        KeyedTable(spark, output_path, layouts.LIVE_PLAYERS).read().drop("window_date")
    )


def stream_updates_to_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running processor's unexpired cache entries as of the last emitted update."""
    cache_path, checkpoint_path = new_scratch_paths(spark, "cache", "progress")
    run_flows(
        updates.cache_counts(spark, table_path(data_dir, "daily_updates"), cache_path),
        checkpoint_path,
    )
    last_emitted_at = (
        read_table(spark, data_dir, "daily_updates")
        .filter(has_key())
        .agg(F.max("emitted_at"))
        .scalar()
    )
    return drop_expired(CacheTable(spark, cache_path).read(), last_emitted_at)


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily total and blocked status of each user whose counts were updated."""
    output_path, state_path, checkpoint_path = new_scratch_paths(
        spark, "totals", "state", "progress"
    )
    updates_path = table_path(data_dir, "daily_updates")
    daily_path = table_path(data_dir, "daily_play_time")
    run_flows(
        updates.maintain_user_totals(
            spark, updates_path, daily_path, output_path, state_path
        ),
        checkpoint_path,
    )
    return KeyedTable(spark, output_path, layouts.USER_TOTALS).read()


def stream_restriction_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each limit check against the latest count updates as of its request time."""
    output_path, state_path, checkpoint_path = new_scratch_paths(
        spark, "answers", "state", "progress"
    )
    requests_path = table_path(data_dir, "service_requests")
    updates_path = table_path(data_dir, "daily_updates")
    run_flows(
        checks.answer_checks(
            spark, requests_path, updates_path, output_path, state_path
        ),
        checkpoint_path,
    )
    answers_df = KeyedTable(
        spark, output_path, layouts.TIMESTAMPED_LIMIT_ANSWERS
    ).read()
    return answers_df.select(
        "request_id", "current_game_time", "total_play_time", "can_play"
    )


def stream_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly denial rates per game, evaluating limit checks against the stored table."""
    output_path, state_path, checkpoint_path = new_scratch_paths(
        spark, "denials", "state", "progress"
    )
    requests_path = table_path(data_dir, "service_requests")
    daily_path = table_path(data_dir, "daily_play_time")
    run_flows(
        checks.watch_denials(spark, requests_path, daily_path, output_path, state_path),
        checkpoint_path,
    )
    return (
        KeyedTable(spark, output_path, layouts.DENIAL_RATES).read().drop("request_date")
    )


def stream_play_after_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each limit check to the play activity in the following ten minutes."""
    output_path, state_path, checkpoint_path = new_scratch_paths(
        spark, "matches", "state", "progress"
    )
    requests_path = table_path(data_dir, "service_requests")
    events_path = table_path(data_dir, "play_events")
    run_flows(
        checks.match_play_after_checks(
            spark, requests_path, events_path, output_path, state_path
        ),
        checkpoint_path,
    )
    return (
        KeyedTable(spark, output_path, layouts.PLAY_AFTER_CHECKS)
        .read()
        .drop("play_date")
    )


def stream_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the update log and return the new rows, one per running count increase."""
    updates_path, quarantine_path, checkpoint_path = new_scratch_paths(
        spark, "updates", "quarantine", "progress"
    )
    existing_df = write_new(read_table(spark, data_dir, "daily_updates"), updates_path)
    run_flows(
        processors.log_count_updates(
            spark, table_path(data_dir, "topic_records"), updates_path, quarantine_path
        ),
        checkpoint_path,
    )
    is_new = F.coalesce(
        F.col("update_id") > existing_df.agg(F.max("update_id")).scalar(), F.lit(True)
    )
    return read_parquet(spark, updates_path, DAILY_UPDATES).filter(is_new)


def stream_cache_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the running processor's counts with its cache after a cache outage on the second-to-last day."""
    daily_path, cache_path = new_scratch_paths(spark, "daily", "cache")
    return replay.simulate_cache_outage(
        spark, table_path(data_dir, "topic_records"), daily_path, cache_path
    )


def stream_cache_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all play-time requests in order, using the cache-aside pattern on a copy of the cache."""
    cache_path, output_path, checkpoint_path = new_scratch_paths(
        spark, "cache", "answers", "progress"
    )
    CacheTable(spark, cache_path).put(read_table(spark, data_dir, "cache_entries"))
    input_paths = (
        table_path(data_dir, table)
        for table in ("service_requests", "daily_updates", "daily_play_time")
    )
    run_flows(
        play_time.serve_play_time(spark, *input_paths, cache_path, output_path),
        checkpoint_path,
    )
    return (
        KeyedTable(spark, output_path, layouts.PLAY_TIME_ANSWERS)
        .read()
        .drop("as_of_date")
    )
