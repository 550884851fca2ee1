"""Batch queries over the topic and the processors' saved state."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import ingest
from playtally.operators import estimates, lateness, saved_state, topic_health
from playtally.plans.inputs import (
    new_scratch_paths,
    materialize_topic_events,
    read_topic_events,
    topic_records,
)
from playtally.sources.parquet import read_table, table_path


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into a typed event table, preserving each record's partition and offset."""
    (output_path,) = new_scratch_paths(spark, "events")
    return (
        ingest.decode_topic(spark, table_path(data_dir, "topic_records"), output_path)
        .read()
        .drop("record_date")
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that have no valid event and return them with their rejection reasons."""
    (quarantine_path,) = new_scratch_paths(spark, "quarantine")
    return (
        ingest.quarantine_topic(
            spark, table_path(data_dir, "topic_records"), quarantine_path
        )
        .read()
        .drop("record_date")
    )


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that either processor would drop as late."""
    return lateness.find_late_events(materialize_topic_events(spark, data_dir))


def late_minutes_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the play time lost by dropping late events under each candidate grace period."""
    return lateness.compute_lost_minutes(materialize_topic_events(spark, data_dir))


def on_time_final_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the final processor's closed daily windows in batch, evaluating lateness per record."""
    return lateness.compute_on_time_final_rows(
        materialize_topic_events(spark, data_dir)
    )


def on_time_running_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the running processor's counts in batch, evaluating lateness per record."""
    return lateness.compute_on_time_running_rows(
        materialize_topic_events(spark, data_dir)
    )


def time_basis_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose results differ between the two processors because they window on different timestamps."""
    return lateness.time_basis_differences(read_topic_events(spark, data_dir))


def replay_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-partition offset ranges needed to replay a day."""
    return topic_health.compute_replay_ranges(topic_records(spark, data_dir))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load, duplicates and key skew for each partition."""
    return topic_health.compute_partition_health(
        read_table(spark, data_dir, "topic_records")
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between event time and arrival in the topic."""
    return topic_health.estimate_delay_percentiles(read_topic_events(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's hot keys by approximate record count."""
    return estimates.estimate_hot_keys(read_table(spark, data_dir, "topic_records"))


def saved_state_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live entries in the state changelog."""
    return saved_state.get_live_states(read_table(spark, data_dir, "window_states"))


def state_key_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's users and games whose minutes a hyphen-delimited state key attributes to the wrong IDs."""
    return saved_state.find_misparsed_keys(read_topic_events(spark, data_dir))


def resume_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each minute set before and after merging the topic into the saved state."""
    output_path, quarantine_path = new_scratch_paths(spark, "states", "quarantine")
    state_path = table_path(data_dir, "window_states")
    topic_path = table_path(data_dir, "topic_records")
    merged_table = ingest.take_over_state(
        spark, state_path, topic_path, output_path, quarantine_path
    )
    return merged_table.read().select(
        "state_key", "play_date", "saved_minutes", "distinct_minutes"
    )
