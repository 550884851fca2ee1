"""Reports over the stored daily table."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.learning import summarize_players
from playtally.operators import daily_reports, estimates
from playtally.plans.inputs import daily, new_scratch_paths
from playtally.sources.parquet import table_path


def user_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily play time and the minutes remaining under the daily limit."""
    return daily_reports.compute_user_totals(daily(spark, data_dir))


def limit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a user reached a limit."""
    return daily_reports.limit_streaks(daily(spark, data_dir))


def trailing_week_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's play time in the trailing seven days with the previous seven."""
    return daily_reports.compare_trailing_weeks(daily(spark, data_dir))


def top_players_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by play time for each game and week."""
    return daily_reports.rank_top_players(daily(spark, data_dir))


def play_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minutes and player counts by day, week and month, per game and overall."""
    return daily_reports.rollup_by_period(daily(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, split by whether users reached a limit in their first week."""
    return daily_reports.cohort_retention(daily(spark, data_dir))


def games_sharing_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that the same users play on the same day, and that therefore share a daily limit."""
    return daily_reports.compute_game_cooccurrence(daily(spark, data_dir))


def approx_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily play time per game and week."""
    return estimates.estimate_minutes_percentiles(daily(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's active players over 1, 7 and 28 days from stored daily sketches."""
    (sketches_path,) = new_scratch_paths(spark, "summaries")
    return estimates.estimate_active_players(
        summarize_players(spark, table_path(data_dir, "daily_play_time"), sketches_path)
    )
