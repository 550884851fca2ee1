"""Machine learning queries over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import learning
from playtally.models import automation, player_risk
from playtally.plans.inputs import new_scratch_paths, read_play_events
from playtally.sources.parquet import table_path


def predict_limit_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability of reaching a limit in the table's last week, with the actual outcome."""
    (output_path,) = new_scratch_paths(spark, "trained")
    return learning.train_risk_model(
        spark,
        table_path(data_dir, "daily_play_time"),
        player_risk.REACHES_LIMIT,
        output_path,
    )


def predict_lapsed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent player's churn probability for the table's last two weeks, with the actual outcome."""
    (output_path,) = new_scratch_paths(spark, "trained")
    return learning.train_risk_model(
        spark, table_path(data_dir, "daily_play_time"), player_risk.LAPSES, output_path
    )


def forecast_game_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual minutes per game for the table's last week."""
    (output_path,) = new_scratch_paths(spark, "judged")
    return learning.judge_forecast(
        spark, table_path(data_dir, "daily_play_time"), output_path
    )


def player_habit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four segments by their local hours of play."""
    (output_path,) = new_scratch_paths(spark, "segments")
    return learning.segment_players(
        spark, table_path(data_dir, "play_events"), output_path
    )


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's score for automated or shared use, with the underlying features."""
    return automation.score_accounts(read_play_events(spark, data_dir))
