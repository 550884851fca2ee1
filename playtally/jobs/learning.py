"""Jobs that train and evaluate models and store sketches for later use."""

import datetime
import logging
import posixpath

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas
from playtally.models import forecast, habits, player_risk
from playtally.models.player_risk import Outcome
from playtally.operators.estimates import build_player_sketches
from playtally.operators.events import filter_complete_events
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.sources.daily_store import get_latest_date, read_daily_table
from playtally.sources.parquet import read_parquet, write_new
from playtally.sources.scratch import materialize

log = logging.getLogger(__name__)


def _save_report(metrics_df: DataFrame, output: str) -> None:
    """Save a single row of evaluation metrics alongside the evaluated output, and log it."""
    saved_df = write_new(metrics_df, posixpath.join(output, "quality"))
    log.info("held-out quality: %s", saved_df.first().asDict())


def _get_lookback_start(daily_df: DataFrame, days: int) -> datetime.date:
    return get_latest_date(daily_df) - datetime.timedelta(days=days - 1)


def train_risk_model(
    spark: SparkSession,
    table: str,
    outcome: Outcome,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Train the risk model, holding out the table's last days for evaluation. Returns the holdout scores.

    The model and its evaluation metrics are saved to ``output``, which must be a new directory.
    """
    daily_df = read_daily_table(spark, table)
    holdout_start = _get_lookback_start(daily_df, outcome.horizon_days)
    first_day = daily_df.agg(F.min("play_date")).first()[0] or holdout_start
    cutoffs = [
        holdout_start,
        *player_risk.training_cutoffs(outcome, first_day, holdout_start),
    ]
    examples_df = materialize(
        player_risk.build_examples(
            player_risk.user_days(daily_df, limits), outcome, cutoffs
        ),
        "examples",
    )
    model = player_risk.train(examples_df.filter(F.col("cutoff") < holdout_start))
    model.save(posixpath.join(output, "model"))
    scores_df = player_risk.score(
        model, examples_df.filter(F.col("cutoff") == holdout_start)
    )
    _save_report(player_risk.evaluate_predictions(scores_df), output)
    return scores_df.withColumnRenamed("label", outcome.name)


def score_users(
    spark: SparkSession,
    table: str,
    outcome: Outcome,
    trained: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Score users for the days after the table's latest date, using the model saved in ``trained``."""
    daily_df = read_daily_table(spark, table)
    cutoff = get_latest_date(daily_df) + datetime.timedelta(days=1)
    examples_df = player_risk.build_examples(
        player_risk.user_days(daily_df, limits), outcome, [cutoff]
    )
    model = LogisticRegressionModel.load(posixpath.join(trained, "model"))
    return write_new(player_risk.score(model, examples_df).drop("label"), output)


def judge_forecast(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Backtest the forecast on the table's last week, and save the error metrics to ``output``."""
    totals_df = materialize(
        forecast.game_totals(read_daily_table(spark, table)), "game-totals"
    )
    holdout_start = _get_lookback_start(totals_df, forecast.HORIZON_DAYS)
    backtest_df = forecast.with_actuals(
        forecast.forecast(totals_df, holdout_start), totals_df
    )
    saved_df = write_new(backtest_df, posixpath.join(output, "forecast"))
    _save_report(forecast.compute_errors(saved_df), output)
    return saved_df.drop("week_before")


def forecast_next_week(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Forecast each game's minutes for the seven days after the table's latest date."""
    totals_df = materialize(
        forecast.game_totals(read_daily_table(spark, table)), "game-totals"
    )
    return write_new(
        forecast.forecast(
            totals_df, get_latest_date(totals_df) + datetime.timedelta(days=1)
        ),
        output,
    )


def segment_players(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Segment players by hourly play profile, and save the centroids and player assignments to ``output``."""
    events_df = filter_complete_events(read_parquet(spark, events, schemas.PLAY_EVENTS))
    segmented_df = habits.with_segments(
        materialize(habits.build_hourly_profiles(events_df), "profiles")
    )
    centroids_df = write_new(
        habits.segment_centres(segmented_df), posixpath.join(output, "centres")
    )
    return write_new(
        habits.compute_centre_distances(segmented_df, centroids_df),
        posixpath.join(output, "players"),
    )


def summarize_players(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write one player sketch per game and day, which can be merged into estimates for any period."""
    return write_new(build_player_sketches(read_daily_table(spark, table)), output)
