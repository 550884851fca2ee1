"""Forecast each game's total minutes as its recent level multiplied by a weekday factor.

The factors are shared by all games, because most games have too little data to estimate their own weekly seasonality.
The level uses the full history, exponentially weighted with a half-life of ``HALF_LIFE_DAYS``.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 7
HALF_LIFE_DAYS = 14


def game_totals(daily: DataFrame) -> DataFrame:
    """Sum ``minutes`` across all users per game and date."""
    return daily.groupBy("game_id", "play_date").agg(
        F.sum("distinct_minutes").alias("minutes")
    )


def forecast(totals: DataFrame, start_date: datetime.date) -> DataFrame:
    """Compute ``forecast_minutes`` for the week from ``start_date``, for each game with earlier history."""
    age = F.datediff(F.lit(start_date), "play_date")
    history = totals.filter(age > 0)
    weight = F.pow(0.5, age / HALF_LIFE_DAYS)

    # Only dates with rows contribute, so a date missing from the table is not treated as zero activity.
    weekday_factors = (
        history.groupBy("play_date")
        .agg(F.sum("minutes").alias("minutes"))
        .groupBy(F.weekday("play_date").alias("weekday"))
        .agg(F.avg("minutes").alias("factor"), F.sum(weight).alias("weight"))
    )
    seasonality = weekday_factors.agg(
        F.struct(
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "factors"
            ),
            F.avg("factor").alias("usual_factor"),
            F.sum(F.col("factor") * F.col("weight")).alias("weighted_factors"),
        )
    ).scalar()

    factor = F.coalesce(
        F.try_element_at("shape.factors", F.weekday("play_date")), "shape.usual_factor"
    )
    level = F.try_divide("weighted_minutes", "shape.weighted_factors")
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + datetime.timedelta(days=HORIZON_DAYS - 1))
    )
    return (
        history.groupBy("game_id")
        .agg(F.sum(weight * F.col("minutes")).alias("weighted_minutes"))
        .withColumn("shape", seasonality)
        .withColumn("play_date", F.explode(forecast_dates))
        .select(
            "game_id",
            "play_date",
            F.round(F.greatest(level * factor, F.lit(0.0)), 3).alias(
                "forecast_minutes"
            ),
        )
    )


def with_actuals(forecasts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``actual_minutes`` and the seasonal naive baseline ``week_before``, the minutes from seven days earlier."""
    join_keys = ["game_id", "play_date"]
    baseline = totals.select(
        "game_id",
        F.date_add("play_date", 7).alias("play_date"),
        F.col("minutes").alias("old"),
    )
    return (
        forecasts.join(totals, join_keys, "left")
        .join(baseline, join_keys, "left")
        .select(
            *forecasts.columns,
            F.zeroifnull("minutes").alias("actual_minutes"),
            F.zeroifnull("old").alias("week_before"),
        )
    )


def compute_errors(forecasts_with_actuals: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and of the previous-week baseline."""
    return forecasts_with_actuals.agg(
        F.sum("actual_minutes").alias("actual_minutes"),
        F.expr("sum(abs(forecast_minutes - actual_minutes)) AS forecast_error"),
        F.expr("sum(abs(week_before - actual_minutes)) AS week_before_error"),
    )
