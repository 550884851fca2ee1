"""Predict from a user's last four weeks whether they will reach a play-time limit or churn.

An example is a user at a *cutoff* date: features come from the days before the cutoff, and the label from the
days on or after it. A model is trained on weekly historical cutoffs and can then score any later cutoff.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.daily_reports import is_limit_reached, compute_user_totals
from playtally.rules import DEFAULT_LIMITS, Limits

HISTORY_DAYS = 28
_ROC_BINS = 10_000


@dataclass(frozen=True)
class Outcome:
    """A prediction target. ``eligible`` and ``event`` are SQL predicates on a row of ``user_days``.

    A user is scored if any day in their history satisfies ``eligible``. The label is true if ``event`` occurs
    within the horizon; ``by_absence`` inverts it.
    """

    name: str
    horizon_days: int
    eligible: str
    event: str
    by_absence: bool = False


REACHES_LIMIT = Outcome(
    "reached_limit", horizon_days=7, eligible="true", event="at_limit"
)
LAPSES = Outcome(
    "lapsed",
    horizon_days=14,
    eligible="minutes > 0",
    event="minutes > 0",
    by_absence=True,
)


def outcome_named(name: str) -> Outcome:
    """Look up an outcome by the name of its label column."""
    for outcome in (REACHES_LIMIT, LAPSES):
        if outcome.name == name:
            return outcome
    raise ValueError(f"there is no outcome {name!r}")


def user_days(daily: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Aggregate the daily table to one row per user and date, with ``minutes`` and ``at_limit``."""
    return compute_user_totals(daily, limits).select(
        "user_id",
        "play_date",
        F.col("total_play_time").alias("minutes"),
        is_limit_reached(limits).alias("at_limit"),
    )


def _feature_aggregates() -> list[Column]:
    """Build the feature aggregates over a user's daily rows; ``age`` is 1 for the day before the cutoff."""
    age = F.col("age")
    is_active = F.col("minutes") > 0

    def log_sum(value: Column, lookback_days: int) -> Column:
        return F.log1p(
            F.sum(F.when(age.between(1, lookback_days) & is_active, value).otherwise(0))
        )

    recency_days = F.coalesce(
        F.min(F.when((age >= 1) & is_active, age)), F.lit(HISTORY_DAYS + 1)
    )
    return [
        log_sum(F.col("minutes"), HISTORY_DAYS),
        log_sum(F.col("minutes"), 7),
        log_sum(F.lit(1), HISTORY_DAYS),
        log_sum(F.col("at_limit").cast("int"), HISTORY_DAYS),
        F.log(recency_days),
        recency_days / HISTORY_DAYS,
    ]


def build_examples(
    daily_activity: DataFrame, outcome: Outcome, cutoffs: Sequence[datetime.date]
) -> DataFrame:
    """Build the feature ``values`` and ``label`` per eligible user and cutoff. All cutoffs must share a weekday."""
    has_event = F.expr(f"bool_or(age <= 0 AND ({outcome.event}))")
    # Explode each day only to the cutoffs whose lookback or horizon covers it, so more cutoffs add no fan-out.
    offset = F.pmod(
        F.datediff(F.lit(cutoffs[0]), "play_date") + outcome.horizon_days - 1, F.lit(7)
    )
    ages = F.sequence(offset + 1 - outcome.horizon_days, F.lit(HISTORY_DAYS), F.lit(7))
    return (
        daily_activity.withColumn("age", F.explode(ages))
        .withColumn("cutoff", F.date_add("play_date", "age"))
        .filter(F.col("cutoff").isin(list(cutoffs)))
        .groupBy("user_id", "cutoff")
        .agg(
            F.array(*_feature_aggregates()).alias("values"),
            (~has_event if outcome.by_absence else has_event).alias("label"),
            F.expr(f"bool_or(age > 0 AND ({outcome.eligible}))").alias("eligible"),
        )
        .filter("eligible")
        .drop("eligible")
    )


def training_cutoffs(
    outcome: Outcome, start_date: datetime.date, end_date: datetime.date
) -> list[datetime.date]:
    """Return weekly cutoffs covering all history, back from the latest whose label window ends before ``end_date``."""
    cutoffs = [end_date - datetime.timedelta(days=outcome.horizon_days)]
    while (cutoffs[-1] - start_date).days > HISTORY_DAYS:
        cutoffs.append(cutoffs[-1] - datetime.timedelta(weeks=1))
    return cutoffs


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the output of ``build_examples``."""
    # One near-zero-weight example per class keeps the fit defined when the training data is empty or single-class.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(_feature_aggregates())).alias("values"),
        (F.col("id") == 1).alias("label"),
        F.lit(0.001).alias("weight"),
    )
    weighted = examples.select(
        "values", "label", F.lit(1.0).alias("weight")
    ).unionByName(prior)
    training_data = weighted.select(
        array_to_vector("values").alias("features"),
        F.col("label").cast("int"),
        "weight",
    )
    return LogisticRegression(
        weightCol="weight", regParam=0.003, maxIter=30, tol=1e-5
    ).fit(training_data)


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Score the output of ``build_examples``, returning ``user_id``, ``probability`` and ``label``.

    Probabilities are rounded to nine decimals, because further digits depend on task completion order.
    """
    scored = model.transform(examples.withColumn("features", array_to_vector("values")))
    return scored.select(
        "user_id",
        F.round(vector_to_array("probability")[1], 9).alias("probability"),
        "label",
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the Brier scores of the model and of the best constant predictor, and the ROC AUC."""
    bins = predictions.groupBy(
        F.floor(F.col("probability") * _ROC_BINS).alias("bin")
    ).agg(
        F.count_if("label").alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"),
        F.sum(F.pow(F.col("probability") - F.col("label").cast("int"), 2)).alias(
            "error"
        ),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    user_count = F.sum(F.col("positives") + F.col("negatives"))
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return bins.withColumn("outranked", negatives_below).agg(
        user_count.alias("users"),
        F.sum("positives").alias("positives"),
        F.try_divide(F.sum("error"), user_count).alias("squared_error"),
        F.try_divide(pair_count, F.pow(user_count, 2)).alias("constant_squared_error"),
        F.try_divide(F.sum(F.col("positives") * F.col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
    )
