import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from playtally import schemas
from playtally.jobs import learning
from playtally.models.automation import score_accounts
from playtally.models.player_risk import LAPSES, REACHES_LIMIT, training_cutoffs
from tests.support import (
    DAY_1,
    to_multiset,
    make_daily_row,
    event,
    create_dataframe,
    datetime_at,
    run_duckdb_query,
)


def read_table_rows(data_dir, table):
    return list(to_multiset(run_duckdb_query(data_dir, f"FROM {table}")).elements())


def get_holdout_start_date(daily_rows, holdout_days):
    return max(row[2] for row in daily_rows) - timedelta(holdout_days - 1)


def perturb_holdout_minutes(daily_rows, holdout_days):
    holdout_start = get_holdout_start_date(daily_rows, holdout_days)
    return [
        (*row[:3], 0 if row[3] else 500, *row[4:]) if row[2] >= holdout_start else row
        for row in daily_rows
    ]


def compute_labels_and_baseline(daily_rows, outcome):
    """Return each user's holdout label and the heuristic baseline score that the model is compared against."""
    cutoff = get_holdout_start_date(daily_rows, outcome.horizon_days)
    history = defaultdict(list)
    holdout = defaultdict(lambda: defaultdict(list))
    for user, _, day, minutes, *_ in daily_rows:
        if outcome is LAPSES and minutes <= 0:
            continue
        if day >= cutoff:
            holdout[user][day].append(minutes)
        elif (age_days := (cutoff - day).days) <= 28:
            history[user].append((age_days, minutes))
    if outcome is LAPSES:
        return {
            user: (user not in holdout, min(days)[0]) for user, days in history.items()
        }
    return {
        user: (
            any(max(day) >= 60 or sum(day) >= 120 for day in holdout[user].values()),
            sum(mins for _, mins in days),
        )
        for user, days in history.items()
    }


def area_under_roc(scores, labels):
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


@pytest.mark.parametrize(
    "outcome", [REACHES_LIMIT, LAPSES], ids=lambda outcome: outcome.name
)
def test_risk_models_beat_constant_predictor_and_are_competitive_with_baseline(
    spark, data_dirs, at, outcome
):
    daily_path = f"{data_dirs['sample']}/daily_play_time.parquet"
    expected = compute_labels_and_baseline(
        read_table_rows(data_dirs["sample"], "daily_play_time"), outcome
    )

    scores = learning.train_risk_model(
        spark, daily_path, outcome, at("trained")
    ).collect()

    assert sorted((user, label) for user, _, label in scores) == sorted(
        (user, expected[user][0]) for user in expected
    )
    probabilities = np.array([row[1] for row in scores])
    labels = np.array([row[2] for row in scores])
    baseline = np.array([expected[row.user_id][1] for row in scores])
    assert np.mean((probabilities - labels) ** 2) < labels.var()
    assert (
        area_under_roc(probabilities, labels) >= area_under_roc(baseline, labels) - 0.05
    )

    metrics = spark.read.parquet(at("trained/quality")).first()
    assert metrics.squared_error == pytest.approx(
        np.mean((probabilities - labels) ** 2)
    )
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(probabilities, labels), abs=0.001
    )


@pytest.mark.parametrize(
    "outcome", [REACHES_LIMIT, LAPSES], ids=lambda outcome: outcome.name
)
def test_scores_have_no_holdout_leakage_and_saved_model_reproduces_them(
    spark, data_dirs, at, outcome
):
    daily = read_table_rows(data_dirs["awkward"], "daily_play_time")
    cutoff = get_holdout_start_date(daily, outcome.horizon_days)
    for rows in (
        daily,
        perturb_holdout_minutes(daily, outcome.horizon_days),
        [r for r in daily if r[2] < cutoff],
    ):
        daily_path = at.add("daily_play_time", rows)

    original_df = learning.train_risk_model(
        spark, f"{daily_path}/part-0.parquet", outcome, at("trained")
    )
    perturbed_df = learning.train_risk_model(
        spark, f"{daily_path}/part-1.parquet", outcome, at("altered")
    )
    rescored_df = learning.score_users(
        spark, f"{daily_path}/part-2.parquet", outcome, at("trained"), at("scores")
    )

    assert (
        to_multiset(original_df.drop(outcome.name))
        == to_multiset(perturbed_df.drop(outcome.name))
        == to_multiset(rescored_df)
    )


def test_forecast_is_no_worse_than_seasonal_naive_and_has_no_holdout_leakage(
    spark, data_dirs, at
):
    daily = read_table_rows(data_dirs["sample"], "daily_play_time")
    holdout_start = get_holdout_start_date(daily, 7)
    totals = Counter()
    for _, game, day, minutes, *_ in daily:
        totals[game, day] += minutes
    keys = {
        (game, holdout_start + timedelta(step))
        for game, day in totals
        if day < holdout_start
        for step in range(7)
    }

    backtest_df = learning.judge_forecast(
        spark, f"{data_dirs['sample']}/daily_play_time.parquet", at("judged")
    )
    perturbed_path = at.add("daily_play_time", perturb_holdout_minutes(daily, 7))
    perturbed_df = learning.judge_forecast(spark, perturbed_path, at("altered"))

    assert to_multiset(backtest_df.drop("forecast_minutes")) == to_multiset(
        [(*key, totals[key]) for key in keys]
    )
    abs_error = sum(
        abs(row.forecast_minutes - row.actual_minutes) for row in backtest_df.collect()
    )
    assert abs_error <= sum(
        abs(totals[game, day] - totals[game, day - timedelta(7)]) for game, day in keys
    )
    assert spark.read.parquet(
        at("judged/quality")
    ).first().forecast_error == pytest.approx(abs_error)
    assert to_multiset(backtest_df.drop("actual_minutes")) == to_multiset(
        perturbed_df.drop("actual_minutes")
    )


def test_forecast_preserves_weekly_seasonality_despite_missing_date(spark, at):
    def get_minutes(day):
        return 90 if day.weekday() >= 5 else 30

    days = [DAY_1 + timedelta(step) for step in range(42)]
    daily_path = at.add(
        "daily_play_time",
        [
            make_daily_row(get_minutes(day), day=day)
            for day in days[:35]
            if day != days[30]
        ],
    )

    assert to_multiset(
        learning.forecast_next_week(spark, daily_path, at("week"))
    ) == to_multiset([("g1", d, get_minutes(d)) for d in days[35:]])


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_players_are_assigned_to_nearest_centroid(spark, data_dirs, at, data):
    active_minutes = defaultdict(set)
    for user, _, game, event_time in read_table_rows(data_dirs[data], "play_events"):
        if None not in (user, game, event_time):
            active_minutes[user].add(
                event_time.replace(second=0, microsecond=0) + timedelta(hours=7)
            )

    players = learning.segment_players(
        spark, f"{data_dirs[data]}/play_events.parquet", at("segments")
    ).collect()

    assert sorted(row[:2] for row in players) == sorted(
        (user, len(minutes)) for user, minutes in active_minutes.items()
    )
    counts = np.array(
        [
            np.bincount(
                [minute.hour for minute in active_minutes[row.user_id]], minlength=24
            )
            for row in players
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    segments = np.array([row.segment for row in players])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(players)), segments]
    assert [row.distance for row in players] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    saved_centroids = (
        spark.read.parquet(at("segments/centres")).orderBy("segment").collect()
    )
    assert np.array([row.centre for row in saved_centroids]) == pytest.approx(centroids)
    assert [row.peak_hour for row in saved_centroids] == sorted(
        row.peak_hour for row in saved_centroids
    )


@pytest.mark.parametrize("clocks", [["10:00"], ["10:00", "10:30", "20:00"]])
def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark, at, clocks):
    events_path = at.add(
        "play_events",
        [event(datetime_at(DAY_1, time_str), user=time_str) for time_str in clocks],
    )

    players = learning.segment_players(spark, events_path, at("segments")).collect()

    assert [row.distance for row in players] == [0] * len(clocks)
    assert len({row.segment for row in players}) == len(
        {time_str[:2] for time_str in clocks}
    )


def test_flags_each_automation_signal_but_not_normal_play(spark):
    rng = random.Random(4)

    def make_events(user, hours, game="g1", jitter=15):
        seconds = np.cumsum(
            [45 + rng.uniform(-jitter, jitter) for _ in range(round(hours * 80))]
        )
        return [
            event(datetime_at(DAY_1) + timedelta(seconds=float(second)), user, game)
            for second in seconds
        ]

    rows = [
        *make_events("person", 2),
        *make_events("timer", 2, jitter=0.05),
        *make_events("tireless", 20),
        *make_events("brief", 0.05, jitter=0),
    ]
    rows += [row for game in "abcd" for row in make_events("shared", 3, game)]

    scores_df = score_accounts(create_dataframe(spark, schemas.PLAY_EVENTS, rows * 2))

    assert {row.user_id: row.main_sign for row in scores_df.collect()} == {
        "person": None,
        "brief": None,
        "timer": "timer_regularity",
        "tireless": "day_length",
        "shared": "simultaneous_games",
    }


def test_timer_detection_ignores_dense_random_events_and_compares_gaps_across_minutes(
    spark,
):
    rng = random.Random(2)
    random_events = [
        event(
            datetime_at(DAY_1) + timedelta(milliseconds=rng.randrange(3_600_000)),
            "crowd",
        )
        for _ in range(20_000)
    ]
    periodic_events = [
        event(datetime_at(DAY_1) + timedelta(seconds=interval * n), str(interval))
        for interval in (7, 25, 400)
        for n in range(182)
    ]

    scores_df = score_accounts(
        create_dataframe(spark, schemas.PLAY_EVENTS, random_events + periodic_events)
    )

    timed_shares = {row.user_id: row.timed_share for row in scores_df.collect()}
    assert timed_shares.pop("crowd") < 0.02
    assert timed_shares == dict.fromkeys(["7", "25", "400"], 180 / 200)


def test_forecast_and_classifiers_include_oldest_history(spark, at):
    last_day = DAY_1 + timedelta(days=70)
    daily_path = at.add(
        "daily_play_time",
        [make_daily_row(1_000, game="old"), make_daily_row(1_000, day=last_day)],
    )

    forecast_df = learning.forecast_next_week(spark, daily_path, at("week"))

    assert forecast_df.filter("game_id = 'old' AND forecast_minutes > 0").count() == 7
    for outcome in (REACHES_LIMIT, LAPSES):
        assert min(
            training_cutoffs(outcome, DAY_1, last_day + timedelta(days=300))
        ) <= DAY_1 + timedelta(days=28)
