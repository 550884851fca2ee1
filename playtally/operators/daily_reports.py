"""Reports over the daily table.

The table has one row per user, game and date, so per-user windows and arrays are bounded by the number
of games and dates, regardless of the user's event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.clock import week_start
from playtally.operators.merge import anti_join
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.schemas import DAILY_KEY, USER_DAY_KEY


def _filter_active_rows(daily: DataFrame) -> DataFrame:
    return daily.filter("distinct_minutes > 0")


def _is_at_game_limit(limits: Limits) -> Column:
    return F.col("distinct_minutes") >= limits.per_game


def _max_play_date(daily: DataFrame) -> Column:
    return daily.agg(F.max("play_date")).scalar()


def compute_user_totals(daily: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Aggregate play time per user and date. A minute spent in two games counts twice, as it does for the limit."""
    return (
        daily.groupBy(USER_DAY_KEY)
        .agg(
            F.sum("distinct_minutes").alias("total_play_time"),
            F.count_if(F.col("distinct_minutes") > 0).alias("games_played"),
            F.max("distinct_minutes").alias("longest_game_time"),
        )
        .withColumn(
            "minutes_left",
            F.greatest(limits.per_day - F.col("total_play_time"), F.lit(0)),
        )
    )


def is_limit_reached(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return a predicate for ``compute_user_totals`` rows that are at or over either limit."""
    return limits.reached("longest_game_time", "total_play_time")


def compute_updated_totals(
    stored: DataFrame, updated: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute totals and blocked status for the user-days in ``updated``, whose counts replace the stored ones."""
    merged = anti_join(stored, updated, DAILY_KEY).unionByName(
        updated, allowMissingColumns=True
    )
    return (
        merged.groupBy(USER_DAY_KEY)
        .agg(
            F.sum("distinct_minutes").alias("total_play_time"),
            F.count_if(_is_at_game_limit(limits)).alias("games_at_limit"),
            (F.sum("distinct_minutes") >= limits.per_day).alias("all_games_blocked"),
            F.max("last_update_id").alias("last_update_id"),
        )
        .filter(F.col("last_update_id").isNotNull())
    )


def summarize_by_date(daily: DataFrame) -> DataFrame:
    """Compute summary statistics for each date in the daily table."""
    return daily.groupBy("play_date").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("game_id").alias("games"),
        F.sum("distinct_minutes").alias("total_minutes"),
        F.min("window_start").alias("first_window_start"),
        F.max("window_end").alias("last_window_end"),
    )


def build_block_list(daily: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return the users who are blocked from some or all games on each date.

    ``collect_list`` is far more expensive than a sum, so it runs only on the few rows at the game limit.
    """
    games = (
        daily.filter(_is_at_game_limit(limits))
        .groupBy(USER_DAY_KEY)
        .agg(F.collect_list("game_id").alias("games"))
    )
    return (
        compute_user_totals(daily, limits)
        .filter(is_limit_reached(limits))
        .join(games, USER_DAY_KEY, "left")
        .select(
            *USER_DAY_KEY,
            "total_play_time",
            (F.col("total_play_time") >= limits.per_day).alias("all_games_blocked"),
            F.coalesce(F.sort_array("games"), F.array()).alias("games_at_limit"),
        )
    )


def limit_streaks(daily: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Find streaks of consecutive dates on which a user reached a limit."""
    # Gaps and islands: date minus row number is constant within a streak, so it identifies the streak.
    streak_id = F.unix_date("play_date") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("play_date")
    )
    return (
        compute_user_totals(daily, limits)
        .filter(is_limit_reached(limits))
        .withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(
            F.min("play_date").alias("first_date"),
            F.max("play_date").alias("last_date"),
            F.count("*").alias("streak_days"),
            F.sum("total_play_time").alias("total_minutes"),
        )
        .withColumn("is_ongoing", F.col("last_date") == _max_play_date(daily))
        .drop("run")
    )


def compare_trailing_weeks(daily: DataFrame) -> DataFrame:
    """For each user and date, compare the seven calendar days ending on that date with the previous seven."""
    user_window = Window.partitionBy("user_id").orderBy("day_number")
    current_week = user_window.rangeBetween(-6, 0)
    previous_week = user_window.rangeBetween(-13, -7)
    user_days = daily.groupBy(USER_DAY_KEY).agg(
        F.sum("distinct_minutes").alias("day_minutes")
    )
    return user_days.withColumn("day_number", F.unix_date("play_date")).select(
        *user_days.columns,
        F.sum("day_minutes").over(current_week).alias("week_minutes"),
        F.count_if(F.col("day_minutes") > 0)
        .over(current_week)
        .alias("week_active_days"),
        F.coalesce(F.sum("day_minutes").over(previous_week), F.lit(0)).alias(
            "previous_week_minutes"
        ),
    )


def rank_top_players(
    daily: DataFrame, top_n: int = 10, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the ``top_n`` players by minutes played for each game and week.

    Spark applies the rank limit within each task before shuffling by game.
    """
    rank_window = Window.partitionBy("game_id", "week_start").orderBy(
        F.col("week_minutes").desc(), "user_id"
    )
    return (
        daily.groupBy("game_id", week_start("play_date").alias("week_start"), "user_id")
        .agg(
            F.sum("distinct_minutes").alias("week_minutes"),
            F.count_if(_is_at_game_limit(limits)).alias("days_at_limit"),
        )
        .filter("week_minutes > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "game_id", "week_start", "place", "user_id", "week_minutes", "days_at_limit"
        )
    )


def rollup_by_period(daily: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Roll up minutes and players by day, week and month, per game and across all games (null ``game_id``).

    Each player is counted on their first active date in a period, found with one sort by user, game and date. All
    metrics then become additive per game and date, so no task has to hold a set of distinct users in memory.
    """
    window = Window.partitionBy("user_id", "game_id").orderBy("play_date")
    period_start_fns = {
        "day": F.col,
        "week": week_start,
        "month": lambda date: F.trunc(date, "month"),
    }
    new_player_counts = (
        F.count_if(
            F.col("is_first")
            | ~start_fn("previous_date").eqNullSafe(start_fn("play_date"))
        ).alias(grain)
        for grain, start_fn in period_start_fns.items()
    )
    period_structs = (
        F.struct(
            F.lit(grain).alias("grain"),
            start_fn("play_date").alias("period_start"),
            F.col(grain).alias("players"),
        )
        for grain, start_fn in period_start_fns.items()
    )
    return (
        _filter_active_rows(daily)
        .repartition("user_id")
        .withColumn("game_id", F.explode(F.array("game_id", F.lit(None))))
        .withColumns(
            {
                "is_first": F.row_number().over(window) == 1,
                "previous_date": F.lag("play_date").over(window),
            }
        )
        .groupBy("game_id", "play_date")
        .agg(
            F.sum("distinct_minutes").alias("total_minutes"),
            F.count_if(_is_at_game_limit(limits)).alias("rows_at_game_limit"),
            *new_player_counts,
        )
        .select(
            "*", F.col("day").alias("player_days"), F.inline(F.array(*period_structs))
        )
        .groupBy("grain", "period_start", "game_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "total_minutes",
                    "players",
                    "player_days",
                    "rows_at_game_limit",
                )
            )
        )
    )


def cohort_retention(daily: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Compute weekly retention by first active week, split by whether the user reached a limit in that week."""
    cohort_key = ["cohort_week", "reached_limit"]
    user_window = Window.partitionBy("user_id").orderBy("week")
    weekly = (
        compute_user_totals(_filter_active_rows(daily), limits)
        .repartition("user_id")
        .groupBy("user_id", week_start("play_date").alias("week"))
        .agg(F.bool_or(is_limit_reached(limits)).alias("reached"))
        .select(
            F.first("week").over(user_window).alias("cohort_week"),
            F.first("reached").over(user_window).alias("reached_limit"),
            "week",
        )
        .groupBy(*cohort_key, "week")
        .count()
    )
    cohorts = weekly.groupBy(cohort_key).agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("users")
    )
    last_week_no = (
        F.datediff(_max_play_date(_filter_active_rows(daily)), "cohort_week") / 7
    ).cast("int")
    activity_week = F.date_add("cohort_week", F.col("week_no") * 7)
    return (
        cohorts.withColumn("last_week_no", last_week_no)
        .withColumn("week_no", F.explode(F.sequence(F.lit(0), "last_week_no")))
        .select(
            *cohort_key,
            "week_no",
            F.try_element_at("users", F.col("cohort_week")).alias("cohort_users"),
            F.zeroifnull(F.try_element_at("users", activity_week)).alias(
                "active_users"
            ),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_game_cooccurrence(
    daily: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count how often each pair of games is played by the same user on the same day.

    Pairs are generated from each user-day's game array, avoiding a self-join on users or events. The array is bounded
    by the catalogue, each game is paired with those after it, and pairs are aggregated per user before being shuffled.
    """
    user_days = (
        _filter_active_rows(daily)
        .repartition("user_id")
        .groupBy(USER_DAY_KEY)
        .agg(
            F.sort_array(F.collect_list("game_id")).alias("games"),
            (F.sum("distinct_minutes") >= limits.per_day).alias("blocked"),
        )
    )
    pair_counts = (
        user_days.filter(F.size("games") > 1)
        .select("*", F.posexplode("games").alias("position", "game_a"))
        .withColumn(
            "game_b",
            F.explode(F.slice("games", F.col("position") + 2, F.size("games"))),
        )
        .groupBy("user_id", "game_a", "game_b")
        .agg(F.count("*").alias("days"), F.count_if("blocked").alias("blocked"))
        .groupBy("game_a", "game_b")
        .agg(
            F.sum("days").alias("shared_days"),
            F.count("*").alias("shared_users"),
            F.sum("blocked").alias("blocked_days"),
        )
    )
    game_days = _filter_active_rows(daily).groupBy("game_id").count()
    return (
        pair_counts.join(game_days.toDF("game_a", "days_a"), "game_a")
        .join(game_days.toDF("game_b", "days_b"), "game_b")
        .select(
            *pair_counts.columns,
            F.expr("shared_days / (days_a + days_b - shared_days) AS overlap"),
        )
    )
