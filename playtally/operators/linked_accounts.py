"""Group accounts that share game characters and evaluate play limits at the group level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import masks
from playtally.operators.components import connected_components
from playtally.operators.hot_keys import lookup_join
from playtally.operators.minutes import build_day_masks, with_play_date
from playtally.rules import DEFAULT_LIMITS, Limits
from playtally.schemas import DAILY_KEY
from playtally.sources.scratch import materialize

_CHARACTER_KEY = ["game_id", "role_id"]


def _find_linked_users(events: DataFrame) -> DataFrame:
    """Return ``group_id`` and ``shared_roles`` for each user who shares a character with another user.

    Users are linked only to the character's lowest ``user_id``, so a character with n users produces n edges.
    """
    user_characters = (
        events.filter("role_id != ''").select("user_id", *_CHARACTER_KEY).distinct()
    )
    character_stats = user_characters.groupBy(_CHARACTER_KEY).agg(
        F.min("user_id").alias("first_user"), F.count("*").alias("users")
    )
    edges = materialize(
        lookup_join(
            user_characters,
            character_stats.filter("users > 1"),
            _CHARACTER_KEY,
            "inner",
        ).select("user_id", "first_user"),
        "shared-characters",
    )
    roots = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        edges.groupBy("user_id")
        .agg(F.count("*").alias("shared_roles"))
        .join(roots, "user_id", "left")
        .select(
            "user_id", F.coalesce("root", "user_id").alias("group_id"), "shared_roles"
        )
    )


def assign_account_groups(events: DataFrame) -> DataFrame:
    """Assign each user to a group identified by its lowest ``user_id``. Unlinked users form singleton groups."""
    linked_users = _find_linked_users(events)
    group_sizes = linked_users.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        events.select("user_id")
        .distinct()
        .join(
            lookup_join(linked_users, group_sizes, ["group_id"], "inner"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.zeroifnull("shared_roles").alias("shared_roles"),
        )
    )


def compute_group_totals(
    events: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute daily totals per linked group, flagging groups that reach a limit when no single account does."""
    members = _find_linked_users(events).select("user_id", "group_id")
    # Aggregate each mask twice: per account, and under a null account for the group-level rollup.
    daily_totals = (
        lookup_join(
            build_day_masks(with_play_date(events), DAILY_KEY),
            members,
            ["user_id"],
            "inner",
        )
        .withColumn("account", F.explode(F.array("user_id", F.lit(None))))
        .groupBy("group_id", "account", "play_date", "game_id")
        .agg(masks.union_masks("mask").alias("mask"))
        .withColumn("minutes", masks.mask_size("mask"))
        .groupBy("group_id", "account", "play_date")
        .agg(F.max("minutes").alias("longest"), F.sum("minutes").alias("total"))
    )
    is_group = F.col("account").isNull()
    limit_reached = limits.reached("longest", "total")
    return daily_totals.groupBy("group_id", "play_date").agg(
        F.count("account").alias("active_accounts"),
        F.max(F.when(is_group, F.col("total"))).alias("group_minutes"),
        (
            F.bool_or(limit_reached & is_group) & ~F.bool_or(limit_reached & ~is_group)
        ).alias("evades_limit"),
    )
