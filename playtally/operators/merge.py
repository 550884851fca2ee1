"""Key constraints and upserts as DataFrame operations. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintError(ValueError):
    """Raised when rows violate a table's not-null or unique key constraint."""


def validate_constraints(
    df: DataFrame, key_cols: Sequence[str], not_null_cols: Sequence[str]
) -> None:
    """Raise ``ConstraintError`` if there are duplicate keys or nulls in ``not_null_cols``."""
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in not_null_cols))
    key_counts = df.groupBy(*key_cols).agg(
        F.count("*").alias("copies"), F.count_if(has_null).alias("with_null")
    )
    duplicate_key_count, null_row_count = key_counts.agg(
        F.count_if(F.col("copies") > 1), F.sum("with_null")
    ).first()
    if duplicate_key_count or null_row_count:
        raise ConstraintError(
            f"{duplicate_key_count} keys come more than once and {null_row_count} rows hold a null"
        )


def _key_join_conditions(key_cols: Sequence[str]) -> list[Column]:
    return [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in key_cols]


def semi_join(left: DataFrame, right: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return left.alias("old").join(
        right.select(*key_cols).alias("new"),
        _key_join_conditions(key_cols),
        "left_semi",
    )


def anti_join(left: DataFrame, right: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return left.alias("old").join(
        right.select(*key_cols).alias("new"),
        _key_join_conditions(key_cols),
        "left_anti",
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregation rather than a window, so a heavily skewed key is reduced to one row per task
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    )
    return latest.select(*key_cols, "latest.*").select(df.columns)


def compute_upserts(
    target: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str] | None = None,
    version_col: str | None = None,
) -> DataFrame:
    """Return the rows inserted or modified by merging ``changes`` into ``target``.

    ``changes`` must have one row per key and may omit columns. New keys are inserted with all supplied columns.
    For existing keys, all supplied columns are updated unless restricted by ``update_cols``. If ``version_col``
    is set, changes with a lower version than the target row are ignored, so old changes are safe to replay.
    """
    existing = target.withColumn("present", F.lit(True)).alias("old")
    is_insert = F.col("old.present").isNull()
    should_apply = F.expr(
        f"coalesce(new.{version_col} >= old.{version_col}, true)"
        if version_col
        else "true"
    )

    def merge_column(name: str) -> Column:
        if name not in changes.columns:
            return F.col(f"old.{name}")
        use_new_value = (
            should_apply
            if update_cols is None or name in update_cols or name == version_col
            else is_insert
        )
        return (
            F.when(use_new_value, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    merged_cols = [merge_column(name) for name in target.columns]
    is_changed = is_insert | ~F.struct(*merged_cols).eqNullSafe(
        F.struct(*(f"old.{name}" for name in target.columns))
    )
    return (
        changes.alias("new")
        .join(existing, _key_join_conditions(key_cols), "left")
        .filter(is_changed)
        .select(merged_cols)
    )
