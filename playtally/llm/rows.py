"""Row key and join helpers for documents that tolerate null or duplicate ids and arbitrary extra columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["id_key", "text_key"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> dict[str, Column]:
    """Return a non-null composite key shared only by rows with the same id and text.

    Duplicate texts with different ids get different keys, which avoids partition skew.
    """
    return {
        "id_key": F.coalesce(doc_id(), F.lit(0)),
        "text_key": F.xxhash64(doc_id().isNull(), text_or_empty()),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_computed_key(
    left: DataFrame, right: DataFrame, key: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join ``right`` onto ``left``. ``key`` maps each join key column of ``right`` to an expression over ``left``."""
    aliases = {
        name: unique_column_name(left, f"attached_{name}") for name in right.columns
    }
    keyed = left.withColumns({aliases[name]: column for name, column in key.items()})
    joined = keyed.join(
        right.withColumnsRenamed(aliases), [aliases[name] for name in key], how
    )
    return joined.withColumns(
        {name: F.col(aliases[name]) for name in aliases if name not in key}
    ).drop(*aliases.values())
