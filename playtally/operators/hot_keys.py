"""Helpers for handling data skew, where a single key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.session import shuffle_partitions


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    aggregated by the join key needs no shuffle, which would leave the hot key in one task. Adding the key's
    hash to the join key forces a shuffle on that side and gives both sides a cheap sort key.
    """
    hash_col = {"key_hash": F.xxhash64(*key)}
    return (
        df.withColumns(hash_col)
        .join(lookup.withColumns(hash_col), ["key_hash", *key], how)
        .drop("key_hash")
    )


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``hot_hash`` and number of ``salts`` for each key with more rows than an average shuffle partition."""
    counts = df.groupBy(F.xxhash64(*key).alias("hot_hash")).count()
    rows_per_partition = counts.agg(
        F.sum("count") / shuffle_partitions(df.sparkSession)
    ).scalar()
    return counts.select(
        "hot_hash", F.ceil(F.col("count") / rows_per_partition).alias("salts")
    ).filter("salts > 1")


def with_hot_key_flag(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``is_hot``, which is true if the row's key has more rows than an average shuffle partition."""
    joined = df.join(
        F.broadcast(_find_hot_keys(df, key)),
        F.xxhash64(*key) == F.col("hot_hash"),
        "left",
    )
    return joined.select(*df.columns, F.col("hot_hash").isNotNull().alias("is_hot"))


def salt_hot_keys(
    df: DataFrame, context: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to both sides, for windows and other keyed operations that AQE cannot split.

    A key is hot if it has more rows in ``df`` than an average shuffle partition. Its rows are spread across one salt
    per partition's worth of rows, and its ``context`` rows are replicated to every salt. There are fewer hot keys
    than partitions, so they can be broadcast.
    """
    key_hash = F.xxhash64(*key)
    hot_keys = _find_hot_keys(df, key)
    num_salts = F.coalesce("salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(F.broadcast(hot_keys), key_hash == F.col("hot_hash"), "left")
        return joined.select(*side.columns, salt.alias("salt"))

    row_salt = F.pmod(F.xxhash64(*df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return with_salt(df, row_salt), with_salt(context, all_salts)
