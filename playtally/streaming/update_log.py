"""Append a stream's count updates to a log, with increasing IDs that are stable across replays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally import schemas
from playtally.schemas import DAILY_KEY
from playtally.session import persisted
from playtally.sources.files import Location
from playtally.sources.parquet import create_append_writer, column_names, read_parquet

# Keys are hashed into buckets with interleaved IDs, so numbering runs in parallel and is identical on any cluster.
_ID_BUCKETS = 2**14


def with_update_ids(updates: DataFrame, base_id: int) -> DataFrame:
    """Add unique, deterministic IDs above ``base_id`` that increase with each key's count. Fails on overflow."""
    bucket = F.pmod(F.xxhash64(*DAILY_KEY), F.lit(_ID_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*DAILY_KEY, "distinct_minutes"))
        .cast("bigint")
        - 1
    )
    update_id = F.try_add(F.lit(base_id), row_index * _ID_BUCKETS + bucket + 1)
    return updates.withColumn(
        "update_id", F.coalesce(update_id, F.raise_error("update ids have run out"))
    )


def _max_update_id(updates: DataFrame) -> int:
    return updates.agg(F.max("update_id")).first()[0] or 0


class UpdateLog:
    """A directory of plain Parquet files that downstream streams can consume. Supports one writer at a time.

    Before a batch is appended, its base ID is saved in the stream's checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        self._saved_base: Location | None = None
        self._highest: int | None = None

    def resume(self, checkpoint_dir: str) -> None:
        """Start a run from the given checkpoint directory."""
        self._saved_base, self._highest = (
            Location(self._spark, checkpoint_dir) / "update_id_base",
            None,
        )

    def append(self, updates: DataFrame, batch_id: int) -> None:
        """Assign IDs to a batch and append it. Only a run's first batch can be a replay, so only it reads the log."""
        existing_updates = None
        if self._highest is None:
            Location(self._spark, self._path).make_folder()
            existing_updates = read_parquet(
                updates.sparkSession, self._path, schemas.DAILY_UPDATES
            )
            self._highest = _max_update_id(existing_updates)
        if (base_id := self._base_of(batch_id)) is None:
            base_id = self._highest
            self._saved_base.write_bytes(f"{batch_id} {base_id}\n".encode())
        with persisted(
            with_update_ids(updates, base_id).select(
                column_names(schemas.DAILY_UPDATES)
            )
        ) as new_updates:
            self._highest = max(self._highest, _max_update_id(new_updates))
            if existing_updates is not None:
                new_updates = new_updates.join(
                    existing_updates.filter(F.col("update_id") > base_id),
                    "update_id",
                    "left_anti",
                )
            create_append_writer(new_updates).parquet(self._path)

    def _base_of(self, batch_id: int) -> int | None:
        line = (
            self._saved_base.read_bytes().decode() if self._saved_base.exists() else ""
        )
        return (
            int(line.split()[1])
            if line.startswith(f"{batch_id} ") and line.endswith("\n")
            else None
        )
