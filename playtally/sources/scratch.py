"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import itertools
import posixpath
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.session import is_single_process, session_settings
from playtally.sources.files import Location

# Clean up shuffle files as soon as the result is written instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups allow high read parallelism even when only a few tasks wrote the table.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
}


class ScratchFolder(Location):
    """A uniquely named directory that is owned by this run and is therefore safe to delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, posixpath.join(parent.path, f"{prefix}-{uuid.uuid4().hex}")
        )

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only single-process sessions fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create an empty scratch directory that is deleted when the application exits."""
    scratch_dir = ScratchFolder(
        Location(spark, get_shared_root(spark)), f"playtally-{prefix}"
    )
    scratch_dir.make_folder()
    scratch_dir.remove_at_exit()
    return scratch_dir


class ScratchTables:
    """Intermediate tables in a dedicated scratch directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = create_scratch_folder(spark, prefix)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def table(self, df: DataFrame, read_schema: StructType | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        This truncates the lineage in a way that survives executor loss. It also gives the planner accurate
        size statistics, so joins broadcast the result when it is small enough and shuffle it otherwise.
        """
        spark = df.sparkSession
        path = (self._folder / str(next(self._numbers))).path
        with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        return spark.read.schema(read_schema or df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame with ``ScratchTables.table``, retaining the files until the application exits."""
    return ScratchTables(df.sparkSession, prefix).table(df)
