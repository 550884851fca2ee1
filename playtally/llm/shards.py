"""Sorted shard files written directly by tasks, with deterministic range partitioning, safe commits and a manifest.

Each task writes to a temporary file and renames it on completion. File names and contents depend only on the rows,
so retries and speculative attempts are idempotent. The manifest is written last, using Spark's commit protocol, and
readers open only the files it lists. Tasks access the folder through ``pyarrow.fs``.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.tasks import count_parts
from playtally.session import session_settings, shuffle_partitions
from playtally.sources.files import Location
from playtally.sources.scratch import SHUFFLE_CLEANUP_SETTINGS

SHARD_BYTES = 2**30
# These two limit the keys collected to the driver. Beyond 32 TiB, shards grow larger instead; tasks stream them.
MAX_SHARDS = 2**15
_SAMPLES_PER_SHARD = 32
_MANIFEST = "manifest"


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on an integer key. Each bound starts a shard; nulls and keys below the first go to shard 0."""

    bounds: list[int]

    def shard_of(self, key: str) -> Column:
        """Return the shard index (the number of bounds at or below the key), using binary search."""
        bounds = F.from_json(F.lit(json.dumps(self.bounds)), "array<bigint>")
        steps = F.lit(
            [2**power for power in range(len(self.bounds).bit_length(), -1, -1)]
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda n, step: F.when(
                F.get(bounds, n + step - 1) <= F.col(key), n + step
            ).otherwise(n),
        )

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``shard`` column and repartition to one partition per shard."""
        return df.withColumn("shard", self.shard_of(key)).repartitionById(
            len(self.bounds) + 1, "shard"
        )


def plan_ranges(
    df: DataFrame, key: str, size: Column, n_shards: int | None = None
) -> KeyRanges:
    """Compute up to ``n_shards`` similarly sized ranges; by default one per shuffle partition or per ``SHARD_BYTES``.

    Spark's built-in range partitioning samples differently on every run. This samples rows by key hash, with
    probability proportional to size, so the same input always produces the same ranges.
    """
    key_sizes = df.select(
        F.col(key).alias("key"), (size.cast("bigint") + 1).alias("size")
    ).filter("key IS NOT NULL")
    total = key_sizes.agg(F.sum("size")).first()[0]
    n_shards = min(
        n_shards
        or max(shuffle_partitions(df.sparkSession), count_parts(total, SHARD_BYTES)),
        MAX_SHARDS,
    )
    interval = count_parts(total, n_shards * _SAMPLES_PER_SHARD)
    sampled = (
        key_sizes.filter(F.pmod(F.xxhash64("key"), F.lit(interval)) < F.col("size"))
        .select("key")
        .distinct()
    )
    keys = sorted(sampled.toArrow()["key"].to_pylist())
    return KeyRanges(
        sorted({keys[len(keys) * shard // n_shards] for shard in range(1, n_shards)})
        if keys
        else []
    )


class ShardFile:
    """An output stream wrapper that tracks the size and SHA-256 of the bytes written."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self.size = 0
        self.sha256 = hashlib.sha256()

    def write(self, content: bytes) -> None:
        self._stream.write(content)
        self.sha256.update(content)
        self.size += len(content)


@contextmanager
def committed_file(folder_uri: str, name: str) -> Iterator[ShardFile]:
    """Yield a temporary file that is renamed to ``name`` on success and deleted on failure."""
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield ShardFile(stream)
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = FileSystem.from_uri(folder_uri)
    return fs.open_input_stream(f"{folder}/{name}", compression=None, buffer_size=2**20)


class ShardFolder:
    """A folder of shard files and their manifest, which has one JSON line per file, keyed by ``file_name``."""

    def __init__(self, spark: SparkSession, path: str, manifest_schema: str) -> None:
        self._spark, self._schema = spark, manifest_schema
        self._folder = Location(spark, path)
        self._manifest = self._folder / _MANIFEST
        self.uri = self._folder.uri()

    def commit(self, written_files: DataFrame) -> DataFrame:
        """Run the write tasks, then commit and return the manifest. Safe to retry until the manifest is committed."""
        if self._manifest.exists():
            raise FileExistsError(
                f"{self._folder.path} holds finished shards; write to a new folder"
            )
        self._folder.make_folder()
        temp_manifest = self._folder / f".{_MANIFEST}.{uuid.uuid4().hex}.tmp"
        with session_settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            written_files.repartition(1).sortWithinPartitions("file_name").write.json(
                temp_manifest.path
            )
        temp_manifest.move_to(self._manifest)
        return self.manifest()

    def manifest(self) -> DataFrame:
        if not self._manifest.exists():
            raise FileNotFoundError(
                f"{self._folder.path} has no manifest, so its shards were never finished"
            )
        return self._spark.read.schema(self._schema).json(self._manifest.path)


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition manifest rows so that their files are read in parallel."""
    return manifest.repartition(max(1, manifest.count()))
