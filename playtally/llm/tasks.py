"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices."""

import io
import math
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import playtally
from playtally.llm.arrays import lengths_to_offsets, run_starts
from playtally.sources.scratch import create_scratch_folder

Columns = Sequence[pa.Array | pa.ChunkedArray | np.ndarray | Sequence]

# Intermediate arrays for a slice of this size use tens of megabytes.
SLICE_BYTES = 2 * 2**20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was loaded from an archive they already receive."""
    context = spark.sparkContext
    package_dir = Path(playtally.__file__).parent
    with _ship_lock:
        if context not in _shipped_contexts and package_dir.is_dir():
            zip_path = create_scratch_folder(spark, "code") / "playtally-modules.zip"
            zip_path.write_bytes(_zip_package(package_dir))
            context.addPyFile(zip_path.uri())
            _shipped_contexts.add(context)


class OutputSchema:
    """A task's output schema, used to convert plain columns to Arrow batches of the declared types."""

    def __init__(self, spark: SparkSession, schema: str | StructType) -> None:
        ship_package(spark)
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._arrow = to_arrow_schema(self.schema)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        arrays = [
            _as_array(column, field.type)
            for column, field in zip(columns, self._arrow, strict=True)
        ]
        return pa.record_batch(arrays, schema=self._arrow)

    def table(self, columns: Columns) -> pa.Table:
        return pa.Table.from_batches([self.batch(columns)])


def _as_array(
    column: pa.Array | pa.ChunkedArray | np.ndarray | Sequence, data_type: pa.DataType
) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return (
        column.cast(data_type)
        if isinstance(column, pa.Array)
        else pa.array(column, data_type)
    )


def _iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices of roughly ``slice_bytes`` bytes each."""
    starts = lengths_to_offsets(np.asarray(pc.binary_length(texts)))[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*run_starts(starts // slice_bytes).tolist(), len(texts)]
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of roughly ``slice_bytes`` bytes of ``text``, which must not be null."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_slices(batch["text"], slice_bytes)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the yielded columns as a DataFrame."""
    output = OutputSchema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: map(output.batch, func(batches)), output.schema
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows. The ``text`` column must not be null."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller is responsible for bounding group size."""
    output = OutputSchema(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return output.table(func(group))

    return df.groupBy(key).applyInArrow(process_group, output.schema)


def make_text_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of its arguments. The first argument must be non-null text."""
    output = OutputSchema(spark, f"value {return_type}")

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in _iter_slices(columns[0])
        ]
        return pa.concat_arrays(
            [output.batch([result])[0] for result in results or [[]]]
        )

    return F.arrow_udf(process_batch, output.schema[0].dataType)


def count_parts(total: int | None, max_part_size: int) -> int:
    """Return the number of parts of at most ``max_part_size`` needed to hold ``total``, with a minimum of one."""
    return max(1, math.ceil((total or 0) / max_part_size))
