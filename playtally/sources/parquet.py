"""Parquet I/O helpers. Batch and streaming reads use explicit schemas."""

import posixpath
import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.session import session_settings
from playtally.sources.files import Location

# Opening a file per partition has a fixed cost, so avoid coalescing small writes into a single task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).names


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, partitioned or not, selecting exactly the columns in ``schema``."""
    return spark.read.schema(schema).parquet(path).select(column_names(schema))


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file, directory or glob as a stream. All files available at a trigger form one micro-batch."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so express a single file as a glob.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{file_name}}}")
    return spark.readStream.schema(schema).parquet(path).select(column_names(schema))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in the data directory."""
    return posixpath.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the data directory."""
    return read_parquet(
        spark, table_path(data_dir, table), schemas.SCHEMAS_BY_TABLE[table]
    )


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a directory that must not already exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer.

    A random attempt ID isolates its temporary files. Otherwise, the commit would include files left by a killed job.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def append_missing(df: DataFrame, path: str) -> None:
    """Append unkeyed rows that are not already in the directory, using a multiset difference (``EXCEPT ALL``)."""
    spark = df.sparkSession
    if Location(spark, path).exists():
        df = df.exceptAll(spark.read.schema(df.schema).parquet(path))
    create_append_writer(df.hint("rebalance")).parquet(path)


def append_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Append rows to a directory partitioned by the given columns."""
    with session_settings(df.sparkSession, _PARALLEL_WRITE_SETTINGS):
        create_append_writer(df).partitionBy(*partition_columns).parquet(path)
