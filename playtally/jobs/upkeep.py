"""Maintenance jobs for keyed Parquet tables, whose directories also contain superseded rows."""

from pyspark.sql import DataFrame, SparkSession

from playtally.sources import layouts
from playtally.sources.files import Location
from playtally.sources.keyed_table import TableLayout, read_rows
from playtally.sources.parquet import write_new
from playtally.sources.parts import DatePartition


def export_table(
    spark: SparkSession, table: str, output: str, kind: str = "daily"
) -> DataFrame:
    """Export a table's current rows to a new directory as plain Parquet files for external readers."""
    layouts_by_kind = {
        name.lower(): layout
        for name, layout in vars(layouts).items()
        if isinstance(layout, TableLayout)
    }
    if kind not in layouts_by_kind:
        raise ValueError(
            f"there is no kind of table {kind!r}; choose one of {', '.join(sorted(layouts_by_kind))}"
        )
    return write_new(read_rows(spark, table, layouts_by_kind[kind]), output)


def unused_parts(spark: SparkSession, table: str) -> DataFrame:
    """List a table's directories that new reads no longer use. They can be deleted once in-flight reads finish."""
    root = Location(spark, table)
    partitions = [DatePartition(root / name) for name in root.names() if "=" in name]
    return spark.createDataFrame(
        [
            (partition.path_of(part),)
            for partition in partitions
            for part in partition.unused()
        ],
        "path string",
    )
