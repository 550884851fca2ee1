"""Keyed Parquet tables, partitioned by date.

Each write adds one *part*, containing only the written rows, to every date partition it affects. Tables are
merge-on-read: each key resolves to the latest part that contains it, and parts are compacted periodically. Data files
are immutable, so write cost scales with the changed rows and writes do not affect in-flight reads. Writes are
idempotent, so a failed job or replayed micro-batch can safely be rerun. A table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.operators.merge import compute_upserts, semi_join, anti_join
from playtally.session import is_single_process, persisted, session_settings
from playtally.sources.files import Location
from playtally.sources.parquet import append_partitions, column_names, read_parquet
from playtally.sources.parts import FIRST_PART, PART_COLUMN, DatePartition, Part
from playtally.sources.scratch import ScratchFolder

CompactFn = Callable[[DataFrame], DataFrame]

# Spark launches a job to list large numbers of directories, which has no benefit without executors.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}


@dataclass(frozen=True)
class TableLayout:
    """Schema, key and partitioning of a table. Rows with the same key must have the same date.

    With ``gather``, writes first cluster rows by date and sort them by key. This produces fewer files,
    with statistics that let readers skip other users' data. Tables as large as the event feed disable
    it to avoid the shuffle.

    ``kept`` declares columns populated by other writers of the same table. Upserts preserve their values.
    """

    schema: str
    key: Sequence[str]
    date_column: str = "play_date"
    gather: bool = True
    kept: Sequence[str] = ()


def collect_distinct_dates(df: DataFrame, column: str = "play_date") -> list[str]:
    """Collect a column's distinct dates as sorted ISO strings. Dates have low cardinality, so the result is small."""
    return sorted(
        row[0]
        for row in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    )


def is_in_dates(dates: Collection[str], column: str = "play_date") -> Column:
    """Return a predicate that checks whether the column matches one of the given ISO date strings."""
    return F.col(column).isin([F.lit(date).cast("date") for date in dates])


class KeyedTable:
    """A keyed table stored in a directory. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._folder = Location(spark, path)
        self._schema = StructType.fromDDL(", ".join([layout.schema, *layout.kept]))
        self._columns = column_names(layout.schema)

    def dates(self) -> list[str]:
        """Return the dates of non-empty partitions as ISO strings."""
        return [
            date
            for date, partition in self._date_folders().items()
            if partition.has_rows()
        ]

    def exists(self) -> bool:
        """Return whether the directory contains a partitioned table."""
        return bool(self._written_dates())

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. If ``dates`` is given, only those partitions are listed and read."""
        return self._read_with_kept(dates).select(self._columns)

    def create(self, df: DataFrame) -> None:
        """Create the table, failing if it exists. Intended for snapshots where a row's absence is meaningful."""
        if self._folder.names():
            raise FileExistsError(f"{self.path} is in use; write to a new folder")
        self.append(df)

    def append(self, df: DataFrame, condense: CompactFn | None = None) -> None:
        """Append rows without checking keys. Intended for logs whose readers tolerate duplicates.

        During compaction, ``condense`` can reduce the rows to a smaller, equivalent set.
        """
        self._write(df, replaces=False, condense=condense)

    def insert_new(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not already in the table."""
        self._write(
            df,
            replaces=False,
            given_stored=lambda existing_df: anti_join(
                df, existing_df, self.layout.key
            ),
        )

    def upsert(
        self,
        df: DataFrame,
        update: Sequence[str] | None = None,
        version: str | None = None,
    ) -> None:
        """Insert new keys and update existing ones. See ``compute_upserts`` for ``update`` and ``version``."""
        if update is None and version is None and not self.layout.kept:
            self._write(df, replaces=True)
        else:
            self.merge(
                df,
                lambda existing_df, changes_df: compute_upserts(
                    existing_df, changes_df, self.layout.key, update, version
                ),
            )

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Write ``merge_fn(existing rows with matching keys, df)``, or ``df`` unchanged if all its dates are new."""
        self._write(
            df,
            replaces=True,
            given_stored=lambda existing_df: merge_fn(
                existing_df, df.select(self._columns)
            ),
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table. ``df`` may be derived from the table itself."""
        partitions = self._date_folders(self._checked_dates())
        overwrite_parts = {
            date: Part(partition.last_write + 1, 0, replaces=False)
            for date, partition in partitions.items()
        }
        self._put_in_place(df, overwrite_parts)

    def _write(
        self,
        df: DataFrame,
        replaces: bool,
        given_stored: Callable[[DataFrame], DataFrame] | None = None,
        condense: CompactFn | None = None,
    ) -> None:
        """Add a part containing ``df``, or the result of ``given_stored`` on the existing rows with matching keys."""
        if not self._checked_dates():
            self._add_part(df, FIRST_PART)
            return
        with persisted(df):
            if not (dates := collect_distinct_dates(df, self.layout.date_column)):
                return
            partitions = self._date_folders(dates)
            write_id = 1 + max(
                (partition.last_write for partition in partitions.values()), default=0
            )
            if given_stored and partitions:
                # This join direction matches a small batch against a large table without shuffling the table.
                df = given_stored(
                    semi_join(self._read_with_kept(dates), df, self.layout.key)
                )
            self._add_part(df, Part(write_id, write_id, replaces))
        self._compact(self._date_folders(partitions), condense)

    def _add_part(self, df: DataFrame, part: Part) -> None:
        labelled_df = self._arranged(df).withColumn(PART_COLUMN, F.lit(part.label))
        append_partitions(labelled_df, self.path, self.layout.date_column, PART_COLUMN)

    def _compact(
        self, partitions: Mapping[str, DatePartition], condense: CompactFn | None
    ) -> None:
        to_compact = {
            date: (partition, parts)
            for date, partition in partitions.items()
            if (parts := partition.parts_to_merge())
        }
        if to_compact:
            df = self._latest(to_compact.values())
            compacted_parts = {
                date: partition.standing_for(parts)
                for date, (partition, parts) in to_compact.items()
            }
            self._put_in_place(condense(df) if condense else df, compacted_parts)

    def _put_in_place(self, df: DataFrame, parts_by_date: Mapping[str, Part]) -> None:
        """Commit a superseding part for each given date, even if it is empty. Any other dates in ``df`` must be new.

        A partially written part would hide existing rows, so each is staged and then committed with a single rename.
        """
        staging_dir = ScratchFolder(self._folder, "_unfinished")
        append_partitions(self._arranged(df), staging_dir.path, self.layout.date_column)
        for date in {*parts_by_date, *self._written_dates(staging_dir)}:
            source_dir = self._at_date(date, staging_dir)
            target_dir = self._at_date(date)
            for directory in (source_dir, target_dir):
                directory.make_folder()
            source_dir.move_to(
                DatePartition(target_dir).location_of(
                    parts_by_date.get(date, FIRST_PART)
                )
            )
            DatePartition(target_dir).remove_own_superseded()
        staging_dir.remove()

    def _at_date(self, date: str, root: Location | None = None) -> Location:
        return (root or self._folder) / f"{self.layout.date_column}={date}"

    def _written_dates(self, root: Location | None = None) -> list[str]:
        prefix = f"{self.layout.date_column}="
        return [
            name.removeprefix(prefix)
            for name in (root or self._folder).names()
            if name.startswith(prefix)
        ]

    def _date_folders(
        self, dates: Collection[str] | None = None
    ) -> dict[str, DatePartition]:
        partition_dirs = {
            date: self._at_date(date)
            for date in (self._written_dates() if dates is None else dates)
        }
        return {
            date: DatePartition(directory)
            for date, directory in partition_dirs.items()
            if directory.exists()
        }

    def _read_with_kept(self, dates: Collection[str] | None) -> DataFrame:
        partitions = self._date_folders(dates).values()
        plain_files = [
            path for partition in partitions for path in partition.plain_files
        ]
        return self._latest(
            [(partition, partition.parts) for partition in partitions], plain_files
        )

    def _latest(
        self,
        selected_parts: Iterable[tuple[DatePartition, list[Part]]],
        plain_files: Sequence[str] = (),
    ) -> DataFrame:
        """Return each key's rows from the latest part that contains it. Only rows in delta parts are ranked."""
        base_paths, delta_paths = [], []
        for partition, parts in selected_parts:
            for index, part in enumerate(parts):
                (
                    delta_paths
                    if part.replaces and (index or plain_files)
                    else base_paths
                ).append(partition.path_of(part))
        df = self._scan(base_paths)
        if plain_files:
            df = df.unionByName(self._scan(plain_files))
        if delta_paths:
            changes_df = self._scan(delta_paths)
            key_columns = self.layout.key
            is_latest = (
                F.rank().over(
                    Window.partitionBy(*key_columns).orderBy(F.desc(PART_COLUMN))
                )
                == 1
            )
            latest_df = (
                changes_df.withColumn("is_newest", is_latest)
                .filter("is_newest")
                .drop("is_newest")
            )
            df = anti_join(df, changes_df, key_columns).unionByName(latest_df)
        return df.select(self._schema.names)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(list(self._schema)).add(PART_COLUMN, "string")
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        with session_settings(
            self.spark,
            _DRIVER_LISTING_SETTINGS if is_single_process(self.spark) else {},
        ):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

    def _checked_dates(self) -> list[str]:
        """Return the existing partition dates. Raise if the directory contains any other non-hidden entries."""
        prefix = f"{self.layout.date_column}="
        names = [
            name for name in self._folder.names() if not name.startswith(("_", "."))
        ]
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.path} is not partitioned by {self.layout.date_column}; write to a new folder"
            )
        return [name.removeprefix(prefix) for name in names]

    def _arranged(self, df: DataFrame) -> DataFrame:
        write_columns = {*self._columns, *df.columns}
        df = df.select(
            [
                F.col(field.name).cast(field.dataType)
                for field in self._schema
                if field.name in write_columns
            ]
        )
        if not self.layout.gather:
            return df
        # Unlike repartitioning, rebalancing splits a skewed date across multiple tasks.
        date_column = self.layout.date_column
        return df.hint("rebalance", date_column).sortWithinPartitions(
            date_column, *self.layout.key
        )


def read_rows(
    spark: SparkSession,
    path: str,
    layout: TableLayout,
    dates: Collection[str] | None = None,
) -> DataFrame:
    """Read a keyed table, falling back to plain Parquet files. Optionally filter to the given ISO dates."""
    table = KeyedTable(spark, path, layout)
    if table.exists():
        return table.read(dates)
    df = read_parquet(spark, path, layout.schema)
    return df if dates is None else df.filter(is_in_dates(dates, layout.date_column))
