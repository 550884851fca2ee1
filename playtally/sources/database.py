"""JDBC access to the daily table in a SQL database.

Executors write to a staging table in parallel, and the database then bulk merges it into the target table.
Rows never pass through the Spark driver, and failed writes are safe to retry.
"""

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.session import is_single_process, persisted
from playtally.sources.keyed_table import KeyedTable
from playtally.sources.scratch import create_scratch_folder, get_shared_root
from playtally.sources.sql_dialects import (
    COLUMNS,
    DIGEST_COLUMNS,
    LABEL_COLUMNS,
    VALUE_COLUMNS,
    get_dialect,
    quoted,
)

INTEGER_RANGE = (-(2**31), 2**31 - 1)
DEFAULT_OPTIONS = {
    "dbtable": "daily_play_time",
    "numPartitions": "16",
    "batchsize": "10000",
    "fetchsize": "10000",
}


def create_embedded_database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new scratch Derby database for testing. Only the driver JVM can access it."""
    if not is_single_process(spark) or urlsplit(get_shared_root(spark)).scheme not in (
        "",
        "file",
    ):
        raise RuntimeError(
            "an embedded database needs one process and local files; give the JDBC URL of a server"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    database_dir = create_scratch_folder(spark, "database") / "derby"
    return f"jdbc:derby:{urlsplit(database_dir.path).path};create=true"


class DatabaseTable:
    """The daily table in a database, with a primary key. ``options`` are Spark JDBC options, such as credentials.

    ``dbtable`` sets the table name and ``numPartitions`` the number of parallel read or write connections.
    A row that does not fit the column types fails the write unless ``quarantine_table`` is provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        quarantine_table: KeyedTable | None = None,
    ) -> None:
        self.spark = spark
        self.url = url
        self.refused = quarantine_table
        self.dialect = get_dialect(url)
        self.options = {
            **DEFAULT_OPTIONS,
            "driver": self.dialect.jdbc_class,
            **(options or {}),
        }
        self.name = ".".join(map(quoted, self.options.pop("dbtable").split(".")))

    def create(self) -> None:
        """Create the table with its NOT NULL constraints and primary key if it does not exist."""
        with self._connection() as execute:
            try:
                execute(self.dialect.create_table(self.name))
            except Py4JJavaError as error:
                if (
                    error.java_exception.getSQLState()
                    != self.dialect.table_exists_state
                ):
                    raise

    def accepts(self) -> Column:
        """Return a predicate that is true for daily rows that fit the table's column types."""
        is_valid = F.col("distinct_minutes").between(*INTEGER_RANGE)
        for name in DIGEST_COLUMNS.values():
            is_valid &= F.col(name).isNotNull()
            for character in self.dialect.refused_characters:
                is_valid &= ~F.col(name).contains(character)
        return F.coalesce(is_valid, F.lit(False))

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or the given dates. With fewer dates than connections, also partition by user."""
        dates = self._dates() if dates is None else dates
        user_ranges = self.dialect.user_ranges(
            math.ceil(int(self.options["numPartitions"]) / max(len(dates), 1))
        )
        return self._read(
            [
                f"{self.dialect.on_date(date)} AND {user_range}"
                for date in dates
                for user_range in user_ranges
            ]
            or ["1 = 0"]
        )

    def read_user(self, user_id: str, date: str) -> DataFrame:
        """Read one user's rows for a date using the primary key index."""
        digest = hashlib.sha256(user_id.encode()).hexdigest()
        return self._read(
            [f"{self.dialect.on_date(date)} AND \"user_digest\" = '{digest}'"]
        )

    def _read(self, predicates: list[str]) -> DataFrame:
        """Read the matching rows, with one partition per predicate."""
        subquery = self.dialect.rows_with_text_labels(self.name)
        df = self.spark.read.option("pushDownPredicate", False).jdbc(
            self.url, subquery, predicates=predicates, properties=self.options
        )
        column_types = {
            "distinct_minutes": "bigint",
            **dict.fromkeys(LABEL_COLUMNS, "timestamp_ntz"),
        }
        return df.select(COLUMNS).withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in column_types.items()
            }
        )

    def insert_new(self, df: DataFrame) -> None:
        """Insert only the rows whose keys are not already in the table."""
        self.upsert(df, update=[])

    def upsert(self, df: DataFrame, update: Sequence[str] | None = None) -> None:
        """Insert new keys and overwrite the ``update`` columns (default: all value columns) of existing ones."""
        if self.refused is None:
            self._merge(df, update)
            return
        with persisted(df):
            self.refused.upsert(df.filter(~self.accepts()))
            self._merge(df.filter(self.accepts()), update)

    def _merge(self, df: DataFrame, update: Sequence[str] | None) -> None:
        staging_table = quoted(f"staging_{uuid.uuid4().hex}")
        with self._connection() as execute:
            execute(self.dialect.create_staging(staging_table))
            try:
                self._stage(df, staging_table)
                for statement in self.dialect.merge(
                    self.name,
                    staging_table,
                    VALUE_COLUMNS if update is None else update,
                ):
                    execute(statement)
            finally:
                execute(f"DROP TABLE {staging_table}")

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        # Write window bounds as strings because JDBC would shift timestamps by the JVM time zone.
        staging_columns = {name: F.col(name).cast("string") for name in LABEL_COLUMNS}
        staging_columns["distinct_minutes"] = F.col("distinct_minutes").cast("int")
        staging_columns |= {
            digest_col: F.sha2(source_col, 256)
            for digest_col, source_col in DIGEST_COLUMNS.items()
        }
        df.select(COLUMNS).withColumns(staging_columns).write.jdbc(
            self.url, staging_table, "append", self.options
        )

    def _dates(self) -> list[str]:
        subquery = f'(SELECT DISTINCT "play_date" FROM {self.name}) d'
        dates_df = self.spark.read.jdbc(self.url, subquery, properties=self.options)
        return sorted(
            row[0]
            for row in dates_df.select(F.col("play_date").cast("string")).collect()
        )

    @contextmanager
    def _connection(self) -> Iterator[Callable[[str], object]]:
        """Open a JDBC connection and yield a function that executes each statement in its own transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        # JARs passed to spark-submit are only visible to the thread's context class loader.
        driver_class = (
            java.lang.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self.options["driver"])
        )
        connection = driver_class.newInstance().connect(self.url, properties)
        try:
            yield connection.createStatement().execute
        finally:
            connection.close()
