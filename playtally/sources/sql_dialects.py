"""SQL statements for maintaining the daily table in each supported database.

IDs are unbounded strings, which cannot be indexed and are subject to database-specific collation. The primary key
therefore consists of the date and the hex-encoded SHA-256 digest of each ID.
"""

import datetime
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

DIGEST_COLUMNS = {"user_digest": "user_id", "game_digest": "game_id"}
KEY_COLUMNS = ["play_date", *DIGEST_COLUMNS]
LABEL_COLUMNS = ["window_start", "window_end"]
VALUE_COLUMNS = ["distinct_minutes", *LABEL_COLUMNS]
COLUMNS = ["user_id", "game_id", "play_date", *VALUE_COLUMNS]
STORED_COLUMNS = [*COLUMNS, *DIGEST_COLUMNS]

_LABEL_TEXT_TYPE = "VARCHAR(32)"


def quoted(name: str) -> str:
    """Quote and escape a SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))


def _staging_column_expr(name: str) -> str:
    return f'CAST(s."{name}" AS TIMESTAMP)' if name in LABEL_COLUMNS else f's."{name}"'


class Dialect(ABC):
    """Base dialect with the SQL shared by all supported databases."""

    jdbc_class: str
    id_type: str
    refused_characters = ""
    table_exists_state: str

    def _columns(self, label_type: str, columns: Sequence[str] = STORED_COLUMNS) -> str:
        types = {"play_date": "DATE", "distinct_minutes": "INTEGER"}
        types |= dict.fromkeys(LABEL_COLUMNS, label_type) | dict.fromkeys(
            DIGEST_COLUMNS, "CHAR(64)"
        )
        return ", ".join(
            f"{quoted(name)} {types.get(name, self.id_type)} NOT NULL"
            for name in columns
        )

    def create_table(self, table: str) -> str:
        return f"CREATE TABLE {table} ({self._columns('TIMESTAMP')}, PRIMARY KEY ({_format_column_list(KEY_COLUMNS)}))"

    def create_staging(self, table: str) -> str:
        return f"CREATE TABLE {table} ({self._columns(_LABEL_TEXT_TYPE)})"

    def on_date(self, date: str) -> str:
        return f"\"play_date\" = CAST('{datetime.date.fromisoformat(date)}' AS DATE)"

    def user_ranges(self, num_partitions: int) -> list[str]:
        """Return predicates that partition users evenly. Within a date, each is a contiguous primary key range."""
        bounds = [
            f"{index * 16**8 // num_partitions:08x}"
            for index in range(1, num_partitions)
        ]
        lower = ["1 = 1", *(f"\"user_digest\" >= '{bound}'" for bound in bounds)]
        upper = [*(f"\"user_digest\" < '{bound}'" for bound in bounds), "1 = 1"]
        return [
            " AND ".join(predicates) for predicates in zip(lower, upper, strict=True)
        ]

    def rows_with_text_labels(self, table: str) -> str:
        text_casts = {
            name: f'CAST("{name}" AS {_LABEL_TEXT_TYPE}) AS "{name}"'
            for name in LABEL_COLUMNS
        }
        return f"(SELECT {', '.join(text_casts.get(name, quoted(name)) for name in STORED_COLUMNS)} FROM {table}) r"

    @abstractmethod
    def merge(
        self, table: str, staging_table: str, update_columns: Sequence[str]
    ) -> Iterator[str]:
        """Yield statements that upsert the staged rows, which may include duplicates from task retries."""


class PostgreSql(Dialect):
    """Dialect for PostgreSQL and its derivatives."""

    jdbc_class = "org.postgresql.Driver"
    id_type = "TEXT"
    refused_characters = "\0"
    table_exists_state = "42P07"

    def merge(
        self, table: str, staging_table: str, update_columns: Sequence[str]
    ) -> Iterator[str]:
        assignments = ", ".join(
            f'"{name}" = EXCLUDED."{name}"' for name in update_columns
        )
        conflict_action = (
            f"DO UPDATE SET {assignments}" if update_columns else "DO NOTHING"
        )
        yield (
            f"INSERT INTO {table} ({_format_column_list(STORED_COLUMNS)}) SELECT DISTINCT {', '.join(map(_staging_column_expr, STORED_COLUMNS))} "
            f"FROM {staging_table} s ORDER BY {_format_column_list(KEY_COLUMNS)} ON CONFLICT ({_format_column_list(KEY_COLUMNS)}) {conflict_action}"
        )


class Derby(Dialect):
    """Dialect for embedded Apache Derby, bundled with Spark. It cannot compare CLOBs, so deduplication is by key."""

    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    id_type = "CLOB"
    table_exists_state = "X0Y32"

    def merge(
        self, table: str, staging_table: str, update_columns: Sequence[str]
    ) -> Iterator[str]:
        join_condition = " AND ".join(
            f't."{name}" = s."{name}"' for name in KEY_COLUMNS
        )
        if update_columns:
            # MERGE accepts neither duplicate source rows nor a subquery source, so deduplicate into a temp table.
            column_defs = self._columns(
                _LABEL_TEXT_TYPE, [*KEY_COLUMNS, *VALUE_COLUMNS]
            )
            assignments = ", ".join(
                f'"{name}" = {_staging_column_expr(name)}' for name in update_columns
            )
            yield f"DECLARE GLOBAL TEMPORARY TABLE once ({column_defs}) ON COMMIT PRESERVE ROWS NOT LOGGED"
            yield f"INSERT INTO SESSION.once SELECT DISTINCT {_format_column_list([*KEY_COLUMNS, *VALUE_COLUMNS])} FROM {staging_table}"
            yield f"MERGE INTO {table} t USING SESSION.once s ON {join_condition} WHEN MATCHED THEN UPDATE SET {assignments}"
        yield f"ALTER TABLE {staging_table} ADD COLUMN place BIGINT GENERATED ALWAYS AS IDENTITY"
        yield f"ALTER TABLE {staging_table} ADD UNIQUE ({_format_column_list(KEY_COLUMNS)}, place)"
        yield (
            f"INSERT INTO {table} SELECT {', '.join(map(_staging_column_expr, STORED_COLUMNS))} FROM {staging_table} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {join_condition}) "
            f"AND NOT EXISTS (SELECT 1 FROM {staging_table} t WHERE {join_condition} AND t.place < s.place)"
        )


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    for prefix, dialect_cls in {
        "jdbc:postgresql:": PostgreSql,
        "jdbc:derby:": Derby,
    }.items():
        if url.startswith(prefix):
            return dialect_cls()
    raise ValueError("only jdbc:postgresql: and jdbc:derby: URLs are supported")
