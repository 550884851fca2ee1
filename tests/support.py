"""Helpers for building test inputs and comparing results."""

import json
from collections import Counter
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playtally import schemas
from playtally.sources.keyed_table import KeyedTable

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DAY_1 = date(2024, 1, 1)
DAY_2 = date(2024, 1, 2)
DAY_3 = date(2024, 1, 3)


def datetime_at(day, time_of_day="00:00"):
    return datetime.combine(day, time.fromisoformat(time_of_day))


def event(event_time, user="u1", game="g1", role="r1"):
    return (user, role, game, event_time)


def event_json(event_time, user="u1", game="g1", role="r1"):
    return json.dumps(
        {
            "user_id": user,
            "role_id": role,
            "game_id": game,
            "event_time": event_time and event_time.isoformat(),
        }
    )


def make_raw_record(offset, value, sent=datetime_at(DAY_1), key="u1", partition=0):
    return (offset, partition, "play", key, value, sent)


def make_record(offset, event_time, user="u1", game="g1", sent=None, partition=0):
    return make_raw_record(
        offset, event_json(event_time, user, game), sent or event_time, user, partition
    )


def make_daily_row(minutes, user="u1", game="g1", day=DAY_1, label="07:00"):
    return (
        user,
        game,
        day,
        minutes,
        datetime_at(day, label),
        datetime_at(day, label) + timedelta(days=1),
    )


def update(update_id, minutes, sent=datetime_at(DAY_1), **row_kwargs):
    return (update_id, *make_daily_row(minutes, **row_kwargs), sent)


def make_request(
    request_id,
    endpoint,
    user="u1",
    game="g1",
    day=DAY_1,
    asked=datetime_at(DAY_1, "12:00"),
):
    return (request_id, endpoint, user, game, day, asked)


def _make_arrow_table(schema, rows):
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def write_tables(data_dir, tables):
    """Write ``{table: rows}`` as one Parquet file per table and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            _make_arrow_table(schemas.SCHEMAS_BY_TABLE[name], rows),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


class Workspace:
    """Manage named paths and tables in a test's temporary directory."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, name):
        return str(self.folder / name)

    def add(self, table_name, rows):
        """Append rows to an input table as a new Parquet file and return the table directory."""
        table_dir = self.folder / table_name
        table_dir.mkdir(exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = table_dir / f".{part_number}"
        pq.write_table(
            _make_arrow_table(schemas.SCHEMAS_BY_TABLE[table_name], rows), temp_path
        )
        temp_path.rename(table_dir / f"part-{part_number}.parquet")
        return str(table_dir)

    def table(self, spark, name, layout):
        return KeyedTable(spark, self(name), layout).read()

    def data_files(self, name):
        return {
            path: path.stat().st_mtime_ns
            for path in (self.folder / name).rglob("*.parquet")
        }

    def forget_last_commits(self, name="progress"):
        """Delete each stream's latest checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in (self.folder / name).glob("*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or list to a multiset of rows for order-independent comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    return Counter(
        map(_normalize_value, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
