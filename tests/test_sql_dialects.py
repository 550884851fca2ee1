"""Test the PostgreSQL statements on DuckDB, which supports the same ``ON CONFLICT`` syntax and needs no server."""

import duckdb
import pytest

from playtally.sources.sql_dialects import COLUMNS, VALUE_COLUMNS, PostgreSql, quoted
from tests.support import DAY_2, to_multiset, make_daily_row


@pytest.mark.parametrize(
    ("update", "conflicting"),
    [
        (VALUE_COLUMNS, make_daily_row(2, label="00:00")),
        (["distinct_minutes"], make_daily_row(2)),
        ([], make_daily_row(1)),
    ],
)
def test_upsert_updates_only_selected_columns_on_conflict(update, conflicting):
    dialect = PostgreSql()
    new_rows = [make_daily_row(3, "u1 "), make_daily_row(4, day=DAY_2)]
    with duckdb.connect() as conn:
        conn.execute(dialect.create_table("daily"))
        conn.execute(dialect.create_staging("staging"))
        for table, rows in {
            "daily": [make_daily_row(1)],
            "staging": [make_daily_row(2, label="00:00"), *new_rows] * 2,
        }.items():
            conn.executemany(
                f"INSERT INTO {table} VALUES ($1, $2, $3, $4, $5, $6, sha256($1), sha256($2))",
                rows,
            )

        for statement in dialect.merge("daily", "staging", update):
            conn.execute(statement)

        assert to_multiset(
            conn.table("daily").select(*COLUMNS).fetchall()
        ) == to_multiset([conflicting, *new_rows])


def test_identifiers_and_dates_are_safe_from_sql_injection():
    assert quoted('a"; DROP TABLE b') == '"a""; DROP TABLE b"'
    with pytest.raises(ValueError, match="isoformat"):
        PostgreSql().on_date("2024-01-01' OR '1' = '1")
