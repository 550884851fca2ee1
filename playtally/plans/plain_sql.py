"""Reference implementations of the exact queries in DuckDB SQL, over views named after the input tables.

The statements favor clarity over scalability, and the tests validate the Spark queries against them.
Files in ``sql/shared`` define CTEs that several statements reference.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files("playtally.plans") / "sql"


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in directory.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(_read_sql_files(_SQL_DIR))


def build_statement(query_name: str) -> str:
    """Build a query's SQL statement, prepending the shared CTEs it references."""
    body = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    shared_sql = sorted(_read_sql_files(_SQL_DIR / "shared").items())
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in shared_sql
        if re.search(rf"\b{name}\b", body)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body
