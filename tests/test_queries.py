"""Run every catalog query on every dataset and compare it with its reference SQL, where available."""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from playtally.plans import plain_sql
from playtally.plans.catalog import QUERIES
from tests.support import to_multiset, get_physical_plan, run_duckdb_query


class QueryRun(NamedTuple):
    rows: pa.Table
    plan: str
    changed_settings: set


def _run_query(spark, query, data_dirs, data):
    initial_conf = spark.conf.getAll
    result_df = QUERIES[query](spark, data_dirs[data])
    return QueryRun(
        result_df.toArrow(),
        get_physical_plan(result_df),
        initial_conf.items() ^ spark.conf.getAll.items(),
    )


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Submit the selected cases to a thread pool up front, since planning dominates the runtime of small queries."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["data"]): pool.submit(
            _run_query, spark.newSession(), case["query"], data_dirs, case["data"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", sorted(QUERIES))
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_query(runs, data_dirs, query, data):
    run = runs[query, data].result()

    assert run.rows.num_rows > 0 or data == "empty"
    assert not run.changed_settings
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", run.plan
    )
    if query in plain_sql.names():
        expected = run_duckdb_query(data_dirs[data], plain_sql.build_statement(query))
        assert run.rows.column_names == expected.column_names
        assert to_multiset(run.rows) == to_multiset(expected)


def test_every_sql_statement_has_a_catalog_query():
    assert set(plain_sql.names()) <= set(QUERIES)
