"""Every query with a SQL statement of its result returns exactly the rows that
statement returns in DuckDB, on the smallest tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

import larder.queries as queries
from tests.compare import duckdb_result, frames_match
from larder.plans.sql import statements

SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_query_matches_statement(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    got = getattr(queries, name)(spark, root).toPandas()
    want = duckdb_result(SQL[name], root)
    ok, msg = frames_match(got, want)
    assert ok, msg


def test_every_statement_names_a_query():
    assert all(hasattr(queries, name) for name in SQL)
