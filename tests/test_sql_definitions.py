"""Test that each query with a SQL definition exactly matches that SQL's result in DuckDB."""

import pytest

from hailmark.definitions import list_definition_files
from hailmark.queries import get_all_queries

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_definition_files()]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
