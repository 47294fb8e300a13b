"""Check that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import importlib

import pytest

from terroir.catalogue import QUERIES
from tests.support import assert_same_rows, run_duckdb


def get_reference_sql(query) -> str | None:
    sql_module = importlib.import_module(query.__module__.replace(".queries", ".sql"))
    return getattr(sql_module, f"{query.__name__.upper()}_SQL", None)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    actual_df = QUERIES[name](spark, data_dir)
    expected = run_duckdb(data_dir, get_reference_sql(QUERIES[name]))
    assert expected, "the comparison would be empty"
    assert actual_df.columns == list(expected[0])
    assert_same_rows(actual_df, expected)
