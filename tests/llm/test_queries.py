"""Tests for behavior shared by multiple queries."""

import inspect

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction

from terroir.llm import queries, sql
from tests.llm import plain
from tests.support import assert_same_rows, run_duckdb, read_table_rows

NATIVE_QUERIES = [
    queries.shared_line_report,
    queries.exact_copy_groups,
    queries.shard_plan,
]
OTHER_QUERIES = [
    queries.near_copy_groups,
    queries.page_archive,
    queries.quality_scores,
    queries.packing_plan,
    queries.contamination_report,
    queries.language_model_scores,
    queries.similar_text_groups,
    queries.delivery_audit,
    queries.source_divergence,
]
WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(sql) if name.endswith("_SQL")
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_reference(spark, corpus_dir, name):
    expected = run_duckdb(corpus_dir, getattr(sql, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(queries, name)(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "name",
    ["page_archive", "shared_line_report", "contamination_report", "exact_copy_groups"],
)
def test_query_matches_python_reference(spark, corpus_dir, name):
    reference_query = getattr(plain, name)
    tables = (
        read_table_rows(corpus_dir, table)
        for table in inspect.signature(reference_query).parameters
    )
    assert_same_rows(
        getattr(queries, name)(spark, corpus_dir), reference_query(*tables)
    )


@pytest.mark.parametrize("query", OTHER_QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_udfs_and_rdds_and_accept_empty_tables(
    spark, empty_corpus, query, monkeypatch
):
    monkeypatch.delattr(UserDefinedFunction, "_judf")
    monkeypatch.setattr(DataFrame, "rdd", None)
    assert query(spark, empty_corpus).collect() == []
