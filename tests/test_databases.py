"""Tests for partitioned JDBC reads. The rows are synthetic.

Derby ships with Spark and runs here in memory inside the Spark JVM, so no server or port is needed.
"""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from terroir.sources.appendable import DatabaseTable
from tests.support import make_dataframe, get_executed_plan, collect_sorted_tuples

SCHEMA = (
    "id string, commune string, size bigint, day date, price decimal(9,2), ratio double"
)
ROWS = [
    (
        None if n % 50 == 0 else "" if n == 1 else f"l'{'éZa'[n % 3]}{n}",
        "69001" if n % 3 == 0 else None if n % 4 == 0 else f"{n % 90:05}",
        None if n == 7 else (-1) ** n * n**6,
        date.fromordinal(738_000 + n // 2),
        Decimal(n) / 4,
        n / 7,
    )
    for n in range(600)
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> DatabaseTable:
    spark._jvm.System.setProperty(
        "derby.stream.error.file", f"{tmp_path_factory.mktemp('derby')}/derby.log"
    )
    # Spark writes null strings with a type that Derby accepts only for LOB columns, so a subquery restores the nulls.
    options = {"createTableColumnTypes": "id VARCHAR(16), commune VARCHAR(5)"}
    base_table = DatabaseTable(
        spark, "jdbc:derby:memory:splits;create=true", "homes", options, connections=1
    )
    base_table.append(make_dataframe(spark, SCHEMA, ROWS).fillna("-"))
    columns = '''NULLIF("id", '-') AS "id", NULLIF("commune", '-') AS "commune", "size", "day", "price", "ratio"'''
    return DatabaseTable(
        spark, base_table.url, f"(SELECT {columns} FROM homes) h", rows_per_task=100
    )


def get_partition_sizes(df) -> list[int]:
    return [
        count
        for _, count in collect_sorted_tuples(
            df.groupBy(F.spark_partition_id()).count()
        )
    ]


@pytest.mark.parametrize(
    "keys", [(), ["size"], ["day"], ["price"], ["commune", "id"]], ids=str
)
def test_partitions_are_balanced_and_read_each_row_once(spark, table, keys):
    df = replace(table, split_by=keys).read()
    assert collect_sorted_tuples(df) == collect_sorted_tuples(
        make_dataframe(spark, SCHEMA, ROWS)
    )
    assert max(sizes := get_partition_sizes(df)) <= 100 and len(sizes) <= 9


def test_partitioning_falls_back_to_later_columns_when_leading_ones_are_unsuitable(
    spark, table
):
    df = replace(
        table,
        table=f'(SELECT "ratio", "commune", "price" FROM {table.table}) rearranged',
    ).read()
    assert collect_sorted_tuples(df) == collect_sorted_tuples(
        make_dataframe(spark, SCHEMA, ROWS), "ratio", "commune", "price"
    )
    assert max(get_partition_sizes(df)) <= 100


def test_unsplittable_skewed_key_gets_its_own_partition(table):
    assert sorted(get_partition_sizes(replace(table, split_by=["commune"]).read()))[
        -2:
    ] == [100, 200]


def test_small_table_uses_one_partition_and_connection_limit_caps_partitions(table):
    assert get_partition_sizes(replace(table, rows_per_task=600).read()) == [600]
    assert (
        len(sizes := get_partition_sizes(replace(table, connections=2).read())) == 2
        and sum(sizes) == 600
    )


def test_large_table_split_count_is_capped_per_connection(table):
    null_predicate, *range_predicates = replace(
        table, split_by=["price"], rows_per_task=1, connections=3
    ).planned_splits()
    assert null_predicate.endswith("IS NULL") and len(range_predicates) == 4 * 3


def test_split_predicates_cover_rows_added_after_planning(spark, table):
    initial_table = replace(
        table,
        table=f'(SELECT * FROM {table.table} WHERE "price" BETWEEN 20 AND 90) early',
    )
    splits = replace(
        initial_table, split_by=["commune", "id"], rows_per_task=40
    ).planned_splits()
    assert len(splits) > 6 and collect_sorted_tuples(
        replace(table, splits=splits).read()
    ) == collect_sorted_tuples(make_dataframe(spark, SCHEMA, ROWS))


def test_filters_and_lookups_are_pushed_down(table):
    assert "GreaterThan(size,0)" in get_executed_plan(table.read().filter("size > 0"))
    matched_df = table.look_up("id", ["l'a2", "absent"])
    assert "In(id" in get_executed_plan(matched_df) and collect_sorted_tuples(
        matched_df, "size"
    ) == [(64,)]


def test_rejects_floating_point_split_key(table):
    with pytest.raises(ValueError):
        replace(table, split_by=["ratio"]).read()
