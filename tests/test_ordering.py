"""Tests for row numbers, running totals, lag and quantiles on skewed data."""

import math
import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from terroir.operators.ordering import (
    nulls_last,
    with_row_number,
    with_row_number_for_duplicates,
    top_per_group,
    with_preceding_sum,
    with_previous_row,
)
from terroir.operators.quantiles import medians, compute_quartiles
from tests.brute_force import only
from tests.support import (
    assert_same_rows,
    make_dataframe,
    group_rows,
    collect_sorted_tuples,
)

SCHEMA = "key string, id int, value double, weight int"

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(1)
    keys = [*["hot"] * 60, *[None] * 10, "", *map(str, range(30))]
    return [
        {
            "key": rng.choice(keys),
            "id": n,
            "value": rng.choice([1.5, rng.random()]),
            "weight": rng.randrange(4),
        }
        for n in rng.sample(range(10_000), 3000)
    ]


def group_and_sort_rows(rows) -> list[list[dict]]:
    return [
        sorted(group, key=lambda row: (row["value"], row["id"]))
        for group in group_rows(rows, "key").values()
    ]


def test_row_numbers(spark, rows):
    expected = [
        {**row, "n": n}
        for group in group_and_sort_rows(rows)
        for n, row in enumerate(group, start=1)
    ]
    assert_same_rows(
        with_row_number(
            make_dataframe(spark, SCHEMA, rows), ["key"], ["value", "id"], "n"
        ),
        expected,
    )


def test_running_totals(spark, rows):
    expected = []
    for group in group_and_sort_rows(rows):
        weights = [row["weight"] for row in group]
        expected += [{**row, "before": sum(weights[:i])} for i, row in enumerate(group)]
    result = with_preceding_sum(
        make_dataframe(spark, SCHEMA, rows),
        ["key"],
        ["value", "id"],
        "weight",
        "before",
    )
    assert_same_rows(result, expected)


def test_previous_row(spark, rows):
    expected = [
        (row["id"], previous and previous["id"])
        for group in group_and_sort_rows(rows)
        for previous, row in pairwise([None, *group])
    ]
    result = with_previous_row(
        make_dataframe(spark, SCHEMA, rows), ["key"], ["value", "id"], ["id"]
    )
    assert collect_sorted_tuples(
        result.select("id", F.col("previous.id").alias("before"))
    ) == sorted(expected)


def test_quantiles_are_exact(spark, rows):
    expected = []
    for group in group_and_sort_rows(rows):
        values = [row["value"] for row in group]
        q1, q3 = (
            values[math.ceil(len(values) * quantile) - 1] for quantile in (0.25, 0.75)
        )
        stats = {
            "size": len(values),
            "median": statistics.median(values),
            "q1": q1,
            "q3": q3,
        }
        expected.append({"key": group[0]["key"], **stats})
    args = (make_dataframe(spark, SCHEMA, rows), ["key"], "value", "id")
    assert_same_rows(medians(*args), only(expected, ["key", "size", "median"]))
    assert_same_rows(
        compute_quartiles(*args), only(expected, ["key", "size", "q1", "q3"])
    )


def test_row_number_supports_nulls_last(spark):
    df = make_dataframe(spark, "v string", [(None,), ("b",), ("",)])
    assert collect_sorted_tuples(
        with_row_number(df, [], nulls_last("v"), "n"), "n", "v"
    ) == [(1, ""), (2, "b"), (3, None)]
    assert with_row_number(df.filter("v = 'z'"), [], ["v"], "n").isEmpty()


def test_top_n_per_group(spark, rows):
    expected = [
        {**row, "rank": n}
        for group in group_and_sort_rows(rows)
        for n, row in enumerate(group[:3], start=1)
    ]
    assert_same_rows(
        top_per_group(make_dataframe(spark, SCHEMA, rows), ["key"], ["value", "id"], 3),
        expected,
    )


def get_largest_partition_fraction(df) -> float:
    sizes = [
        row.rows
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("n") > 0).alias("rows"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "size",
    [50_000, 2_000_000],
    ids=["all rows offered as cuts", "few rows offered as cuts"],
)
def test_row_number_spreads_single_group_across_partitions(spark, size):
    result = with_row_number(
        spark.range(size).withColumn("key", F.lit("hot")), ["key"], ["id"], "n"
    )
    assert get_largest_partition_fraction(result) < 0.3
    assert result.filter("n <> id + 1").isEmpty()


def test_row_number_spreads_duplicates_across_partitions(spark):
    duplicates = spark.range(400_000).select(
        F.lit("hot").alias("key"), F.least("id", F.lit(2)).alias("value")
    )
    result = with_row_number_for_duplicates(duplicates, ["key"], ["value"], "n")
    assert get_largest_partition_fraction(result) < 0.3
    row_number_stats = result.groupBy("value").agg(
        F.min("n"), F.max("n"), F.count_distinct("n"), F.count("*")
    )
    assert collect_sorted_tuples(row_number_stats) == [
        (0, 1, 1, 1, 1),
        (1, 2, 2, 1, 1),
        (2, 3, 400_000, 399_998, 399_998),
    ]
