"""Tests comparing medians over overlapping ranges to a brute-force sort of each range's values."""

import random
import re
import statistics

import pytest

from terroir.operators.range_medians import compute_range_medians
from tests.support import (
    make_dataframe,
    measure_max_output_rows,
    get_executed_plan,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("block_rows", [1, 16, 2048])
def test_medians_are_independent_of_block_size(spark, block_rows):
    rng = random.Random(block_rows)
    rows = [
        (rng.choice("aaab"), rng.randrange(40), float(rng.randrange(30)), row_id)
        for row_id in range(500)
    ]
    ranges = [
        (key, low, low + width)
        for key in "abc"
        for low in range(-5, 45, 3)
        for width in (-1, 0, 1, 9, 50)
    ]
    values_by_range = {
        (key, low, high): [
            v for k, position, v, _ in rows if k == key and low <= position <= high
        ]
        for key, low, high in ranges
    }
    values_df = make_dataframe(spark, "key string, at int, v double, id int", rows)
    ranges_df = make_dataframe(spark, "key string, low int, high int", ranges * 2)
    result = compute_range_medians(
        ranges_df, values_df, ["key"], "at", "v", "id", block_rows
    )
    assert collect_sorted_tuples(result) == sorted(
        (*range_key, len(values), statistics.median(values))
        for range_key, values in values_by_range.items()
        if values
    )


def test_large_group_is_repartitioned_by_block_with_one_row_per_range_and_block(
    spark, settings
):
    values_df = spark.range(100_000).selectExpr(
        "'a' AS key", "int(id % 300) AS at", "double(id * 7919 % 10007) AS v", "id"
    )
    ranges_df = spark.range(200).selectExpr(
        "'a' AS key", "id AS low", "id + 60 AS high"
    )
    settings({"spark.sql.adaptive.enabled": "false"})
    result = compute_range_medians(
        ranges_df, values_df, ["key"], "at", "v", "id", block_rows=2000
    )
    assert re.search(
        r"hashpartitioning\(.*_block.*, 8\), REPARTITION_BY_NUM",
        get_executed_plan(result),
    )
    assert measure_max_output_rows(result) == 50 * 200
