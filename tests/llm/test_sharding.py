"""Tests for Hilbert curve sharding."""

import zlib
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terroir.llm import queries
from terroir.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, with_conflicting_columns
from tests.support import (
    make_dataframe,
    group_rows,
    records,
    read_table_rows,
    collect_sorted_tuples,
)


def assert_contiguous_slots(rows):
    for shard_rows in group_rows(rows, "shard").values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{i}" for i in range(dimensions)]
    cells = list(product(range(2**bits), repeat=dimensions))
    grid = make_dataframe(
        spark, ", ".join(f"{axis} int" for axis in axes), cells
    ).withColumn("cell", F.array(*axes))
    path = sorted(
        (row["curve_index"], row["cell"])
        for row in records(with_hilbert_index(grid, axes, bits))
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )


def reference_hilbert_curve(bits: int) -> list[tuple[int, int]]:
    """Build a 2D Hilbert curve recursively from four subcurves, reflecting the first and last."""
    if not bits:
        return [(0, 0)]
    subcurve = reference_hilbert_curve(bits - 1)
    half = 2 ** (bits - 1)
    return [
        *((y, x) for x, y in subcurve),
        *((x, y + half) for x, y in subcurve),
        *((x + half, y + half) for x, y in subcurve),
        *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
    ]


def test_shards_follow_reference_hilbert_curve(spark):
    cells = reference_hilbert_curve(4)
    plan = assign_shards(
        make_dataframe(spark, "x int, y int", sorted(cells)), ["x", "y"], 8, bits=4
    )
    assert collect_sorted_tuples(plan) == sorted(
        (*cell, index, *divmod(index, 32)) for index, cell in enumerate(cells)
    )


def test_shards_are_balanced_and_ordered_by_curve_index(spark, corpus_dir):
    plan = sorted(
        records(queries.shard_plan(spark, corpus_dir)),
        key=lambda row: (row["shard"], row["slot"]),
    )
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_table_rows(corpus_dir, "documents")
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in plan)
        == expected
    )
    counts = Counter(row["shard"] for row in plan)
    assert (
        sorted(counts) == list(range(8))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert all(
        key <= next_key
        for key, next_key in pairwise(
            (row["curve_index"], row["text_crc32"]) for row in plan
        )
    )
    assert_contiguous_slots(plan)


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    # One dimension is heavily skewed; equal-frequency binning compensates for this.
    df = spark.range(4096).selectExpr("id % 64 AS x", "pow(1.5, id DIV 64) AS y")
    write_shards(
        assign_shards(df, ["x", "y"], 4, bits=6),
        str(tmp_path / "shards"),
        rows_per_file=256,
    )
    files = [
        pq.read_table(path).to_pydict()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert [len(file["slot"]) for file in files] == [256] * 16
    for name, value in [("x", 20), ("y", 1.5**20)]:
        assert sum(min(file[name]) <= value <= max(file[name]) for file in files) == 4


def test_shard_weights_are_balanced_within_a_single_cell(spark):
    df = spark.range(600).selectExpr(
        "'hot' AS source",
        "nullif(id % 50, 0) AS bytes",
        "map(id, 1) AS m",
        "-1 AS shard",
    )
    plan = records(
        assign_shards(
            with_conflicting_columns(df), ["source"], 5, weight="bytes", bits=2
        )
    )
    totals = {
        shard: sum(row["bytes"] or 0 for row in shard_rows)
        for shard, shard_rows in group_rows(plan, "shard").items()
    }
    assert sorted(totals) == list(range(5)) and all(
        abs(total - 14_700 / 5) <= 49 for total in totals.values()
    )
    assert all(
        row[name] == f"own {name}" for row in plan for name in CONFLICTING_COLUMN_NAMES
    )
    assert_contiguous_slots(plan)


def test_rejects_curve_index_wider_than_63_bits(spark):
    with pytest.raises(ValueError, match="63 bits"):
        assign_shards(spark.range(1), ["id"] * 4, 2, bits=16)


@pytest.mark.parametrize("weight", [None, "bytes"])
def test_identical_rows_are_numbered_across_partitions(spark, many_tasks, weight):
    df = spark.range(6000).selectExpr(
        "bigint(NULL) AS doc_id", "'hot' AS source", "5 AS bytes"
    )
    plan = records(
        assign_shards(df, ["source"], 2, weight, bits=2).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(row["shard"] for row in plan) == {0: 3000, 1: 3000}
    assert max(Counter(row["task"] for row in plan).values()) < 2000
    assert_contiguous_slots(plan)
