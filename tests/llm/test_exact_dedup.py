"""Tests for sort-based exact deduplication."""

import hashlib

import pytest
from pyspark.sql import functions as F

from terroir.llm import exact_dedup
from terroir.llm.corpus import ASCII_WHITESPACE
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_smallest_id_unless_prefer_longest_is_set(spark):
    docs = with_conflicting_columns(
        documents(spark, [(3, "a  b"), (2, "a\t\nb"), (1, "ab"), (4, "aB"), (5, "a b")])
    )
    singletons = [(4, 4, 1, True), (5, 5, 1, True)]
    assert collect_sorted_tuples(
        exact_dedup.group_exact_duplicates(docs), *RESULT_COLUMNS
    ) == [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False), *singletons]
    longest_df = exact_dedup.group_exact_duplicates(docs, prefer_longest=True)
    assert collect_sorted_tuples(longest_df, *RESULT_COLUMNS) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        *singletons,
    ]


def test_handles_nulls_and_duplicate_rows(spark):
    groups = exact_dedup.group_exact_duplicates(
        documents(spark, [(None, " "), (7, None), (7, None), (8, "")])
    )
    assert collect_sorted_tuples(groups, *RESULT_COLUMNS) == [
        (None, 7, 4, False),
        (7, 7, 4, False),
        (7, 7, 4, True),
        (8, 7, 4, False),
    ]
    assert set(collect_sorted_tuples(groups, "text_sha256")) == {
        (hashlib.sha256().hexdigest(),)
    }


def test_skewed_group_stays_intact_across_range_partitions(spark):
    # All texts share a prefix longer than the one stored in a range boundary.
    suffix = F.when(F.col("id") % 3 == 1, -1).otherwise(F.floor(F.col("id") / 3))
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("x" * 100), suffix).alias("text")
    )
    max_range_size = (
        exact_dedup._assign_ranges(docs, ASCII_WHITESPACE, False)
        .groupBy("range")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_range_size < 800
    keep_ids = {i: 1 if i % 3 == 1 else i - i % 3 for i in range(6000)}
    expected = [
        (i, keep_ids[i], 2000 if i % 3 == 1 else 2, i == keep_ids[i])
        for i in range(6000)
    ]
    assert (
        collect_sorted_tuples(exact_dedup.group_exact_duplicates(docs), *RESULT_COLUMNS)
        == expected
    )


def test_identical_rows_span_range_partitions_and_one_is_kept(spark):
    docs = spark.range(4000, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", "'same' AS text"
    )
    assert (
        exact_dedup._assign_ranges(docs, ASCII_WHITESPACE, False)
        .select("range")
        .distinct()
        .count()
        == 8
    )
    assert collect_sorted_tuples(
        exact_dedup.group_exact_duplicates(docs).groupBy("group_size", "kept").count()
    ) == [(4000, False, 3999), (4000, True, 1)]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0).cast("long"))
    docs = documents(spark, [(i, "x" * 100 + str(i % 4)) for i in range(40)])
    assert collect_sorted_tuples(
        exact_dedup.group_exact_duplicates(docs), *RESULT_COLUMNS
    ) == [(i, i % 4, 10, i < 4) for i in range(40)]


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_DOCUMENTS, (30, "a b"), (30, "a  b")], []],
    ids=["odd", "empty"],
)
def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark, rows):
    representatives = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        representatives.setdefault(
            b"".join((text or "").encode().split()), (doc_id, text)
        )
    docs, expected = (
        with_conflicting_columns(documents(spark, data))
        for data in (rows, representatives.values())
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs, prefer_longest=True)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted_tuples(
        deduped_df
    ) == collect_sorted_tuples(expected)
