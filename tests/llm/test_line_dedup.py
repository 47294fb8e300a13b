"""Tests for line deduplication and its LSM-style line index."""

import pytest
from pyspark.errors import AnalysisException

from terroir.llm import line_index
from terroir.llm.line_dedup import drop_duplicate_lines
from terroir.llm.line_index import LineIndex
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    make_dataframe,
    records,
    get_shuffled_columns,
    collect_sorted_tuples,
)

LINE, SHORT = "é" * 10 + "shared one", "é" * 19


def make_line_occurrences(spark, rows):
    return make_dataframe(spark, "line_hash binary, doc_id bigint", rows)


@pytest.mark.parametrize("batches", [1, 3])
def test_drops_only_long_lines_shared_by_three_documents(spark, batches):
    two_doc_line = "in just two documents, but often"
    rows = [
        (
            1,
            f"{LINE}\n{SHORT}\n{two_doc_line}\n {LINE[:10]}SHARED ONE\r\n{two_doc_line}",
        ),
        *[(2, f"{SHORT}\n{two_doc_line}\n{LINE.upper()}\n")] * 2,
        (None, LINE),
        (3, f"{LINE}\n{SHORT}\n{LINE}"),
        (4, None),
    ]
    deduped_df = drop_duplicate_lines(
        with_conflicting_columns(documents(spark, rows)), batches=batches
    )
    assert collect_sorted_tuples(
        deduped_df, "row.doc_id", "kept_text", "n_lines", "n_dropped"
    ) == [
        (None, "", 1, 1),
        (1, f"{SHORT}\n{two_doc_line}\n{two_doc_line}", 5, 2),
        *[(2, rows[1][1], 4, 0)] * 2,
        (3, rows[4][1], 3, 0),
        (4, "", 1, 0),
    ]
    assert all(
        record["row"][name] == f"own {name}"
        for record in records(deduped_df)
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_incremental_dedup_counts_documents_from_earlier_deliveries(spark, tmp_path):
    def ingest(*doc_ids):
        docs = documents(spark, [(doc_id, LINE) for doc_id in doc_ids])
        deduped_df = drop_duplicate_lines(
            docs, batches=1, index=LineIndex(spark, str(tmp_path / "l'index 1"))
        )
        return collect_sorted_tuples(deduped_df, "row.doc_id", "n_dropped")

    assert ingest(1, 2) == [(1, 0), (2, 0)]
    assert ingest(9) == [(9, 1)]


def test_reprocessing_a_delivery_is_idempotent(spark, tmp_path):
    docs = documents(spark, [(1, LINE), (2, LINE)])
    for delivery_df in (docs, docs.repartition(3)):
        deduped_df = drop_duplicate_lines(
            delivery_df, batches=1, index=LineIndex(spark, str(tmp_path))
        )
        assert collect_sorted_tuples(deduped_df, "row.doc_id", "n_dropped") == [
            (1, 0),
            (2, 0),
        ]


def test_partially_failed_delivery_leaves_index_unchanged(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fan_in=2, buckets=2)
    first, second, third = (
        make_line_occurrences(spark, [(b"a", doc_id)]) for doc_id in (1, 2, 3)
    )
    index.add(first)
    with pytest.raises(AnalysisException):
        index.add(second, third.drop("doc_id"), delivery="2025/05-01: noon")
    assert (
        collect_sorted_tuples(index.entries())
        == collect_sorted_tuples(LineIndex(spark, str(tmp_path)).entries())
        == [(b"a", 1, 1)]
    )
    for _ in range(2):
        index.add(second, third, delivery="2025/05-01: noon")
    assert collect_sorted_tuples(LineIndex(spark, str(tmp_path)).entries()) == [
        (b"a", 3, 1)
    ]


def test_compacts_full_levels_and_ignores_incomplete_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fan_in=2, buckets=3)
    levels = []
    for batch in range(5):
        index.add(
            make_line_occurrences(
                spark,
                [
                    (b"all", batch),
                    (b"all", batch),
                    (b"all", -1 - batch),
                    (bytes([batch]), batch),
                ],
            )
        )
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]

    (tmp_path / "batches-000005-000005-level-0-buckets-3-stopped").mkdir()
    reopened = LineIndex(spark, str(tmp_path))
    assert reopened.runs == index.runs
    assert collect_sorted_tuples(reopened.entries()) == [
        *((bytes([batch]), 1, batch) for batch in range(5)),
        (b"all", 10, 0),
    ]
    assert spark.catalog.listTables() == []


def test_sort_merge_join_does_not_shuffle_bucketed_run(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=3)
    index.add(make_line_occurrences(spark, [(b"a", 1)]))
    batch_df = make_line_occurrences(spark, [(b"a", 2), (b"b", 2)]).repartition(
        3, "line_hash"
    )
    unmatched_df = batch_df.join(
        index._read(index.runs[0]).hint("merge"), "line_hash", "left_anti"
    )
    plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_lookup_without_broadcast_shuffles_only_matching_entries(
    spark, tmp_path, settings, materialized
):
    index = LineIndex(spark, str(tmp_path), buckets=3)
    index.add(
        *(
            make_line_occurrences(
                spark, [(bytes([line]), batch) for line in range(200)]
            )
            for batch in (2, 1)
        )
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialized_dfs = materialized(line_index)
    entries_df = index.entries(
        make_line_occurrences(spark, [(b"a", 5), (b"a", 6), (b"unknown", 5)])
    )
    assert collect_sorted_tuples(entries_df) == [(b"a", 2, 2)]
    assert [(get_shuffled_columns(df), df.count()) for df in materialized_dfs] == [
        ({"line_hash"}, 2)
    ]
