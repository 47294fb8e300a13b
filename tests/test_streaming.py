"""Tests that streaming results match batch results despite out-of-order files, restarts and replayed batches."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from terroir.sources.tables import stream_table
from terroir.streaming import loads, queries, sql, totals
from terroir.streaming.runner import StreamRun
from tests import brute_force
from tests.models import make_flaky_model
from tests.support import (
    FIXED_TIMESTAMP,
    assert_same_rows,
    make_dataframe,
    records,
    run_duckdb,
    make_stored_object,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table through a query with a restart and a replayed micro-batch.

    Rows are split randomly across three files, and the last file is backdated by over a year.
    """
    monkeypatch.setattr(
        queries, "stream_table", partial(stream_table, files_per_batch=1)
    )

    def run(query, table_name: str):
        source_dir = tmp_path / "data" / f"{table_name}.parquet"
        output_dir = tmp_path / "output"
        source_dir.mkdir(parents=True)
        for table_path in Path(odd_dir).iterdir():
            if table_path.name != source_dir.name:
                (source_dir.parent / table_path.name).symlink_to(table_path)
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        row_order = random.Random(1).sample(range(len(table)), len(table))

        for part in range(3):
            pq.write_table(
                table.take(row_order[part::3]), source_dir / f"part-{part}.parquet"
            )
            if part == 2:
                os.utime(
                    source_dir / "part-2.parquet",
                    (0, time.time() - timedelta(days=400).total_seconds()),
                )
            if part == 1:
                query(spark, str(source_dir.parent), str(output_dir))
                # Simulate a crash after the second micro-batch is written but before it is committed.
                for name in ("1", ".1.crc", "1.crc"):
                    (output_dir / "progress" / "commits" / name).unlink(
                        missing_ok=name != "1"
                    )
        return query(spark, str(source_dir.parent), str(output_dir))

    return run


@pytest.mark.parametrize(
    ("query", "streamed", "statement"),
    [
        (
            queries.stream_monthly_sales,
            "valeurs_foncieres",
            sql.STREAM_MONTHLY_SALES_SQL,
        ),
        (
            queries.stream_new_listing_windows,
            "proprietes",
            sql.STREAM_NEW_LISTING_WINDOWS_SQL,
        ),
        (queries.stream_top_terms, "review_store", sql.STREAM_TOP_TERMS_SQL),
        (
            queries.stream_sentiment_scoring,
            "review_store",
            sql.STREAM_SENTIMENT_SCORING_SQL,
        ),
        (queries.stream_crawl_visits, "saved_pages", sql.STREAM_CRAWL_VISITS_SQL),
    ],
    ids=["sales", "windows", "terms", "scores", "visits"],
)
def test_streaming_results_match_batch_after_restart(
    deliver, odd_dir, query, streamed, statement
):
    assert_same_rows(deliver(query, streamed), run_duckdb(odd_dir, statement))


def test_listings_are_appended_exactly_once(deliver, odd_dir):
    objects = read_table_rows(odd_dir, "saved_pages")
    appended = records(deliver(queries.stream_listing_ingest, "saved_pages"))
    identity_columns = [
        "annonce_id",
        "prix",
        "surface",
        "ville",
        "code_commune",
        "prix_m2",
    ]
    expected = brute_force.new_listings(objects, read_table_rows(odd_dir, "proprietes"))
    assert_same_rows(
        brute_force.only(appended, identity_columns),
        brute_force.only(expected, identity_columns),
    )

    source_cards = [
        brute_force.drop_keys(card, "card_no", "saved_at")
        for card in brute_force.cards(objects)
    ]
    assert all(
        brute_force.drop_keys(row, "annonce_id", "prix_m2") in source_cards
        for row in appended
    )


def test_review_upsert_keeps_latest_page_regardless_of_arrival_order(deliver, odd_dir):
    result = deliver(queries.stream_review_upsert, "saved_pages")
    expected = brute_force.expected_store_after_load(
        read_table_rows(odd_dir, "saved_pages"),
        read_table_rows(odd_dir, "review_store"),
    )
    assert_same_rows(
        result,
        brute_force.only(
            [row for row in expected if row["idx"] == "city-comments-v2"],
            result.columns,
        ),
    )


def test_late_arriving_object_merges_two_visit_sessions(spark, tmp_path):
    def append_and_collect_visits(*minutes: int) -> list[tuple]:
        objects = [
            make_stored_object(
                f"01004_{n}.html", "", saved_at=FIXED_TIMESTAMP + timedelta(minutes=n)
            )
            for n in minutes
        ]
        make_dataframe(spark, "saved_pages", objects).write.mode("append").parquet(
            f"{tmp_path}/saved_pages.parquet"
        )
        return collect_sorted_tuples(
            queries.stream_crawl_visits(spark, str(tmp_path), f"{tmp_path}/output"),
            "objects",
        )

    assert append_and_collect_visits(0, 60) == [(1,), (1,)]
    assert append_and_collect_visits(30) == [(3,)]


def test_stream_with_trigger_interval_runs_until_stopped_and_uses_rocksdb(
    spark, odd_dir, tmp_path
):
    run = StreamRun(f"{tmp_path}/progress", every="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.top_terms,
            stream_table(spark, odd_dir, "review_store"),
            f"{tmp_path}/terms",
            run,
        )
        while not (future.done() or (tmp_path / "progress" / "commits" / "0").exists()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.stop()
    assert_same_rows(future.result(), run_duckdb(odd_dir, sql.STREAM_TOP_TERMS_SQL))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_failed_model_calls_are_reported_and_left_unscored(spark, tmp_path, caplog):
    # Both reviews are synthetic.
    documents = [
        {"idx": "a", "comment_id": "1", "text_fr": "calme"},
        {"idx": "a", "comment_id": "2", "text_fr": "panne"},
    ]
    make_dataframe(spark, "review_store", documents).write.parquet(
        f"{tmp_path}/review_store.parquet"
    )
    scores = queries.stream_sentiment_scoring(
        spark, str(tmp_path), f"{tmp_path}/output", make_flaky_model("Positive")
    )
    assert collect_sorted_tuples(scores) == [("a", "1", "positive", 5)]
    assert collect_sorted_tuples(
        loads.read_failed_calls(spark, f"{tmp_path}/output/scores"), "comment_id"
    ) == [("2",)]
    assert "1 reviews have no score" in caplog.text
