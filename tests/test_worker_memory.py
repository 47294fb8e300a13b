"""Tests that Python workers receive small Arrow batches in any session. All pages and texts are synthetic."""

import pyarrow.parquet as pq
import pytest

from terroir.operators.models import CallPolicy, run_inference
from terroir.plans.communes import queries as communes
from terroir.plans.listings import queries as listings
from terroir.sources import pages
from terroir.streaming import queries as streaming
from tests.html_samples import card, page
from tests.models import make_constant_model
from tests.support import make_arrow_table, make_stored_object, collect_sorted_tuples

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PRICES = range(100_000, 100_120)
PADDING = f"<!--{'x' * 100_000}-->"
# Allow headroom because a batch includes the row that pushes it over the size limit.
SMALL_BATCH_BYTES = 4 * 2**20 + 2 * len(PADDING)


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's default Arrow batch size limit, simulating a caller-provided session."""
    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    return session


@pytest.fixture
def crawl_dir(spark, tmp_path_factory, monkeypatch) -> str:
    """Write tables with 12 MB of result pages and return their directory.

    Repartitioning is disabled so the pages stay in their scan task, as they do in a large crawl.
    """
    monkeypatch.setattr(pages, "spread", lambda df: df)
    tables = {
        "saved_pages": [
            make_stored_object(
                f"01004_Val_page{n}_1.html", page(PADDING, card(f"{n} €"))
            )
            for n in PRICES
        ],
        "maillage": [
            {
                "id": "840101004",
                "code": "01004",
                "niveau": "commune",
                "libelle": "Beaupré",
            }
        ],
        "proprietes": [],
        "review_store": [],
    }
    data_dir = tmp_path_factory.mktemp("crawl")
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def largest_batch(spark, tmp_path_factory, monkeypatch):
    """Return a callable that reports the size in bytes of the largest Arrow batch received by a Python worker."""
    sizes_dir = tmp_path_factory.mktemp("batches")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        (sizes_dir / str(batch.nbytes)).touch()
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return lambda: max(int(marker_file.name) for marker_file in sizes_dir.iterdir())


def test_streaming_ingest_parses_pages_in_small_batches(
    plain_session, crawl_dir, largest_batch
):
    assert collect_sorted_tuples(
        streaming.stream_listing_ingest(plain_session, crawl_dir), "prix"
    ) == [(n,) for n in PRICES]
    assert largest_batch() < SMALL_BATCH_BYTES


def test_respects_explicit_session_batch_size_limit(
    plain_session, crawl_dir, largest_batch
):
    plain_session.conf.set(MAX_BATCH_BYTES_KEY, "8m")
    assert collect_sorted_tuples(
        listings.listing_extract(plain_session, crawl_dir), "prix"
    ) == [(n,) for n in PRICES]
    assert (
        plain_session.conf.get(MAX_BATCH_BYTES_KEY) == "8m"
        and largest_batch() > SMALL_BATCH_BYTES
    )


def test_site_refresh_parses_pages_in_small_batches(
    plain_session, crawl_dir, largest_batch
):
    changes_df = communes.site_refresh(plain_session, crawl_dir).filter(
        "part = 'listings'"
    )
    assert collect_sorted_tuples(changes_df, "code", "old_value", "new_value") == [
        ("01004", "0", str(len(PRICES)))
    ]
    assert largest_batch() < SMALL_BATCH_BYTES


def test_inference_processes_texts_in_small_batches(plain_session, largest_batch):
    texts_df = plain_session.range(3_000).selectExpr(
        "id", "repeat('calme ', 600) AS text"
    )
    replies_df = run_inference(
        texts_df,
        "text",
        ["id"],
        make_constant_model("positive"),
        policy=CallPolicy(concurrency=1),
    )
    assert collect_sorted_tuples(replies_df, "id", "reply") == [
        (n, "positive") for n in range(3_000)
    ]
    assert largest_batch() < SMALL_BATCH_BYTES


def test_listing_ingest_parses_pages_in_small_batches(
    plain_session, crawl_dir, largest_batch
):
    assert collect_sorted_tuples(
        listings.listing_ingest(plain_session, crawl_dir), "prix"
    ) == [(n,) for n in PRICES]
    assert largest_batch() < SMALL_BATCH_BYTES


def test_listing_withdrawals_parses_pages_in_small_batches(
    plain_session, crawl_dir, largest_batch
):
    assert collect_sorted_tuples(
        listings.listing_withdrawals(plain_session, crawl_dir), "status"
    ) == [("active",)] * len(PRICES)
    assert largest_batch() < SMALL_BATCH_BYTES


def test_listing_load_validation_parses_pages_in_small_batches(
    plain_session, crawl_dir, largest_batch
):
    violations_df = listings.listing_load_validation(plain_session, crawl_dir)
    assert collect_sorted_tuples(violations_df, "rule") == [("city_mismatch",)] * len(
        PRICES
    )
    assert largest_batch() < SMALL_BATCH_BYTES


def test_listing_dedupe_parses_pages_in_small_batches(
    plain_session, crawl_dir, largest_batch
):
    assert collect_sorted_tuples(
        listings.listing_dedupe(plain_session, crawl_dir), "prix", "cards"
    ) == [(n, 1) for n in PRICES]
    assert largest_batch() < SMALL_BATCH_BYTES
