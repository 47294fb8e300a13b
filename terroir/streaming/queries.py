"""Streaming jobs over a data directory.

Each job reads a table as a file stream, processes all available input and returns the cumulative result. Results and
checkpoints are stored under `output`; rerun with the same directory to process only new files.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.text import STOP_WORDS
from terroir.operators.models import Model
from terroir.plans.listings.loading import open_listings_table
from terroir.plans.reviews import keyword_models
from terroir.plans.reviews.sentiment import MODEL_INPUT_LIMIT
from terroir.plans.reviews.store import (
    CURRENT_INDEX,
    filter_by_index_pattern,
    open_store,
)
from terroir.sources.tables import read_table, stream_table
from terroir.streaming import loads, totals
from terroir.streaming.runner import StreamRun
from terroir.workspace import unique_folder

log = logging.getLogger(__name__)


def _create_stream_run(
    spark: SparkSession, output: str | None
) -> tuple[str, StreamRun]:
    output = output or unique_folder(spark, "stream")
    return output, StreamRun(f"{output}/progress")


def stream_listing_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest listings from incoming result pages into a copy of the listings table and return the inserted rows."""
    output, run = _create_stream_run(spark, output)
    existing = read_table(spark, data_dir, "proprietes")
    table = open_listings_table(spark, f"{output}/listings", copy_of=existing)
    loads.load_listing_stream(
        stream_table(spark, data_dir, "saved_pages"), table, f"{output}/quarantine", run
    )
    inserted = table.read().join(existing, "annonce_id", "left_anti")
    id_dependent_cols = ["prix", "surface", "ville", "code_commune", "prix_m2"]
    return inserted.select(
        "annonce_id", *id_dependent_cols, "titre", "pieces", "taille_terrain", "source"
    )


def stream_review_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Upsert reviews from incoming pages into a copy of the current review index."""
    output, run = _create_stream_run(spark, output)
    store = open_store(
        spark,
        f"{output}/store",
        filter_by_index_pattern(
            read_table(spark, data_dir, "review_store"), CURRENT_INDEX
        ),
    )
    loads.load_review_stream(
        stream_table(spark, data_dir, "saved_pages"), store, run, stop_words=stop_words
    )
    review_date = F.col("date").alias("review_date")
    return store.read().select(
        "comment_id",
        "source",
        "code_commune",
        review_date,
        "note_total",
        "text_fr",
        "likes",
        "dislikes",
        "sentiment",
    )


def stream_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = keyword_models.two_way_labeller,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> DataFrame:
    """Score pending reviews as they arrive, and append their labels to a score table."""
    output, run = _create_stream_run(spark, output)
    scores_path = f"{output}/scores"
    documents = stream_table(spark, data_dir, "review_store")
    loads.score_review_stream(
        documents, scores_path, model, run, input_limit=input_limit
    )
    if num_failed := loads.read_failed_calls(spark, scores_path).count():
        log.warning(
            "%d reviews have no score; their errors are in %s", num_failed, scores_path
        )
    return loads.read_scores(spark, scores_path)


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain monthly sales totals per commune from raw sales, handling late and duplicate records."""
    output, run = _create_stream_run(spark, output)
    return totals.maintain_monthly_sales(
        stream_table(spark, data_dir, "valeurs_foncieres"), f"{output}/totals", run
    )


def stream_new_listing_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track new listing counts and mean prices per departement over sliding seven-day windows."""
    output, run = _create_stream_run(spark, output)
    return totals.maintain_listing_windows(
        stream_table(spark, data_dir, "proprietes"), f"{output}/windows", run
    )


def stream_top_terms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Maintain the top five review terms per commune as reviews are indexed."""
    output, run = _create_stream_run(spark, output)
    documents = stream_table(spark, data_dir, "review_store")
    return totals.top_terms(documents, f"{output}/terms", run, stop_words=stop_words)


def stream_crawl_visits(
    spark: SparkSession, data_dir: str, output: str | None = None, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize the listing crawler's saved objects into visits per city, showing which visits are missing pages."""
    output, run = _create_stream_run(spark, output)
    return totals.sessionize_crawl_visits(
        stream_table(spark, data_dir, "saved_pages"),
        f"{output}/slots",
        run,
        gap_minutes,
    )
