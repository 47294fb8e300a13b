"""Streaming ingestion of listings and reviews from crawled pages, and sentiment scoring of incoming reviews."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.text import STOP_WORDS
from terroir.operators.models import DEFAULT_POLICY, CallPolicy, Model
from terroir.plans.listings.loading import load_listings
from terroir.plans.reviews.sentiment import (
    MODEL_INPUT_LIMIT,
    request_labels,
    is_pending,
    model_input,
)
from terroir.plans.reviews.store import (
    CURRENT_INDEX,
    DOCUMENT_KEY,
    RECENCY_COLUMNS,
    build_latest_documents,
    tokenised_reviews,
)
from terroir.sources.appendable import AppendableTable, ParquetTable
from terroir.sources.versioned import VersionedTable
from terroir.streaming.runner import StreamRun
from terroir.workspace import materialize, materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)

_MODEL_CALLS_SCHEMA = (
    "idx string, comment_id string, sentiment string, chars_sent int, error string"
)


def load_listing_stream(
    objects: DataFrame, table: AppendableTable, quarantine_path: str, run: StreamRun
) -> None:
    """Load listings from each micro-batch of pages. Existing listings are skipped, so replays add no duplicates."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_listings(batch_df, table, quarantine_path, datetime.now(UTC))

    run.until_done(objects.sparkSession, objects.writeStream.foreachBatch(load_batch))


@scratch_scope()
def merge_newer_reviews(
    objects: DataFrame,
    store: VersionedTable,
    index: str = CURRENT_INDEX,
    stop_words: Sequence[str] = STOP_WORDS,
) -> int:
    """Upsert reviews from the given pages that are new or newer than their stored version, and return the count.

    Stored documents with no source page (null `saved_at`) are treated as older than any page.
    """
    incoming = materialize(
        build_latest_documents(tokenised_reviews(objects, stop_words), index)
    )
    recency = F.struct(*RECENCY_COLUMNS)
    existing = store.read().filter(
        (F.col("idx") == index) & F.col("saved_at").isNotNull()
    )
    # Semi-join on the batch's IDs first so a small batch can be broadcast and the store scanned without a shuffle.
    matched = existing.join(incoming, "comment_id", "left_semi").select(
        "comment_id", recency.alias("stored")
    )
    joined = incoming.join(matched, "comment_id", "left")
    updates = joined.filter(
        F.col("stored").isNull() | (recency > F.col("stored"))
    ).drop("stored")
    updates, metrics = materialize_with_metrics(updates, reviews=F.count("*"))
    if metrics["reviews"]:
        store.upsert(updates)
    return metrics["reviews"]


def load_review_stream(
    objects: DataFrame,
    store: VersionedTable,
    run: StreamRun,
    index: str = CURRENT_INDEX,
    stop_words: Sequence[str] = STOP_WORDS,
) -> None:
    """Merge each micro-batch of review pages into an index. An older page never overwrites a newer one."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.info(
            "batch %d: %d reviews written",
            batch_id,
            merge_newer_reviews(batch_df, store, index, stop_words),
        )

    run.until_done(objects.sparkSession, objects.writeStream.foreachBatch(merge_batch))


def score_review_stream(
    documents: DataFrame,
    path: str,
    model: Model,
    run: StreamRun,
    policy: CallPolicy = DEFAULT_POLICY,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> None:
    """Score each pending document with `model` and append the label or error to the table at `path`."""
    pending = documents.filter(is_pending()).withColumn(
        "chars_sent", F.length(model_input(input_limit))
    )
    results = request_labels(
        pending, [*DOCUMENT_KEY, "chars_sent"], model, policy, input_limit
    )
    results = results.observe(
        "model_calls", F.count("*").alias("asked"), F.count("error").alias("failed")
    )
    run.until_done(
        documents.sparkSession,
        results.writeStream.format("parquet").option("path", path),
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the sentiment labels written by `score_review_stream`."""
    return (
        ParquetTable(spark, path, _MODEL_CALLS_SCHEMA)
        .read()
        .filter(F.col("error").isNull())
        .drop("error")
    )


def read_failed_calls(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents that `score_review_stream` failed to score, each with its `error`."""
    return (
        ParquetTable(spark, path, _MODEL_CALLS_SCHEMA)
        .read()
        .filter(F.col("error").isNotNull())
        .drop("sentiment")
    )
