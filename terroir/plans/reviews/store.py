"""Review store operations: load saved pages, filter by index, and consolidate indices."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.text import STOP_WORDS, matches_wildcard, tokens
from terroir.operators.ordering import first_per_group
from terroir.plans.reviews.extraction import extract_reviews
from terroir.plans.reviews.terms import get_top_tokens
from terroir.sources.pages import REVIEW_BUCKET, extract_and_materialize
from terroir.sources.tables import SCHEMAS
from terroir.sources.versioned import VersionedTable
from terroir.workspace import scratch_scope

log = logging.getLogger(__name__)

DOCUMENT_KEY = ["idx", "comment_id"]
CURRENT_INDEX = "city-comments-v2"
ALL_INDICES = "city-comments-*"

# Sort key for deduplicating reviews: the record with the highest values is the latest.
RECENCY_COLUMNS = ["saved_at", "source", "review_no"]


@dataclass(frozen=True)
class ReviewLoadReport:
    """Metrics for one review load."""

    unreadable_objects: int
    reviews_extracted: int = 0
    top_tokens: tuple[tuple[str, int], ...] = ()


def open_store(
    spark: SparkSession, root: str, documents: DataFrame | None = None
) -> VersionedTable:
    """Open the store at `root`, partitioned by index and seeded with `documents` if given."""
    return VersionedTable(
        spark,
        root,
        SCHEMAS["review_store"],
        DOCUMENT_KEY,
        partition_by=["idx"],
        seed=documents,
    )


def filter_by_index_pattern(
    documents: DataFrame, pattern: str = ALL_INDICES
) -> DataFrame:
    """Return the documents whose index name matches `pattern`, which may contain `*` wildcards."""
    return documents.filter(matches_wildcard("idx", pattern))


def deduplicate_by_latest_index(documents: DataFrame) -> DataFrame:
    """Deduplicate by `comment_id`, keeping the document from the latest index (highest `idx`)."""
    return first_per_group(documents, ["comment_id"], [F.desc("idx")])


def tokenised_reviews(
    objects: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Extract all reviews from the saved pages and add a `tokens` column."""
    return extract_reviews(objects).withColumn("tokens", tokens("text_fr", stop_words))


def build_latest_documents(reviews: DataFrame, index: str) -> DataFrame:
    """Return the latest extracted record for each review, with `idx` set to `index`."""
    return first_per_group(
        reviews, ["comment_id"], [F.desc(name) for name in RECENCY_COLUMNS]
    ).withColumn("idx", F.lit(index))


@scratch_scope()
def load_reviews(
    objects: DataFrame,
    store: VersionedTable,
    index: str = CURRENT_INDEX,
    stop_words: Sequence[str] = STOP_WORDS,
) -> ReviewLoadReport:
    """Upsert the reviews from the saved pages into one index of the store.

    Each review fully replaces any document with the same id in that index, resetting it to pending. Other documents
    are unchanged. Nothing is written if there are no pages, and an interrupted run leaves the store unchanged.
    """
    extract = partial(tokenised_reviews, stop_words=stop_words)
    reviews, metrics = extract_and_materialize(
        objects, REVIEW_BUCKET, extract, reviews=F.count("*")
    )
    if reviews is None:
        return ReviewLoadReport(metrics["unreadable"])

    store.upsert(build_latest_documents(reviews, index))
    top_tokens = tuple(
        (row.token, row.occurrences)
        for row in sorted(get_top_tokens(reviews, "tokens").collect())
    )
    report = ReviewLoadReport(metrics["unreadable"], metrics["reviews"], top_tokens)
    log.info("%s", report)
    return report


def consolidate_indices(documents: DataFrame) -> DataFrame:
    """Return one document per id from its latest index, with the latest non-null sentiment across indices."""
    value_columns = [
        name for name in documents.columns if name not in (*DOCUMENT_KEY, "sentiment")
    ]
    labelled_index = F.when(F.col("sentiment").isNotNull(), F.col("idx"))
    merged = documents.groupBy("comment_id").agg(
        F.max("idx").alias("from_idx"),
        F.count("*").alias("copies"),
        F.max_by(F.struct(*value_columns), "idx").alias("latest"),
        F.max_by("sentiment", labelled_index).alias("sentiment"),
        F.max(labelled_index).alias("sentiment_idx"),
    )
    return merged.select(
        "comment_id", "from_idx", "copies", "latest.*", "sentiment", "sentiment_idx"
    )
