"""A multiple-instance quality classifier that learns passage importance from document-level labels.

A document is a bag of passages. These are combined by attention pooling rather than mean pooling, so a good opening
does not mask low-quality content later on. The model has a fixed size and scores all texts map-side.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.llm.attention import GatedAttention
from terroir.llm.corpus import document_key, null_as_empty
from terroir.llm.passages import extract_passage_features
from terroir.llm.words import sizes_to_offsets, iter_batch_slices
from terroir.operators.evaluation import spread

log = logging.getLogger(__name__)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 32 * 2**20,
    oversized_ratio: float = 1 / 64,
) -> GatedAttention | None:
    """Train on the `docs` whose id has a `quality` of 0 or 1 in `labels`, using only text features.

    The model is fitted on a hash-based sample of whole documents, limited to `max_documents` and to `max_bytes` of
    text in total. Texts larger than `oversized_ratio * max_bytes` are sampled last, so that a few cannot exhaust the
    budget; a ratio of 1 disables this. Null ids and labels are ignored, conflicting labels are averaged, and
    duplicate rows count once. Other columns are ignored. If the sample is empty, logs a warning and returns None.
    """
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    texts = docs.select("doc_id", document_key(), null_as_empty("text").alias("text"))
    sizes = texts.select("doc_id", "document", F.octet_length("text").alias("bytes"))
    candidates = (
        sizes.filter(F.col("bytes") <= max_bytes).join(targets, "doc_id").distinct()
    )
    is_oversized = F.col("bytes") > oversized_ratio * max_bytes
    sample = (
        candidates.orderBy(is_oversized, F.xxhash64("document"), "document")
        .limit(max_documents)
        .toArrow()
    )
    sample = sample.filter(
        np.cumsum(sample["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    if not len(sample):
        log.warning(
            "no document has a usable quality label, so there is no model and no text will be rejected"
        )
        return None

    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"document": sample["document"], "draw": range(len(sample))})
    )
    sample_texts = (
        texts.join(F.broadcast(sample_keys), "document")
        .select("draw", "text")
        .distinct()
        .toArrow()
    )
    feature_batches = list(
        _extract_feature_batches(sample_texts.sort_by("draw")["text"].combine_chunks())
    )
    features, counts = (np.concatenate(arrays) for arrays in zip(*feature_batches))
    return GatedAttention.fit(features, counts, sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: GatedAttention | None) -> DataFrame:
    """Score the full text of each document.

    Returns one row per input row: a `row` struct with the original columns, the `score` from 0 to 1, and the
    `attention` weight of each passage. Null texts are scored as empty, and identical texts get the same score. If
    `model` is None there is no basis for rejecting a text, so every text scores 1. Empty input returns no rows.
    """
    scored = spread(docs).select(
        F.struct("*").alias("row"), _score_column(model).alias("assessment")
    )
    return scored.select("row", "assessment.*")


def drop_low_quality(
    docs: DataFrame, model: GatedAttention | None, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score at least `threshold`, with all their columns."""
    return (
        score_quality(docs, model).filter(F.col("score") >= threshold).select("row.*")
    )


def _score_column(model: GatedAttention | None) -> Column:
    if model is None:
        return F.struct(
            F.lit(1.0).alias("score"), F.array().cast("array<float>").alias("attention")
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            (*model.predict(features, counts), counts)
            for features, counts in _extract_feature_batches(texts)
        ]
        scores, attention, counts = (
            np.concatenate(arrays) for arrays in zip(*predictions)
        )
        attention_by_text = pa.ListArray.from_arrays(
            sizes_to_offsets(counts), attention.astype(np.float32)
        )
        # Round the scores because floating-point error in a matrix product depends on the other rows in the batch.
        return pa.StructArray.from_arrays(
            [pa.array(scores.round(9)), attention_by_text], ["score", "attention"]
        )

    return F.arrow_udf(score_batch, "score double, attention array<float>")("text")


def _extract_feature_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        extract_passage_features(texts[rows])
        for rows in iter_batch_slices(texts, 2**20)
    )
