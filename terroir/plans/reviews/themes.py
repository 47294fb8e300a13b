"""Topic modelling of resident reviews with probabilistic latent semantic analysis (PLSA; Hofmann, 1999).

A topic is a distribution over words, and a review is a mixture of topics. Feature hashing maps words to a fixed number
of buckets, which bounds the model size without dropping rare words. Each expectation-maximisation (EM) iteration
scans all reviews.

Much of any review is generic opinion wording. A background topic, with the same large weight in every review, absorbs
those words and keeps them out of the other topics (Zhai, Velivelli and Yu, "A cross-collection mixture model for
comparative text mining", 2004).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.text import french_stop_words, tokens
from terroir.operators.evaluation import spread
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import top_per_group
from terroir.plans.reviews.store import deduplicate_by_latest_index
from terroir.workspace import materialize

BACKGROUND_SHARE = 0.7

# Matches a capitalised word that is not at the start of a sentence.
_PROPER_NAME = r"(?<=[\p{L},;] |['’-])\p{Lu}\p{M}*\p{Ll}[\p{L}\p{M}-]*"
_TERMS_PER_TOPIC = 6
_INFERENCE_ITERATIONS = 10
# Smoothing pseudo-counts for the review-topic and topic-word distributions.
_THEME_PRIOR, _WORD_PRIOR = 0.1, 0.01


@dataclass(frozen=True)
class TopicModel:
    """Expected word `counts` per topic, background included, for each of the sorted hash `buckets` in use."""

    buckets: np.ndarray
    counts: np.ndarray
    background: float

    def explain(self, reviews: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Infer per-review topic mixtures and per-token responsibilities (background first) from lists of buckets."""
        review_indices = reviews.value_parent_indices().to_numpy()
        counts = (
            self.counts[np.searchsorted(self.buckets, reviews.flatten())] + _WORD_PRIOR
        )
        likelihood = counts / (
            self.counts.sum(axis=0) + _WORD_PRIOR * len(self.buckets)
        )
        mixtures = _normalize_rows(np.ones((len(reviews), self.counts.shape[1] - 1)))
        for _ in range(_INFERENCE_ITERATIONS):
            with_background = np.insert(
                (1 - self.background) * mixtures, 0, self.background, axis=1
            )
            responsibilities = _normalize_rows(
                likelihood * with_background[review_indices]
            )
            mixtures = _normalize_rows(
                _sum_by_group(review_indices, responsibilities[:, 1:], len(reviews))
                + _THEME_PRIOR
            )
        return mixtures, responsibilities


def compute_topic_distribution(
    documents: DataFrame,
    model_folder: str,
    themes: int = 6,
    stop_words: Sequence[str] | None = None,
    skip_names: bool = True,
    background: float = BACKGROUND_SHARE,
    num_buckets: int = 2**18,
    num_iterations: int = 15,
    seed: int = 1,
) -> DataFrame:
    """Return one row per commune and topic, with the topic's mean `share` across the commune's `reviews`.

    `stop_words` defaults to the full French list; `skip_names` also removes the names of places and people.
    `background` is the expected fraction of the remaining words that belong to no specific topic. A commune's shares
    sum to one, and `topic_terms` labels each topic with its most representative words. Reviews stored in several
    indices are deduplicated, and a review with no tokens gets a uniform distribution.

    The model is saved to `model_folder` as each `word` with its `bucket` and its `occurrences` per `topic`. The
    background is topic 0.
    """
    if not 0 <= background < 1:
        raise ValueError(
            f"the background's share is from 0 to under 1, got {background}"
        )
    stop_words = french_stop_words() if stop_words is None else stop_words
    text = (
        F.regexp_replace("text_fr", _PROPER_NAME, "")
        if skip_names
        else F.col("text_fr")
    )
    tokenized = spread(deduplicate_by_latest_index(documents)).select(
        "code_commune", tokens(text, stop_words).alias("words")
    )
    reviews = materialize(
        tokenized.withColumn(
            "buckets",
            F.transform("words", lambda word: _hash_bucket(word, num_buckets)),
        )
    )
    vocabulary = (
        reviews.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    vocabulary = materialize(
        vocabulary.withColumn("bucket", _hash_bucket(F.col("word"), num_buckets))
    )

    used_buckets, bucket_totals = (
        vocabulary.groupBy("bucket").sum("count").toArrow().sort_by("bucket").columns
    )
    initial_counts = np.random.default_rng(seed).uniform(
        0.5, 1.5, (len(used_buckets), themes)
    )
    model = TopicModel(
        used_buckets.to_numpy(),
        np.column_stack([bucket_totals, initial_counts]),
        background,
    )
    for _ in range(num_iterations if len(used_buckets) else 0):
        model = _run_em_iteration(model, reviews)
    topic_labels = _build_topic_labels(_save_model(model, vocabulary, model_folder))

    commune_reviews = reviews.select("code_commune", "buckets").dropna(
        subset=["code_commune"]
    )
    mixtures = _explode_topic_weights(
        _map_batches_with_model(
            commune_reviews, model, _infer_review_topics, "code_commune string"
        ),
        first=1,
    )
    shares = mixtures.groupBy("code_commune", "topic").agg(
        F.count("*").alias("reviews"), F.avg("weight").alias("share")
    )
    return join_lookup(shares, topic_labels, ["topic"], "left").select(
        "code_commune", "topic", "topic_terms", "reviews", "share"
    )


def _hash_bucket(word: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(num_buckets))


def _run_em_iteration(model: TopicModel, reviews: DataFrame) -> TopicModel:
    """Run one EM iteration over all reviews, collecting at most one row per bucket to the driver."""
    totals = (
        F.sum(F.col("weights")[topic]).alias(f"theme_{topic}")
        for topic in range(model.counts.shape[1])
    )
    expected = _map_batches_with_model(
        reviews.select("buckets"), model, _expected_counts, "bucket bigint"
    )
    buckets, *counts = (
        expected.groupBy("bucket").agg(*totals).toArrow().sort_by("bucket").columns
    )
    return replace(model, buckets=buckets.to_numpy(), counts=np.column_stack(counts))


def _map_batches_with_model(
    df: DataFrame, model: TopicModel, batch_fn: Callable, key_schema: str
) -> DataFrame:
    """Broadcast the model and map each Arrow batch to rows of a key and `weights`, one weight per topic."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.buckets, model.counts, model.background)
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch_fn(TopicModel(*broadcast_model.value), batch) for batch in batches
        )

    return df.mapInArrow(map_batches, f"{key_schema}, weights array<double>")


def _expected_counts(model: TopicModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    buckets, bucket_indices = np.unique(batch["buckets"].flatten(), return_inverse=True)
    counts = _sum_by_group(
        bucket_indices, model.explain(batch["buckets"])[1], len(buckets)
    )
    return pa.record_batch({"bucket": buckets, "weights": _to_list_array(counts)})


def _infer_review_topics(model: TopicModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    mixtures = model.explain(batch["buckets"])[0]
    return pa.record_batch(
        {"code_commune": batch["code_commune"], "weights": _to_list_array(mixtures)}
    )


def _explode_topic_weights(df: DataFrame, first: int) -> DataFrame:
    exploded = df.select("*", F.posexplode("weights").alias("topic", "weight"))
    return exploded.withColumn("topic", F.col("topic") + first).drop("weights")


def _save_model(model: TopicModel, vocabulary: DataFrame, folder: str) -> DataFrame:
    spark = vocabulary.sparkSession
    bucket_weights = spark.createDataFrame(
        pa.table(
            {
                "bucket": model.buckets,
                "weights": _to_list_array(_normalize_rows(model.counts)),
            }
        )
    )
    words = _explode_topic_weights(vocabulary.join(bucket_weights, "bucket"), first=0)
    words = words.withColumn("occurrences", F.col("count") * F.col("weight")).drop(
        "count"
    )
    words.write.parquet(folder)
    return spark.read.schema(words.schema).parquet(folder)


def _build_topic_labels(words: DataFrame) -> DataFrame:
    """Label each topic with its top words, ranked by occurrences in the topic times P(topic | word)."""
    relevance_order = (F.col("occurrences") * F.col("weight")).desc()
    top_terms = top_per_group(
        words, ["topic"], [relevance_order, "word"], _TERMS_PER_TOPIC
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("topic_terms")
    )


def _sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in matrix.T]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel().astype(float)
    )
