"""Term statistics for resident reviews. An id stored in two indices counts as two documents."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName
from terroir.functions.codes import (
    AREA_KEYS,
    departement_code_from_commune,
    explode_scopes,
)
from terroir.functions.text import STOP_WORDS, distinct_tokens
from terroir.operators.evaluation import spread
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import top_per_group, top_rows
from terroir.plans.reviews.labels import POLAR_LABELS
from terroir.plans.territory.hierarchy import expand_to_commune_and_departement

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14


def get_top_tokens(
    documents: DataFrame, token_list: ColumnOrName, limit: int = 20
) -> DataFrame:
    """Return the top tokens by total `occurrences`, including repeats within a document, ranked from 1."""
    counts = (
        documents.select(F.explode(token_list).alias("token")).groupBy("token").count()
    )
    return top_rows(
        counts, [-F.col("count"), "token"], limit, "rank"
    ).withColumnRenamed("count", "occurrences")


def count_reviews_per_token(
    documents: DataFrame,
    keys: Sequence[str],
    stop_words: Sequence[str] = STOP_WORDS,
    token_list: ColumnOrName | None = None,
) -> DataFrame:
    """Count the `reviews` containing each `token` (document frequency) per group. Rows with null keys are dropped.

    Pass precomputed `distinct_tokens` as `token_list` to skip tokenisation; the text and stop words are then ignored.
    """
    valid_documents = documents.dropna(subset=list(keys))
    tokens = (
        distinct_tokens("text_fr", stop_words) if token_list is None else token_list
    )
    exploded = valid_documents.withColumn("token", F.explode(tokens))
    return exploded.groupBy(*keys, "token").agg(F.count("*").alias("reviews"))


def get_top_terms_per_group(
    counts: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's top tokens by `reviews`, breaking ties by token in ascending order."""
    return top_per_group(counts, keys, [F.desc("reviews"), "token"], limit).select(
        *keys, "rank", "token", "reviews"
    )


def filter_polar_reviews(documents: DataFrame) -> DataFrame:
    """Return the documents whose sentiment exactly matches the positive or negative label."""
    return documents.filter(F.col("sentiment").isin(*POLAR_LABELS))


def get_top_terms_by_area(
    documents: DataFrame,
    limit: int,
    group_by: Sequence[str] = (),
    stop_words: Sequence[str] = STOP_WORDS,
    level: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Return the top terms for each commune and département, or for a single area, further grouped by `group_by`."""
    per_commune = count_reviews_per_token(
        documents, ["code_commune", *group_by], stop_words
    )
    per_area = expand_to_commune_and_departement(per_commune, level, code).groupBy(
        *AREA_KEYS, *group_by, "token"
    )
    return get_top_terms_per_group(
        per_area.agg(F.sum("reviews").alias("reviews")), [*AREA_KEYS, *group_by], limit
    )


def estimate_cardinalities(
    documents: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Count documents and estimate distinct authors and tokens, per département and overall."""
    exploded = documents.select(
        "*",
        F.posexplode_outer(distinct_tokens("text_fr", stop_words)).alias(
            "index", "token"
        ),
    )
    is_first_row = F.zeroifnull("index") == 0
    # Hash the author because the HLL sketch ignores empty strings.
    author_hash = F.when(
        is_first_row & F.col("author").isNotNull(), F.xxhash64("author")
    )
    sketches = exploded.groupBy(
        departement_code_from_commune("code_commune").alias("departement")
    ).agg(
        F.count_if(is_first_row).alias("documents"),
        F.hll_sketch_agg(author_hash, _SKETCH_PRECISION).alias("authors"),
        F.hll_sketch_agg("token", _SKETCH_PRECISION).alias("vocabulary"),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("authors", "vocabulary")
    ]
    per_scope = sketches.withColumn("scope", explode_scopes("departement")).groupBy(
        "scope"
    )
    return per_scope.agg(F.sum("documents").alias("documents"), *estimates)


def find_frequent_terms(
    documents: DataFrame,
    min_support: float = 0.02,
    tolerance: float = 0.002,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Find, per sentiment (positive or negative), the tokens occurring in at least `min_support` of the documents.

    Each batch emits only the tokens that occur in at least `tolerance` of its documents, so the long tail of
    the vocabulary is never shuffled. Counts are therefore underestimated by at most `tolerance` times the
    number of documents, and tokens less than `tolerance` below `min_support` may be included.
    """
    documents = filter_polar_reviews(documents)
    tokenised = spread(documents).select(
        "sentiment", distinct_tokens("text_fr", stop_words).alias("tokens")
    )
    batch_counts = tokenised.mapInArrow(
        partial(_find_frequent_terms_per_batch, share=tolerance),
        "sentiment string, token string, n bigint",
    )
    counts = batch_counts.groupBy("sentiment", "token").agg(F.sum("n").alias("reviews"))
    totals = documents.groupBy("sentiment").agg(F.count("*").alias("documents"))
    return join_lookup(counts, totals, ["sentiment"]).filter(
        F.col("reviews") >= F.col("documents") * (min_support - tolerance)
    )


def _find_frequent_terms_per_batch(
    batches: Iterator[pa.RecordBatch], share: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in POLAR_LABELS:
            token_lists = batch["tokens"].filter(pc.equal(batch["sentiment"], label))
            token_counts = pc.value_counts(token_lists.flatten())
            tokens, counts = token_counts.filter(
                pc.greater_equal(token_counts.field("counts"), share * len(token_lists))
            ).flatten()
            yield pa.record_batch(
                {
                    "sentiment": pa.repeat(label, len(counts)),
                    "token": tokens,
                    "n": counts,
                }
            )
