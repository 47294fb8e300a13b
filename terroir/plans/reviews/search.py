"""Full-text search over reviews, using an inverted index on shared storage and BM25 ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.text import STOP_WORDS, distinct_tokens, tokens
from terroir.operators.evaluation import spread
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import top_per_group
from terroir.plans.reviews.store import deduplicate_by_latest_index
from terroir.sources.schemas import create_request_table
from terroir.workspace import materialize

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def write_index(
    documents: DataFrame, index_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> None:
    """Write an inverted index of the reviews, deduplicated by latest store index, to a new directory.

    Postings are sorted by token, so a search skips most files. A frequent token's postings span many files.
    """
    tokenised = spread(deduplicate_by_latest_index(documents)).withColumn(
        "words", tokens("text_fr", stop_words)
    )
    reviews = materialize(
        tokenised.select("comment_id", "code_commune", "words")
    ).withColumn("length", F.size("words"))
    occurrences = reviews.select(
        F.explode("words").alias("token"), "comment_id", "code_commune", "length"
    )
    postings = (
        occurrences.repartitionByRange("token", "comment_id")
        .groupBy(*occurrences.columns)
        .count()
    )
    postings.sortWithinPartitions("token", "comment_id").write.parquet(
        f"{index_dir}/postings"
    )
    corpus_stats = reviews.filter("length > 0").agg(
        F.count("*").alias("reviews"), F.avg("length").alias("mean_length")
    )
    corpus_stats.write.parquet(f"{index_dir}/totals")


def search_index(
    spark: SparkSession, index_dir: str, queries: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return, per query, the top `limit` reviews matching any of its tokens, ranked from 1 by BM25 score.

    Scores are compared to nine decimal places, with ties broken by `comment_id`. Stop words excluded from the index
    match nothing, and a query with no matches returns no rows.
    """
    queries_df = create_request_table(spark, "search", list(dict.fromkeys(queries)))
    query_tokens = queries_df.select(
        "search", F.explode(distinct_tokens("search", ())).alias("token")
    )
    is_query_token = F.col("token").isin([row.token for row in query_tokens.collect()])
    postings = spark.read.parquet(f"{index_dir}/postings").filter(is_query_token)
    corpus_stats = spark.read.parquet(f"{index_dir}/totals").first()

    idf = F.log1p((corpus_stats.reviews - F.count("*") + 0.5) / (F.count("*") + 0.5))
    idf_by_token = postings.groupBy("token").agg(idf.alias("rarity"))
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / corpus_stats.mean_length
    )
    term_score = (
        F.col("rarity")
        * (SATURATION + 1)
        * F.col("count")
        / (F.col("count") + length_norm)
    )
    matches = join_lookup(postings, query_tokens.join(idf_by_token, "token"), ["token"])
    scored = matches.groupBy("search", "comment_id", "code_commune").agg(
        F.sum(term_score).alias("score")
    )
    top_hits = top_per_group(
        scored, ["search"], [F.round("score", 9).desc(), "comment_id"], limit
    )
    return top_hits.select("search", "rank", "comment_id", "code_commune", "score")
