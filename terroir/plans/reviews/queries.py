"""Review jobs and queries over a data directory. Jobs modify a copy of the review store, saved at `output`."""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.text import STOP_WORDS, tokens
from terroir.operators.evaluation import spread
from terroir.operators.models import DEFAULT_POLICY, CallPolicy, Model
from terroir.plans.reviews import (
    chain,
    classifier,
    extraction,
    keyword_models,
    ratings,
    search,
    sentiment,
    store,
    terms,
    themes,
)
from terroir.plans.reviews.instalments import plan_scoring_batches, score_batches
from terroir.plans.reviews.sentiment import MODEL_INPUT_LIMIT
from terroir.plans.reviews.store import ALL_INDICES, CURRENT_INDEX, DOCUMENT_KEY
from terroir.sources.tables import read_table
from terroir.sources.versioned import VersionedTable
from terroir.workspace import unique_folder

log = logging.getLogger(__name__)

# Output aliases for store columns whose names are SQL keywords.
RESULT_NAMES = {"date": "review_date", "top": "is_top"}

SEARCHES = (
    "calme verdure",
    "Bruit la nuit",
    "école crèche familles",
    "insécurité gare",
    "dans les",
)
OVERLAPPED_CALLS = CallPolicy(in_flight=8)

_SCORES = ["sentiment", "sentiment_label", "sentiment_pos", "sentiment_neg"]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_store")


def _open_store_copy(
    spark: SparkSession, data_dir: str, output: str | None
) -> VersionedTable:
    return store.open_store(
        spark,
        output or unique_folder(spark, "review-store"),
        _read_documents(spark, data_dir),
    )


def _read_with_old_sentiment(copy: VersionedTable) -> DataFrame:
    """Read the store copy, adding an `existed` flag and `old_sentiment` from the original store."""
    original = copy.seed.select(
        *DOCUMENT_KEY,
        F.lit(True).alias("existed"),
        F.col("sentiment").alias("old_sentiment"),
    )
    return copy.read().join(original, DOCUMENT_KEY, "left")


def review_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per resident review from the saved review pages."""
    reviews = extraction.extract_reviews(read_table(spark, data_dir, "saved_pages"))
    flattened = reviews.withColumn("notes", extraction.format_ratings("notes"))
    return flattened.withColumnsRenamed(RESULT_NAMES).drop("saved_at")


def review_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Load the saved review pages into a copy of the store, and return that store."""
    copy = _open_store_copy(spark, data_dir, output)
    store.load_reviews(
        read_table(spark, data_dir, "saved_pages"), copy, stop_words=stop_words
    )
    action = (
        F.when(F.col("source").isNull(), "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    columns = [
        "author",
        "note_total",
        "date",
        "text_fr",
        "likes",
        "dislikes",
        "top",
        "code_commune",
    ]
    return (
        _read_with_old_sentiment(copy)
        .withColumns({"action": action, "tokens": F.array_join("tokens", " ")})
        .select(*DOCUMENT_KEY, "action", *columns, "tokens", "sentiment")
        .withColumnsRenamed(RESULT_NAMES)
    )


def review_index_consolidate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all indices into one document per id, preserving labels, and write the result to `output`."""
    output = output or unique_folder(spark, "review-index")
    merged = store.consolidate_indices(_read_documents(spark, data_dir))
    merged.write.parquet(output)
    written = (
        spark.read.schema(merged.schema)
        .parquet(output)
        .withColumnsRenamed(RESULT_NAMES)
    )
    columns = ["code_commune", "review_date", "note_total", "likes"]
    return written.select(
        "comment_id", "from_idx", "copies", *columns, "sentiment", "sentiment_idx"
    )


def review_tokens(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Tokenise the French text of every stored review, dropping stop words."""
    tokenised = spread(_read_documents(spark, data_dir)).withColumn(
        "words", tokens("text_fr", stop_words)
    )
    return tokenised.select(
        *DOCUMENT_KEY,
        F.array_join("words", " ").alias("tokens"),
        F.size("words").alias("n_tokens"),
    )


def top_words(
    spark: SparkSession,
    data_dir: str,
    limit: int = 20,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the most frequent words across all stored reviews."""
    return terms.get_top_tokens(
        spread(_read_documents(spark, data_dir)), tokens("text_fr", stop_words), limit
    )


def top_terms(
    spark: SparkSession,
    data_dir: str,
    limit: int = 5,
    stop_words: Sequence[str] = STOP_WORDS,
    level: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Return the top terms by document frequency for each commune and département, or for a single area."""
    return terms.get_top_terms_by_area(
        spread(_read_documents(spark, data_dir)), limit, (), stop_words, level, code
    )


def terms_by_sentiment(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    stop_words: Sequence[str] = STOP_WORDS,
    level: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Return the top terms by document frequency per sentiment (positive or negative), for each area or just one."""
    documents = spread(terms.filter_polar_reviews(_read_documents(spark, data_dir)))
    return terms.get_top_terms_by_area(
        documents, limit, ["sentiment"], stop_words, level, code
    )


def approx_top_terms(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Find the frequent terms per sentiment (positive or negative), with approximate counts."""
    return terms.find_frequent_terms(
        _read_documents(spark, data_dir), stop_words=stop_words
    )


def approx_review_cardinalities(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Estimate distinct author and word counts per département and overall."""
    return terms.estimate_cardinalities(
        spread(_read_documents(spark, data_dir)), stop_words
    )


def review_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residents' ratings and sentiment per commune and year."""
    return ratings.aggregate_by_year(_read_documents(spark, data_dir))


def review_criteria_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commune's mean rating per criterion with the département mean."""
    return ratings.aggregate_by_criterion(_read_documents(spark, data_dir))


def review_scoring_backlog(
    spark: SparkSession,
    data_dir: str,
    pattern: str = ALL_INDICES,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> DataFrame:
    """Summarize the scoring backlog per index and département."""
    return sentiment.summarize_backlog(
        _read_documents(spark, data_dir), pattern, input_limit
    )


def sentiment_score_pending(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = keyword_models.two_way_labeller,
    pattern: str = "*",
    input_limit: int | None = MODEL_INPUT_LIMIT,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Label the pending reviews in the indices matching `pattern`, and return the updated store."""
    copy = _open_store_copy(spark, data_dir, output)
    sentiment.score_pending(copy, model, pattern, policy, input_limit)
    is_scored = F.col("old_sentiment").isNull() & F.col("sentiment").isNotNull()
    return _read_with_old_sentiment(copy).select(
        *DOCUMENT_KEY, "code_commune", "sentiment", is_scored.alias("scored")
    )


def sentiment_score_instalments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = keyword_models.two_way_labeller,
    instalments: int = 3,
    budget_chars: int | None = None,
    input_limit: int | None = MODEL_INPUT_LIMIT,
    policy: CallPolicy = OVERLAPPED_CALLS,
) -> DataFrame:
    """Label pending reviews newest first, committing batch by batch, and return each review's batch and label."""
    copy = _open_store_copy(spark, data_dir, output)
    plan = plan_scoring_batches(copy.read(), instalments, budget_chars, input_limit)
    score_batches(copy, plan, model, policy, input_limit)
    labelled = plan.join(
        copy.read().select(*DOCUMENT_KEY, "sentiment"), DOCUMENT_KEY
    ).withColumnsRenamed(RESULT_NAMES)
    return labelled.select(
        *DOCUMENT_KEY, "review_date", "chars", "instalment", "sentiment"
    )


def sentiment_relabel_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = keyword_models.three_way_labeller,
    input_limit: int | None = MODEL_INPUT_LIMIT,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Relabel every review with `model`, and return each document's old and new label."""
    copy = _open_store_copy(spark, data_dir, output)
    sentiment.relabel_all(copy, model, policy, input_limit)
    is_changed = ~F.col("sentiment").eqNullSafe(F.col("old_sentiment"))
    compared = _read_with_old_sentiment(copy).withColumn("changed", is_changed)
    return compared.select(
        *DOCUMENT_KEY, "code_commune", "old_sentiment", "sentiment", "changed"
    )


def sentiment_translate_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    translator: Model = keyword_models.glossary_translator,
    scorer: Model = keyword_models.english_scorer,
    translator_version: str | None = None,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Translate and score the pending reviews, upsert them into the current index, and return that index."""
    copy = _open_store_copy(spark, data_dir, output)
    sentiment.translate_and_score(
        copy, translator, scorer, CURRENT_INDEX, policy, translator_version
    )
    action = (
        F.when(F.col("text_en").isNull(), "kept")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    current_documents = _read_with_old_sentiment(copy).filter(
        F.col("idx") == CURRENT_INDEX
    )
    return current_documents.select(
        "comment_id", action.alias("action"), "code_commune", "text_en", *_SCORES
    )


def reviews_to_sentiment_terms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Model = keyword_models.two_way_labeller,
    stop_words: Sequence[str] = STOP_WORDS,
    input_limit: int | None = MODEL_INPUT_LIMIT,
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Load review pages, score pending reviews, and publish each commune's positive and negative terms."""
    output = output or unique_folder(spark, "review-chain")
    copy = _open_store_copy(spark, data_dir, f"{output}/store")
    saved_pages = read_table(spark, data_dir, "saved_pages")
    return chain.run_review_pipeline(
        saved_pages, copy, model, output, stop_words, policy, input_limit
    )


def sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    saved_model: str | None = None,
) -> DataFrame:
    """Score all reviews with `saved_model`, or with a model trained on the stored labels and saved to `output`."""
    documents = classifier.with_split(_read_documents(spark, data_dir))
    model_path = saved_model or output or unique_folder(spark, "sentiment-model")
    if saved_model:
        model = PipelineModel.load(model_path)
    else:
        model = classifier.train(documents.filter(F.col("split") == "train"))
        model.save(model_path)
    predictions = classifier.classify(spread(documents), model)
    log.info("sentiment model %s: %s", model_path, classifier.evaluate(predictions))
    return predictions.select(*DOCUMENT_KEY, "split", *_SCORES)


def review_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = 6,
    output: str | None = None,
    stop_words: Sequence[str] | None = None,
    skip_names: bool = True,
    background: float = themes.BACKGROUND_SHARE,
) -> DataFrame:
    """Fit a topic model on the reviews, save it to `output`, and return each commune's topic distribution."""
    output = output or unique_folder(spark, "theme-model")
    return themes.compute_topic_distribution(
        _read_documents(spark, data_dir),
        output,
        topics,
        stop_words,
        skip_names,
        background,
    )


def review_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = SEARCHES,
    limit: int = 10,
    output: str | None = None,
    saved_index: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the most relevant reviews per search query, using `saved_index` or a new index written to `output`."""
    index_dir = saved_index or output or unique_folder(spark, "search-index")
    if not saved_index:
        search.write_index(_read_documents(spark, data_dir), index_dir, stop_words)
    return search.search_index(spark, index_dir, searches, limit)
