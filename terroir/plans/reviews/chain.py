"""End-to-end review pipeline: load pages, score pending reviews and publish each commune's top terms."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from terroir.functions.text import STOP_WORDS
from terroir.operators.models import DEFAULT_POLICY, CallPolicy, Model
from terroir.plans.reviews.sentiment import MODEL_INPUT_LIMIT, score_pending
from terroir.plans.reviews.store import load_reviews
from terroir.plans.reviews.terms import (
    get_top_terms_per_group,
    filter_polar_reviews,
    count_reviews_per_token,
)
from terroir.sources import folders
from terroir.sources.versioned import VersionedTable

TERMS_PER_SENTIMENT = 10
TERMS_SCHEMA = (
    "code_commune string, sentiment string, rank int, token string, reviews bigint"
)

_GROUP_KEYS = ["code_commune", "sentiment"]


def run_review_pipeline(
    objects: DataFrame,
    store: VersionedTable,
    model: Model,
    run_folder: str,
    stop_words: Sequence[str] = STOP_WORDS,
    policy: CallPolicy = DEFAULT_POLICY,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> DataFrame:
    """Run the stages with no completion marker in `run_folder`, and return the table at `run_folder/terms`.

    Pass the same folder to resume an interrupted run, or a new one to process new pages. If a model call fails, the
    pipeline raises before publishing terms, and resuming retries only the failed documents.
    """
    spark = store.spark
    terms_table = VersionedTable(
        spark, f"{run_folder}/terms", TERMS_SCHEMA, [*_GROUP_KEYS, "rank"]
    )

    def score_reviews() -> None:
        report = score_pending(store, model, "*", policy, input_limit)
        if report.failed:
            raise RuntimeError(
                f"{report.failed} reviews are still pending, for instance after {report.sample_error}"
            )

    def publish_terms() -> None:
        terms_table.publish(
            get_top_terms_per_group(
                count_reviews_per_token(
                    filter_polar_reviews(store.read()), _GROUP_KEYS, stop_words
                ),
                _GROUP_KEYS,
                TERMS_PER_SENTIMENT,
            )
        )

    stages: dict[str, Callable[[], object]] = {
        "loaded": lambda: load_reviews(objects, store, stop_words=stop_words),
        "scored": score_reviews,
        "published": publish_terms,
    }
    completed_stages = folders.list_folder(spark, f"{run_folder}/stages")
    for name, stage in stages.items():
        if name not in completed_stages:
            stage()
            folders.create_marker(spark, f"{run_folder}/stages/{name}")
    return terms_table.read()
