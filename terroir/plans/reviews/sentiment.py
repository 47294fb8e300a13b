"""Sentiment labelling jobs that use a model supplied by the caller.

Model calls are slow and may be billed, so responses are cached as they arrive, and rerunning an interrupted job
sends only the remaining documents. The store version that merges the responses also invalidates the cache: a
completed run's responses are never reused. A document whose call fails is left unchanged and reported.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import departement_code_from_commune
from terroir.functions.text import trim_whitespace
from terroir.operators.joins import update_columns, upsert_columns
from terroir.operators.models import (
    DEFAULT_POLICY,
    CallPolicy,
    Model,
    run_inference_and_save,
    run_inference,
)
from terroir.plans.reviews.labels import LABELS, NEUTRAL
from terroir.plans.reviews.store import (
    ALL_INDICES,
    CURRENT_INDEX,
    DOCUMENT_KEY,
    deduplicate_by_latest_index,
    filter_by_index_pattern,
)
from terroir.sources.appendable import ParquetTable
from terroir.sources.versioned import VersionedTable
from terroir.workspace import materialize_with_metrics, scratch_scope

log = logging.getLogger(__name__)

# Maximum input length, in characters, that a hosted labelling model accepts.
MODEL_INPUT_LIMIT = 4_000

_REPLY_KEY = [*DOCUMENT_KEY, "text_hash"]
_SCORING = "scoring"
_RELABELLING = "relabelling"
_TRANSLATING = "translating"
_SCORE_TYPE = (
    "struct<sentiment_label: string, sentiment_pos: double, sentiment_neg: double>"
)


@dataclass(frozen=True)
class ScoringReport:
    """Metrics for one scoring run: documents sent, failed calls, a sample error, and truncated texts."""

    asked: int = 0
    failed: int = 0
    sample_error: str | None = None
    texts_cut: int = 0


def is_pending() -> Column:
    """Return whether a document's sentiment is null. Any stored value, even an empty string, counts as scored."""
    return F.col("sentiment").isNull()


def model_input(limit: int | None = MODEL_INPUT_LIMIT, name: str = "text_fr") -> Column:
    """Return the model input text, with null replaced by an empty string, truncated to `limit` if set."""
    text = F.coalesce(name, F.lit(""))
    return F.substring(text, 1, limit) if limit else text


def summarize_backlog(
    documents: DataFrame,
    pattern: str = ALL_INDICES,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> DataFrame:
    """Count pending documents, valid and invalid labels, and pending input characters per index and département."""
    is_valid_label = F.col("sentiment").isin(*LABELS)
    departement = F.coalesce(
        departement_code_from_commune("code_commune"), F.lit("none")
    )
    return (
        filter_by_index_pattern(documents, pattern)
        .groupBy("idx", departement.alias("departement"))
        .agg(
            F.count("*").alias("documents"),
            F.count_if(is_pending()).alias("pending"),
            F.count_if(is_valid_label).alias("labelled"),
            F.count_if(~is_valid_label).alias("invalid"),
            F.sum(
                F.when(is_pending(), F.length(model_input(input_limit))).otherwise(0)
            ).alias("pending_chars"),
        )
    )


def request_labels(
    documents: DataFrame,
    keep_columns: list[str],
    model: Model,
    policy: CallPolicy,
    input_limit: int | None,
) -> DataFrame:
    """Return `keep_columns` with the model's trimmed, lower-cased response as `sentiment`, or with an `error`."""
    responses = run_inference(
        documents, model_input(input_limit), keep_columns, model, policy=policy
    )
    return responses.select(
        *keep_columns, _normalized_label().alias("sentiment"), "error"
    )


@scratch_scope()
def score_pending(
    store: VersionedTable,
    model: Model,
    pattern: str = ALL_INDICES,
    policy: CallPolicy = DEFAULT_POLICY,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> ScoringReport:
    """Label the pending documents in their existing indices. Responses are not validated and no rows are inserted."""
    pending = filter_by_index_pattern(store.read(), pattern).filter(is_pending())
    # Materialize because the store is merge-on-read and the texts are used both to call the model and to join responses.
    texts, metrics = materialize_with_metrics(
        pending.select(*DOCUMENT_KEY, "text_fr"), count=F.count("*")
    )
    if not metrics["count"]:
        return _log_report(ScoringReport())
    return score_documents(store, texts, model, policy, input_limit)


def score_documents(
    store: VersionedTable,
    documents: DataFrame,
    model: Model,
    policy: CallPolicy,
    input_limit: int | None,
) -> ScoringReport:
    """Label the given `documents` (key and text columns) and commit their labels to the store as one patch."""
    # Relabelling supersedes a scoring run that was left unfinished.
    cache_dir = _get_response_cache_dir(store, _SCORING, _RELABELLING)
    responses, report = _call_model_with_cache(
        documents, "text_fr", model, "string", policy, cache_dir, input_limit
    )
    replace(store, job=_SCORING).patch(
        responses.select(*DOCUMENT_KEY, _normalized_label().alias("sentiment")),
        update_columns,
    )
    return _log_report(report)


def relabel_all(
    store: VersionedTable,
    model: Model,
    policy: CallPolicy = DEFAULT_POLICY,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> ScoringReport:
    """Overwrite every document's sentiment. Responses other than the three valid labels default to neutral."""
    documents = store.read()
    cache_dir = _get_response_cache_dir(store, _RELABELLING)
    responses, report = _call_model_with_cache(
        documents, "text_fr", model, "string", policy, cache_dir, input_limit
    )
    label = F.when(_normalized_label().isin(*LABELS), _normalized_label()).otherwise(
        NEUTRAL
    )
    labels = responses.select(*DOCUMENT_KEY, label.alias("sentiment"))
    replace(store, job=_RELABELLING).publish(
        update_columns(documents, labels, DOCUMENT_KEY)
    )
    return _log_report(report)


def translate_and_score(
    store: VersionedTable,
    translator: Model,
    scorer: Model,
    index: str = CURRENT_INDEX,
    policy: CallPolicy = DEFAULT_POLICY,
    translator_version: str | None = None,
) -> ScoringReport:
    """Translate each pending review's full text, score the English text, and upsert the results into `index`.

    The translator returns a list of segments, such as sentences, all of which are joined by spaces. The scorer
    returns (label, positive score, negative score). The label is also written to `sentiment`, so the document is
    no longer pending. Its other columns, and all other indices, are unchanged.

    A review that is pending in another index is therefore reprocessed on every run. Set `translator_version` to cache
    translations across runs and reuse them as long as the version and the text are unchanged.
    """
    pending = store.read().filter(is_pending())
    cache_dir = _get_response_cache_dir(store, _TRANSLATING)
    if pending.isEmpty():
        return _log_report(ScoringReport())

    french_reviews = deduplicate_by_latest_index(pending)
    translation_dir = (
        f"{store.root}/translations/{translator_version}"
        if translator_version
        else f"{cache_dir}/english"
    )
    segments, translation_report = _call_model_with_cache(
        french_reviews, "text_fr", translator, "array<string>", policy, translation_dir
    )
    translations = segments.select(
        *DOCUMENT_KEY, F.array_join("reply", " ").alias("text_en")
    )
    scores, scoring_report = _call_model_with_cache(
        translations, "text_en", scorer, _SCORE_TYPE, policy, f"{cache_dir}/scores"
    )

    patch = scores.select(F.lit(index).alias("idx"), "comment_id", "text_en", "reply.*")
    replace(store, job=_TRANSLATING).patch(
        patch.withColumn("sentiment", F.col("sentiment_label")), upsert_columns
    )
    failed = translation_report.failed + scoring_report.failed
    error = translation_report.sample_error or scoring_report.sample_error
    return _log_report(ScoringReport(translation_report.asked, failed, error))


def _normalized_label() -> Column:
    return F.lower(trim_whitespace("reply"))


def _get_response_cache_dir(
    store: VersionedTable, job: str, *superseding_jobs: str
) -> str:
    """Return the cache directory for the current run of `job`. A run ends when it or a superseding job commits."""
    completed_runs = sum(
        version.endswith((job, *superseding_jobs)) for version in store.versions()
    )
    return f"{store.root}/replies/{job}-{completed_runs + 1:06}"


def _call_model_with_cache(
    documents: DataFrame,
    text: str,
    model: Model,
    response_type: str,
    policy: CallPolicy,
    cache_dir: str,
    input_limit: int | None = None,
) -> tuple[DataFrame, ScoringReport]:
    """Call the model on the `text` column for cache misses, and return all documents with a `reply`, plus a report."""
    schema = f"idx string, comment_id string, text_hash bigint, reply {response_type}, error string"
    cache = ParquetTable(documents.sparkSession, cache_dir, schema)
    input_text = model_input(input_limit, text)
    requests = documents.withColumns(
        {
            "text": input_text,
            "text_hash": F.xxhash64(input_text),
            "is_cut": input_text != F.col(text),
        }
    )

    def read_cached_responses() -> DataFrame:
        return cache.read().filter(F.isnull("error")).select(*_REPLY_KEY, "reply")

    cache_misses = requests.join(
        read_cached_responses(), _REPLY_KEY, "left_anti"
    ).select(*_REPLY_KEY, "is_cut", "text")
    metric_exprs = {
        "asked": F.count("*"),
        "failed": F.count("error"),
        "texts_cut": F.count_if("is_cut"),
    }
    metrics = run_inference_and_save(
        cache_misses,
        model,
        response_type,
        policy,
        cache_dir,
        sample_error=F.min("error"),
        **metric_exprs,
    )
    return requests.join(
        read_cached_responses().dropDuplicates(_REPLY_KEY), _REPLY_KEY
    ), ScoringReport(**metrics)


def _log_report(report: ScoringReport) -> ScoringReport:
    log.log(logging.WARNING if report.failed else logging.INFO, "%s", report)
    return report
