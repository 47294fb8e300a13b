"""Process the scoring backlog in batches, newest reviews first.

Hosted models are rate limited and billed per character, so a large backlog is costly and takes days. Each batch is
published as soon as it is scored, as a patch to the affected indices, so the reviews that readers see first are
labelled first. A character budget can end the run early, and the next run resumes with the remaining documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.operators.models import DEFAULT_POLICY, CallPolicy, Model
from terroir.operators.ordering import nulls_last, with_preceding_sum
from terroir.plans.reviews.sentiment import (
    MODEL_INPUT_LIMIT,
    ScoringReport,
    is_pending,
    model_input,
    score_documents,
)
from terroir.plans.reviews.store import DOCUMENT_KEY
from terroir.sources.versioned import VersionedTable
from terroir.workspace import materialize, materialize_with_metrics


def plan_scoring_batches(
    documents: DataFrame,
    num_batches: int,
    budget_chars: int | None = None,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> DataFrame:
    """Return the pending documents within budget, with their cost (`chars`) and 1-based batch number (`instalment`).

    Documents are queued by date descending (nulls last), then by index and id. Empty text costs one character. The
    queue ends before the first document that would exceed the budget, and is split into batches of roughly equal cost.
    """
    if num_batches < 1:
        raise ValueError(f"there is at least one instalment, got {num_batches}")
    cost = F.greatest(F.length(model_input(input_limit)), F.lit(1)).cast("long")
    pending = materialize(
        documents.filter(is_pending()).select(
            *DOCUMENT_KEY, "date", "text_fr", cost.alias("chars")
        )
    )
    queue = with_preceding_sum(
        pending,
        [],
        [*nulls_last(-F.unix_date("date")), *DOCUMENT_KEY],
        "chars",
        "spent",
    )
    if budget_chars is not None:
        queue = queue.filter(F.col("spent") + F.col("chars") <= budget_chars)
    queue, metrics = materialize_with_metrics(queue, chars=F.sum("chars"))
    batch_number = F.expr(f"int(spent * {num_batches} DIV {metrics['chars'] or 1}) + 1")
    return queue.withColumn("instalment", batch_number).drop("spent")


def score_batches(
    store: VersionedTable,
    plan: DataFrame,
    model: Model,
    policy: CallPolicy = DEFAULT_POLICY,
    input_limit: int | None = MODEL_INPUT_LIMIT,
) -> list[ScoringReport]:
    """Score and publish the planned batches in order, stopping early if every model call in a batch fails."""
    reports = []
    for batch_number in sorted(plan.agg(F.collect_set("instalment")).first()[0]):
        batch = plan.filter(F.col("instalment") == batch_number)
        reports.append(
            report := score_documents(store, batch, model, policy, input_limit)
        )
        if report.asked and report.failed == report.asked:
            break
    return reports
