"""Run inference with a hosted or local text model from Spark tasks."""

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from http import HTTPStatus
from itertools import count
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from terroir.functions import ColumnOrName, column
from terroir.operators.pacing import RateLimiter, map_concurrently
from terroir.session import limit_arrow_batches
from terroir.sources import folders
from terroir.workspace import observe_metrics

# Loads or connects to a model and returns a function that maps an input text to the model's response.
ModelFactory = Callable[[], Callable[[str], Any]]

# A (reply, error) pair, one of which is None.
_Outcome = tuple[Any, str | None]

_NO_REPLY = "the model gave no reply"


@dataclass(frozen=True)
class SparkModel:
    """A model backed by a Spark ML transformer, such as a pretrained pipeline.

    The transformer reads the `text` column. `reply` is a SQL expression that extracts the response from its output.
    """

    transformer: Transformer
    reply: str


Model = ModelFactory | SparkModel


class RateLimitError(Exception):
    """Raised by a model when a call should be retried after at least `retry_after` seconds."""

    def __init__(self, message: str = "", retry_after: float | None = None) -> None:
        super().__init__(message)
        self.retry_after = retry_after


def is_rate_limit(error: Exception) -> bool:
    """Return True for `RateLimitError`, similarly named client library errors, and HTTP status 429."""
    status = getattr(error, "status_code", None)
    return "RateLimit" in type(error).__name__ or status == HTTPStatus.TOO_MANY_REQUESTS


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit and retry settings for model calls.

    `concurrency` tasks each make up to `in_flight` concurrent calls. Threads in a task share one model instance,
    which suits hosted services, where calls are I/O-bound.

    `calls_per_s` and `chars_per_s` are job-wide limits that include retries. Each task gets an equal share, with a
    burst capacity of `burst_s` seconds. Leave speculative execution off, as each duplicate task would add a share.

    Calls are attempted up to `tries` times with exponential backoff, or the error's `retry_after` seconds if longer.
    Backoff also pauses the task's other calls. When responses are saved, each task flushes every `save_every_s` seconds.
    """

    tries: int = 5
    first_wait_s: float = 1.0
    should_retry: Callable[[Exception], bool] = is_rate_limit
    concurrency: int | None = None
    save_every_s: float = 30.0
    in_flight: int = 1
    calls_per_s: float | None = None
    chars_per_s: float | None = None
    burst_s: float = 0.0

    def __post_init__(self) -> None:
        limits = (
            self.tries,
            self.concurrency,
            self.in_flight,
            self.calls_per_s,
            self.chars_per_s,
        )
        if any(limit is not None and limit <= 0 for limit in limits):
            raise ValueError(
                "tries, tasks, calls in flight and rates must be above zero"
            )

    def throttle(self, tasks: int) -> RateLimiter:
        """Create a per-task rate limiter by dividing the job-wide limits evenly across `tasks`."""
        return RateLimiter(
            *(rate and rate / tasks for rate in (self.calls_per_s, self.chars_per_s)),
            self.burst_s,
        )

    def call(
        self,
        model: Callable[[str], Any],
        text: str,
        rate_limiter: RateLimiter | None = None,
    ) -> Any:
        """Call the model and return its response, raising the last error if retries are exhausted."""
        for attempt in count(1):
            if rate_limiter:
                rate_limiter.admit(text)
            try:
                return model(text)
            except Exception as error:
                if attempt == self.tries or not self.should_retry(error):
                    raise
                backoff_s = max(
                    self.first_wait_s * 2 ** (attempt - 1),
                    getattr(error, "retry_after", None) or 0,
                )
                (rate_limiter.pause if rate_limiter else time.sleep)(backoff_s)


DEFAULT_POLICY = CallPolicy()


def run_inference(
    df: DataFrame,
    text_col: ColumnOrName,
    keep_cols: list[str],
    model: Model,
    reply_type: str = "string",
    policy: CallPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the model on `text_col` and return `keep_cols` plus `reply` and `error` columns.

    A call that fails, returns nothing or returns the wrong type produces a null reply and an error
    message. Every action on the result reruns inference, so write it out before reusing it.
    """
    return _apply_model(
        df.select(*keep_cols, column(text_col).alias("text")), model, reply_type, policy
    )


def run_inference_and_save(
    requests: DataFrame,
    model: Model,
    reply_type: str,
    policy: CallPolicy,
    output_dir: str,
    **metrics: Column,
) -> dict[str, Any]:
    """Like `run_inference` on the `text` column, but append to `output_dir` as Parquet and return `metrics`.

    Tasks flush responses periodically and again when interrupted, so a failed job keeps the responses already
    paid for. A retried task may write a duplicate response for the same request.
    """
    if isinstance(model, SparkModel):
        replies, observation = observe_metrics(
            _apply_model(requests, model, reply_type, policy), **metrics
        )
        replies.write.mode("append").parquet(output_dir)
        return observation.get
    output_dir = folders.qualify_path(requests.sparkSession, output_dir)

    def save_batch(replies: pa.RecordBatch) -> None:
        (fs, path), filename = (
            folders.resolve_arrow_path(output_dir),
            f"{uuid.uuid4().hex}.parquet",
        )
        fs.create_dir(path)
        # Readers ignore underscore-prefixed files, so rename only once the write is complete.
        pq.write_table(pa.table(replies), f"{path}/_{filename}", filesystem=fs)
        fs.move(f"{path}/_{filename}", f"{path}/{filename}")

    return dict(
        zip(
            metrics,
            _apply_model(requests, model, reply_type, policy, save_batch)
            .agg(*metrics.values())
            .first(),
        )
    )


def _apply_model(
    requests: DataFrame,
    model: Model,
    reply_type: str,
    policy: CallPolicy,
    save_batch: Callable | None = None,
) -> DataFrame:
    keep_cols = requests.drop("text").columns
    # Model calls are slow enough to justify repartitioning even a few requests, whatever their current distribution.
    num_tasks = (
        policy.concurrency or requests.sparkSession.sparkContext.defaultParallelism
    )
    requests = requests.select(*keep_cols, "text").repartition(num_tasks)
    if not isinstance(model, SparkModel):
        return _call_model_per_partition(
            requests,
            model,
            DataType.fromDDL(reply_type),
            replace(policy, concurrency=num_tasks),
            save_batch,
        )
    predictions = model.transformer.transform(requests).withColumn(
        "reply", F.expr(model.reply).try_cast(reply_type)
    )
    return predictions.select(
        *keep_cols, "reply", F.when(F.col("reply").isNull(), _NO_REPLY).alias("error")
    )


def _call_model_per_partition(
    requests: DataFrame,
    model_factory: ModelFactory,
    reply_type: DataType,
    policy: CallPolicy,
    save_batch: Callable | None,
) -> DataFrame:
    """Run inference, loading the model once per non-empty partition. Per-row errors do not fail the task."""
    limit_arrow_batches(requests.sparkSession)
    arrow_type = to_arrow_type(reply_type)
    schema = (
        StructType(requests.schema.fields[:-1])
        .add("reply", reply_type)
        .add("error", "string")
    )

    def predict(
        model: Callable[[str], Any], rate_limiter: RateLimiter, request: pa.Scalar
    ) -> _Outcome:
        try:
            reply = policy.call(model, request.as_py(), rate_limiter)
            return reply, None if pa.scalar(reply, arrow_type).is_valid else _NO_REPLY
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    def collect_and_flush(
        batch: pa.RecordBatch, outcome_iter: Iterator[tuple[int, _Outcome]]
    ) -> pa.RecordBatch:
        outcomes = {}
        deadline = time.monotonic() + policy.save_every_s
        try:
            for index, outcome in outcome_iter:
                outcomes[index] = outcome
                if time.monotonic() >= deadline:
                    break
        finally:
            replies, errors = (
                [outcome[i] for outcome in outcomes.values()] for i in (0, 1)
            )
            result_batch = batch.drop_columns("text").take(
                pa.array(list(outcomes), pa.int64())
            )
            result_batch = result_batch.append_column(
                "reply", pa.array(replies, arrow_type)
            )
            result_batch = result_batch.append_column(
                "error", pa.array(errors, pa.string())
            )
            if save_batch and outcomes:
                save_batch(result_batch)
        return result_batch

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict_fn = None
        for batch in filter(len, batches):
            predict_fn = predict_fn or partial(
                predict, model_factory(), policy.throttle(policy.concurrency)
            )
            outcome_iter = map_concurrently(predict_fn, batch["text"], policy.in_flight)
            while len(result_batch := collect_and_flush(batch, outcome_iter)):
                yield result_batch

    return requests.mapInArrow(predict_batches, schema)
