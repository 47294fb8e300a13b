"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from terroir.sources import folders

_job_cleanup: ContextVar[ExitStack | None] = ContextVar("job_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="terroir-"))
    return sc.getCheckpointDir()


def unique_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized in this scope on exit, so long-running streams do not exhaust storage.

    Intended for jobs that write their results elsewhere and return no DataFrame. Can also be used as a decorator.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_job_cleanup.reset, _job_cleanup.set(cleanup))
        yield


def scratch_folder(spark: SparkSession) -> str:
    """Return a new temporary path, deleted when the enclosing `scratch_scope` exits, or else at application exit."""
    scratch_dir = unique_folder(spark, "scratch")
    filesystem, hadoop_path = folders.resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    if cleanup := _job_cleanup.get():
        cleanup.callback(filesystem.delete, hadoop_path, True)
    else:
        filesystem.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/files"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate `df` once by writing it to a `scratch_folder` and reading it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are collected during the next action, without an extra pass."""
    observation = Observation()
    return (
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
        observation,
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the aggregate metrics collected during the write."""
    df, observation = observe_metrics(df, **metrics)
    return materialize(df), observation.get
