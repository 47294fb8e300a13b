"""Spark session setup, with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One commune can account for a third of a table, so splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs rerun more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Batches of whole pages or texts are copied off-heap several times when sent to a Python worker.
    _ARROW_BATCH_BYTES: str(4 * 2**20),
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "terroir",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a limit is already configured.

    The executor and its Python worker copy each batch off-heap several times. Spark's default limit suits narrow
    rows, but lets batches of whole pages or texts grow to tens of megabytes. Spark reads the limit at execution
    time, so it has to stay set.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, SETTINGS[_ARROW_BATCH_BYTES])
