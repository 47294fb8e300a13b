"""Helpers that parallelize expensive per-row expressions and prevent their re-evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Column metadata set by sources that handle their own partitioning, so that `spread` does not repartition them.
ALREADY_REPARTITIONED = {"spread": True}


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating an expensive expression only once per row.

    The optimizer inlines a column's definition into every downstream filter that references it. It cannot inline
    through a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    The input is shuffled only if its files are too small to fill one split per core. Larger inputs already
    have enough parallelism and keep their scan partitioning.
    """
    if df.isStreaming or any(
        field.metadata == ALREADY_REPARTITIONED for field in df.schema
    ):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_input_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files of `df` without running a job. Returns a very large value if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Repartitioning to an explicit count stops adaptive query execution from coalescing partitions. Coalescing is
    based on bytes read, so it underestimates stages that multiply their rows.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
