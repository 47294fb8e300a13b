"""Run parameterized SQL statements."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any],
    **tables: DataFrame
) -> DataFrame:
    """Run `statement`, binding each `:name` placeholder to its value in `parameters`.

    The statement may reference any registered table, or use `{name}` for a DataFrame in `tables`, such as
    one returned by `DatabaseTable.read`. Parameters are bound after parsing, so their values are never
    interpreted as SQL.
    """
    return spark.sql(statement, args=dict(parameters), **tables)
