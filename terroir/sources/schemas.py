"""Helpers for DDL schema strings and for conforming DataFrames to them."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string, with all fields nullable."""
    return df.schema.toNullable().toDDL()


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in `schema`, filling any missing from `df` with nulls."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in StructType.fromDDL(schema)
        )
    )


def create_request_table(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with `values` in the given string column and their 1-based position in `line_no`."""
    line_no = pa.array(range(1, len(values) + 1), pa.int64())
    return spark.createDataFrame(
        pa.table({"line_no": line_no, column: pa.array(values, pa.string())})
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)
