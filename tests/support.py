"""Test helpers for building small inputs and comparing results regardless of row order."""

import csv
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from itertools import repeat
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terroir.sources.tables import SCHEMAS

FIXED_TIMESTAMP = datetime(2025, 5, 1, 12, tzinfo=UTC)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing dict fields with null.

    `schema` is a DDL string or the name of an input table.
    """
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from the same inputs as `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def make_stored_object(
    key: str,
    body: str | bytes | None,
    bucket: str = "web-scraping",
    saved_at=FIXED_TIMESTAMP,
) -> dict:
    encoded = body.encode() if isinstance(body, str) else body
    return {
        "object_key": key,
        "bucket_name": bucket,
        "body": encoded,
        "saved_at": saved_at,
    }


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, selecting only `columns` if given."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the input column names of every shuffle exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#\d", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def collect_scan_metric(df: DataFrame, metric_name: str) -> list[int]:
    """Execute the query and return the given metric for each scan. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan")
    )
    return [scan.metrics().apply(metric_name).value() for scan in scans]


def measure_max_output_rows(df: DataFrame) -> int:
    """Execute the query and return the largest output row count of any plan node.

    Adaptive query execution must be disabled.
    """

    def get_max_output_rows(node) -> int:
        row_count = (
            node.metrics().apply("numOutputRows").value()
            if node.metrics().contains("numOutputRows")
            else 0
        )
        return max(
            [
                row_count,
                *(
                    get_max_output_rows(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    df.collect()
    return get_max_output_rows(df._jdf.queryExecution().executedPlan())


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_rows(csv_dir, separator: str = ",") -> list[dict]:
    """Read the rows of all CSV part files in a directory, in file name order."""
    rows = []
    for part_path in sorted(Path(csv_dir).glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows.extend(csv.DictReader(csv_file, delimiter=separator))
    return rows


def group_rows(rows, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def run_duckdb(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return pa.table(connection.sql(statement)).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs have the same columns and multiset of rows, using a relative tolerance for floats."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )
    sorted_inputs = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(*sorted_inputs, strict=True):
        assert all(
            map(_values_equal, got, wanted, repeat(tolerance))
        ), f"{columns}\ngot    {got}\nwanted {wanted}"


def _values_equal(got, wanted, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=tolerance, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted and type(got) is type(wanted)


def _sort_key(row) -> list[tuple]:
    def normalize_value(value):
        if value is None or value != value:
            return (0, str(value))
        return (1, float(f"{value:.7g}") if isinstance(value, float) else value)

    return [
        normalize_value(str(value) if isinstance(value, list | dict) else value)
        for value in row
    ]
