"""Readers and writers for the CSV and JSON formats used by open-data portals and spreadsheets."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.evaluation import with_column_once
from terroir.sources.csv_columns import HEADER_PADDING, align_columns
from terroir.sources.csv_records import read_records

# Standard CSV: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    position: str | None = None,
    columns: Sequence[str] | None = None,
    legacy_encoding: str | None = None,
) -> DataFrame:
    """Read CSV files with headers, splitting each file across multiple tasks.

    All columns are read as strings to preserve leading zeros in codes. Header names are trimmed, short records are
    padded with nulls, and extra fields are dropped.

    If `position` is given, add a 1-based row number column with that name, ordered by file name and line.
    If `columns` is given, select them by name from each file; otherwise all files must have the same header.
    Raises ValueError if a header is missing or mismatched. See `read_records` for `legacy_encoding`.
    """
    records = read_records(spark, path, separator, legacy_encoding=legacy_encoding)
    if columns is not None:
        records = align_columns(records, columns, separator)
    first_header = records.filter("opens_file AND file_no = 1").first()
    if first_header is None:
        raise ValueError(f"no CSV header in {path}")
    names = [
        name.strip(HEADER_PADDING)
        for name in next(csv.reader([first_header.record_text], delimiter=separator))
    ]
    fields = [f"field_{i}" for i in range(len(names) + 1)]
    schema = F.lit(", ".join(f"{field} string" for field in fields))
    parsed = with_column_once(
        records,
        "fields",
        F.from_csv("record_text", schema, {**CSV_DIALECT, "sep": separator}),
    )

    header = F.array(
        *(
            F.btrim(F.concat_ws("", f"fields.{field}"), F.lit(HEADER_PADDING))
            for field in fields
        )
    )
    if mismatch := parsed.filter(
        F.col("opens_file") & (header != F.lit([*names, ""]))
    ).first():
        raise ValueError(
            f"the header of {mismatch.file_name} differs from that of {first_header.file_name}"
        )
    value_cols = [
        F.col("fields")[field].alias(name) for field, name in zip(fields, names)
    ]
    position_cols = (
        [(F.col("record_no") - F.col("file_no")).alias(position)] if position else []
    )
    return parsed.filter("NOT opens_file").select(*value_cols, *position_cols)


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write UTF-8 CSV to a new directory, with headers, ISO dates and nulls as empty fields.

    If `df` is sorted, reading the part files in name order preserves the sort order.
    """
    df.write.options(**CSV_DIALECT).csv(
        path, sep=separator, header=True, nullValue="", dateFormat="yyyy-MM-dd"
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines to a new directory, omitting null fields."""
    df.write.json(path, ignoreNullFields=True)


def read_json(
    spark: SparkSession, path: str, schema: str, as_array: bool = False
) -> DataFrame:
    """Read JSON Lines, or one JSON array per file if `as_array` is set. Fails on malformed input."""
    return spark.read.json(path, schema=schema, multiLine=as_array, mode="FAILFAST")
