"""Align CSV files with different columns to a common order, using each file's header.

Publishers add and reorder columns between exports. Headers are parsed into a table of column positions, one row per
file, which is joined to the records. Headers are never collected to one node, and aligned files are not rewritten.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.text import WHITE_SPACE
from terroir.operators.evaluation import with_column_once
from terroir.workspace import materialize_with_metrics

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER_PADDING = WHITE_SPACE + BYTE_ORDER_MARK

# Matches a quoted field up to, but not including, its closing quote.
_QUOTED_FIELD_PREFIX = '"(?:[^"]++|"")*+'


def field_pattern(separator: str) -> str:
    """Return a regex that matches one raw CSV field, including its quotes."""
    return rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+[^\x{ord(separator):02X}]*+'


def align_columns(
    records: DataFrame,
    columns: Sequence[str],
    separator: str,
    keep_overlong: bool = False,
) -> DataFrame:
    """Rewrite the output of `csv_records.read_records` so every file has exactly `columns`, in that order.

    Header names are trimmed and matched exactly; for duplicate names, the first is used. Other columns are dropped,
    and short records are padded with empty fields. A record with more fields than its header may be truncated, unless
    `keep_overlong` is set, which leaves it unchanged. Raises ValueError if a file is missing any of the columns.
    """
    if not columns or len(set(columns)) < len(columns):
        raise ValueError("name one or more columns, each of them once")
    with_layout = records.join(
        _get_header_layouts(records, list(columns), separator), "file_no"
    )
    with_fields = with_column_once(
        with_layout,
        "_fields",
        F.when(~F.col("_in_order"), _extract_raw_fields(separator)),
    )
    aligned_fields = F.transform(
        "_places",
        lambda position: _close_unterminated_quote(F.get("_fields", position)),
    )
    keep_original = F.col("_in_order") | (
        F.lit(keep_overlong) & (F.size("_fields") > F.col("_width"))
    )
    text = (
        F.when(F.col("opens_file"), _format_header(columns, separator))
        .when(keep_original, F.col("record_text"))
        .otherwise(F.array_join(aligned_fields, separator, ""))
    )
    return with_fields.withColumn("record_text", text).select(*records.columns)


def _get_header_layouts(
    records: DataFrame, columns: list[str], separator: str
) -> DataFrame:
    """Return column positions (`_places`), field count (`_width`) and an alignment flag (`_in_order`) per `file_no`."""
    headers = with_column_once(
        records.filter("opens_file"),
        "names",
        F.transform(_extract_raw_fields(separator), _parse_column_name),
    )
    expected_cols = F.lit(columns)
    layouts = headers.select(
        "file_no",
        F.transform(
            expected_cols,
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        ).alias("_places"),
        F.size("names").alias("_width"),
        (F.col("names") == expected_cols).alias("_in_order"),
        F.struct(
            "file_name", F.array_except(expected_cols, "names").alias("names")
        ).alias("lacking"),
    )
    first_error = F.min(F.when(F.size("lacking.names") > 0, F.col("lacking")))
    error_message = F.concat(
        first_error["file_name"],
        F.lit(": it lacks "),
        F.array_join(first_error["names"], ", "),
    )
    layouts, metrics = materialize_with_metrics(layouts, fault=error_message)
    if metrics["fault"]:
        raise ValueError(f"unexpected header in {metrics['fault']}")
    return layouts.drop("lacking")


def _extract_raw_fields(separator: str) -> Column:
    prefixed_text = F.concat(F.lit(separator), "record_text")
    return F.regexp_extract_all(
        prefixed_text, F.lit(rf"\x{ord(separator):02X}({field_pattern(separator)})")
    )


def _close_unterminated_quote(field: Column) -> Column:
    """Add the closing quote that a file's last field may lack, so it cannot absorb other fields after reordering."""
    return F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PREFIX}\z", '$0"')


def _parse_column_name(field: Column) -> Column:
    trimmed = F.btrim(field, F.lit(HEADER_PADDING))
    unquoted = F.replace(
        F.regexp_extract(trimmed, r'(?s)\A"(.*?)"?\z', 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        trimmed.startswith('"'), F.btrim(unquoted, F.lit(HEADER_PADDING))
    ).otherwise(trimmed)


def _format_header(columns: Sequence[str], separator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerow(columns)
    return buffer.getvalue().removesuffix("\r\n")
