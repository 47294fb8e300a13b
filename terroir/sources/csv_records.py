"""Split CSV files into records in parallel, with support for multiline quoted fields.

A task that starts mid-file cannot tell whether it is inside quotes, which is why Spark's own reader uses a single task
for such a file. Here, each task speculatively parses its byte range from both initial quote states. A prefix scan over
the file's ranges then resolves the actual state and record offset of each range. Each file is read once, and only the
lines of multiline records are shuffled.
"""

import codecs
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.operators.ordering import with_row_number, with_preceding_sum
from terroir.sources.quoting import QuoteRuns, scan_quote_states
from terroir.workspace import materialize

_RANGE = ["file", "start"]
_RECORD = ["record_no", "file_no", "file_name", "opens_file"]

# Parse state of a line: whether it starts and ends inside quotes, and the running count of records started in its range.
_READING = "struct<continues: boolean, goes_on: boolean, records: bigint>"
_LINES = f"""file string, start bigint, file_name string, line string, range bigint, place bigint,
    if_outside {_READING}, if_inside {_READING}"""
_ENTERED = """file string, file_name string, range bigint, inside boolean, records bigint, records_before bigint,
    lines_before bigint"""


def read_records(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    runaway_bytes: int = 64 * 2**20,
    legacy_encoding: str | None = None,
) -> DataFrame:
    """Read UTF-8 CSV records as `record_no`, `file_no`, `file_name`, `opens_file`, `line_no` and `record_text`.

    Records, and files that contain records, are numbered from 1 in path and line order. `line_no` is the record's first
    line in its file. Empty lines between records are skipped. A quote opens a quoted field only at the field's start,
    and is escaped by doubling inside it. Lines may end in CR, LF or CRLF, normalized to LF inside quotes. Invalid bytes
    become U+FFFD. The result is independent of the byte range size, `spark.sql.files.maxPartitionBytes`. A compressed
    file is a single range unless its codec is splittable.

    If `legacy_encoding` names a single-byte encoding such as `cp1252`, it is the fallback for lines that are not valid
    UTF-8, so a directory may mix spreadsheet exports with other files.

    An unterminated quote extends to the end of its file. To avoid loading all of that into one task, this raises
    ValueError if a multiline record exceeds `runaway_bytes`.
    """
    if len(separator.encode()) != 1 or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate fields")
    metadata_exprs = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_name",
    ]
    line = _decode_line(F.col("value"), legacy_encoding).alias("line")
    raw_lines = spark.read.text(path).select(*map(F.expr, metadata_exprs), line)
    lines = materialize(
        raw_lines.mapInArrow(partial(_scan_ranges, separator=separator), _LINES)
    )
    record_lines = _assign_lines_to_records(
        lines, materialize(_resolve_range_states(lines))
    )
    # Materialize headers with the multiline records so that header queries skip all other lines.
    merged_records = _merge_multiline_records(
        materialize(record_lines.filter("is_part OR opens_file")), runaway_bytes
    )
    single_line_records = record_lines.filter("NOT (is_part OR opens_file)").withColumn(
        "opens_file", F.lit(False)
    )
    return single_line_records.drop("is_part").union(merged_records)


def _decode_line(line: Column, legacy_encoding: str | None) -> Column:
    """Decode a line as UTF-8, falling back to `legacy_encoding` via Latin-1, Spark's only single-byte encoding."""
    if legacy_encoding is None:
        return F.make_valid_utf8(line)
    decoder = codecs.getincrementaldecoder(legacy_encoding)
    latin1 = bytes(range(256)).decode("latin-1")
    charset = [decoder("replace").decode(bytes([n])) for n in range(256)]
    if charset[:128] != list(latin1[:128]) or not all(charset):
        raise ValueError(
            f"{legacy_encoding} does not extend ASCII with one byte per character"
        )
    fallback = F.translate(
        F.decode(line.cast("binary"), "ISO-8859-1"),
        latin1[128:],
        "".join(charset[128:]),
    )
    return F.when(F.is_valid_utf8(line), line).otherwise(fallback)


def _scan_ranges(
    batches: Iterator[pa.RecordBatch], separator: str
) -> Iterator[pa.RecordBatch]:
    """Annotate each line with its `range` ID, position in the range (`place`) and parse state for both initial states.

    A task receives each range complete and in order. File metadata is kept only on the last line of each batch of a range.
    """
    chunks = (lines for batch in batches for lines in _split_by_range(batch))
    ranges = groupby(chunks, lambda lines: [lines[name][0] for name in _RANGE])
    for range_id, (_, range_chunks) in enumerate(
        ranges, TaskContext.get().partitionId() << 32
    ):
        line_offset = 0
        running_state = {"if_outside": (False, 0), "if_inside": (True, 0)}
        for lines in range_chunks:
            indices = np.arange(len(lines))
            text = lines["line"]
            last_row_only = pa.array(indices, mask=indices < indices[-1])
            columns = {
                name: lines[name].take(last_row_only) for name in (*_RANGE, "file_name")
            }
            columns |= {
                "line": text,
                "range": np.full(len(lines), range_id),
                "place": line_offset + indices + 1,
            }
            quote_runs = QuoteRuns.of(text, separator)
            has_text = pc.binary_length(text).to_numpy() > 0
            for name, (in_quotes, record_offset) in running_state.items():
                states = quote_runs.states(in_quotes)
                record_counts = record_offset + np.cumsum(has_text & ~states[:-1])
                parse_state = {
                    "continues": states[:-1],
                    "goes_on": states[1:],
                    "records": record_counts,
                }
                columns[name] = pa.record_batch(parse_state).to_struct_array()
                running_state[name] = states[-1], record_counts[-1]
            line_offset += len(lines)
            yield pa.record_batch(columns)


def _split_by_range(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    range_ends = np.union1d(
        *(pc.run_end_encode(batch[name]).run_ends for name in _RANGE)
    )
    return (batch[start:end] for start, end in pairwise([0, *range_ends.tolist()]))


def _resolve_range_states(lines: DataFrame) -> DataFrame:
    """Resolve whether each `range` starts `inside` quotes, along with its record and line offsets."""
    range_summaries = (
        lines.filter("file IS NOT NULL")
        .groupBy(*_RANGE, "file_name", "range")
        .agg(
            F.max_by("if_outside.goes_on", "place").alias("opens"),
            F.max_by("if_inside.goes_on", "place").alias("stays"),
            F.max("if_outside.records").alias("if_outside"),
            F.max("if_inside.records").alias("if_inside"),
            F.max("place").alias("lines"),
        )
    )
    range_states = materialize(
        range_summaries.groupBy("file").applyInArrow(
            _resolve_file_range_states, _ENTERED
        )
    )
    file_totals = materialize(
        range_states.groupBy("file")
        .agg(F.sum("records").alias("records"))
        .filter("records > 0")
    )
    file_numbers = with_row_number(file_totals.select("file"), [], ["file"], "file_no")
    file_offsets = with_preceding_sum(
        file_totals, [], ["file"], "records", "before_file"
    )
    return (
        range_states.join(file_numbers, "file")
        .join(file_offsets, "file")
        .drop("file", "records")
    )


def _resolve_file_range_states(of_file: pa.Table) -> pa.Table:
    ranges = of_file.sort_by("start")
    in_quotes = scan_quote_states(ranges["opens"], ranges["stays"], False)[:-1]
    line_counts = ranges["lines"].to_numpy()
    record_counts = np.where(in_quotes, ranges["if_inside"], ranges["if_outside"])
    return pa.table(
        {
            **{name: ranges[name] for name in ("file", "file_name", "range")},
            "inside": in_quotes,
            "records": record_counts,
            "records_before": np.cumsum(record_counts) - record_counts,
            "lines_before": np.cumsum(line_counts) - line_counts,
        }
    )


def _assign_lines_to_records(lines: DataFrame, range_states: DataFrame) -> DataFrame:
    """Add record metadata to each line, with `is_part` flagging the lines of multiline records."""
    parse_state = F.expr("IF(inside, if_inside, if_outside)")
    resolved_lines = (
        lines.drop("file_name")
        .join(range_states, "range")
        .withColumn("reading", parse_state)
    )
    return resolved_lines.filter("reading.continues OR line != ''").selectExpr(
        "before_file + records_before + reading.records AS record_no",
        "file_no",
        "file_name",
        "records_before + reading.records = 1 AS opens_file",
        "lines_before + place AS line_no",
        "line AS record_text",
        "reading.continues OR reading.goes_on AS is_part",
    )


def _merge_multiline_records(lines: DataFrame, runaway_bytes: int) -> DataFrame:
    by_record = lines.groupBy(*_RECORD)
    first_line = F.min("line_no").alias("line_no")
    sizes = by_record.agg(
        first_line, F.sum(F.octet_length("record_text") + 1).alias("bytes")
    )
    if oversized := sizes.filter(F.col("bytes") > runaway_bytes).first():
        raise ValueError(
            f"{oversized.file_name}:{oversized.line_no} starts a record of {oversized.bytes} bytes: a quote left open?"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "record_text")))[
        "record_text"
    ]
    return by_record.agg(
        first_line, F.array_join(sorted_lines, "\n").alias("record_text")
    )
