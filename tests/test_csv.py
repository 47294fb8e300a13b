"""Tests comparing CSV reads split by byte range with sequential reads. All files, valid or malformed, are synthetic."""

import csv
import gzip
import io
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from terroir.sources import csv_records
from terroir.sources.csv_records import read_records
from terroir.sources.quoting import QuoteRuns
from terroir.sources.text_files import CSV_DIALECT, read_csv
from terroir.workspace import materialize
from tests.support import (
    get_executed_plan,
    records,
    get_shuffled_columns,
    collect_sorted_tuples,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def only_csv_in_ranges(monkeypatch, settings):
    """Restore the default split size after the CSV scan, so derived tables are not read in tiny partitions."""

    def materialize_and_reset(df):
        materialized_df = materialize(df)
        settings({MAX_PARTITION_BYTES_KEY: 2**27})
        return materialized_df

    monkeypatch.setattr(csv_records, "materialize", materialize_and_reset)


def parse_csv_records(text: str, separator: str) -> list[list[str]]:
    return [
        fields
        for fields in csv.reader(io.StringIO(text), delimiter=separator)
        if fields
    ]


def get_record_start_lines(text: str, separator: str) -> list[int]:
    reader = csv.reader(io.StringIO(text), delimiter=separator)
    record_ends = [(0, []), *((reader.line_num, fields) for fields in reader)]
    return [
        previous_end + 1
        for (previous_end, _), (_, fields) in pairwise(record_ends)
        if fields
    ]


@pytest.fixture(scope="module")
def warmed_up():
    """Warm up QuoteRuns, since the first call can far exceed the Hypothesis deadline."""
    QuoteRuns.of(pa.array([""]), ",").states(False)


@pytest.mark.usefixtures("warmed_up")
@given(
    strategies.lists(strategies.text('",é', max_size=8), min_size=1, max_size=8),
    strategies.booleans(),
)
def test_quote_state_at_line_end_matches_sequential_reader(lines, starts_in_quotes):
    reader = csv.reader(
        f"{line}\n" for line in ['"' if starts_in_quotes else "", *lines, ""]
    )
    record_ends = {reader.line_num for _ in reader}
    expected = [line_no not in record_ends for line_no in range(1, len(lines) + 2)]
    assert (
        QuoteRuns.of(pa.array(lines), ",").states(starts_in_quotes).tolist() == expected
    )


@pytest.mark.parametrize(
    ("range_bytes", "separator"), [(97, ";"), (700, "|"), (2**20, "\t")]
)
def test_record_boundaries_match_sequential_reader_for_random_quotes_and_newlines(
    spark, tmp_path, settings, only_csv_in_ranges, range_bytes, separator
):
    rng = random.Random(range_bytes)
    fragments = ["a", "é ", '"', '""', separator, f'{separator}"', "\n", '\n"', "\n\n"]
    texts = ["".join(rng.choices(fragments, k=size)) + "z" for size in (2000, 0, 1500)]
    for file_index, text in enumerate(texts):
        (tmp_path / f"{file_index}.csv").write_text(text, encoding="utf-8")
    (tmp_path / "1 blank.csv").write_text("\n" * 300)
    settings(
        {
            MAX_PARTITION_BYTES_KEY: range_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )

    actual = records(
        read_records(spark, str(tmp_path), separator).coalesce(1).orderBy("record_no")
    )
    expected = [
        (file_index + 1, f"{file_index}.csv", [fields], record_index == 0)
        for file_index, text in enumerate(texts)
        for record_index, fields in enumerate(parse_csv_records(text, separator))
    ]
    assert [row["record_no"] for row in actual] == list(range(1, len(expected) + 1))
    assert [row["line_no"] for row in actual] == [
        line for text in texts for line in get_record_start_lines(text, separator)
    ]
    assert expected == [
        (
            row["file_no"],
            row["file_name"],
            parse_csv_records(row["record_text"], separator),
            row["opens_file"],
        )
        for row in actual
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"], ids=["lf", "crlf", "cr"])
def test_parallel_read_matches_rows_and_positions_of_spark_multiline_reader(
    spark, tmp_path, settings, only_csv_in_ranges, line_end
):
    # The long field spans several byte ranges, and each of its lines looks like a record.
    notes = ["plain", 'a "b", c', "two\nlines", "\n\n", None, " padded "] * 40 + [
        "01004,Val,x\n" * 400
    ]
    with (tmp_path / "cities.csv").open("w", encoding="utf-8-sig", newline="") as file:
        file.write(f" code ,nom,note{line_end}")
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [[f"{index:05}", "Île", note] for index, note in enumerate(notes)]
            + [["short"], "abcde"]
        )
    settings({MAX_PARTITION_BYTES_KEY: 1000})

    sequential_df = spark.read.options(**CSV_DIALECT).csv(
        str(tmp_path), header=True, multiLine=True
    )
    num_partitions = (
        spark.read.text(str(tmp_path)).select(F.spark_partition_id()).distinct().count()
    )
    parallel_df = read_csv(spark, str(tmp_path), position="line")
    assert num_partitions > 8 and parallel_df.columns == ["code", "nom", "note", "line"]
    assert parallel_df.orderBy("line").collect() == [
        (*row, line) for line, row in enumerate(sequential_df.collect(), 1)
    ]


def test_positions_are_consecutive_across_plain_compressed_and_malformed_files(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b'code,nom\n1,"caf\xe9"')
    (tmp_path / "b.csv").write_bytes(b'"code", nom\n')
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b'code,nom\n2,"x\ny"\n'))
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path), position="line")) == [
        ("1", "caf�", 1),
        ("2", "x\ny", 2),
    ]
    (tmp_path / "d.csv").write_bytes(b"code,nom,more\n")
    with pytest.raises(ValueError, match="d.csv differs"):
        read_csv(spark, str(tmp_path))


def test_only_multiline_records_are_shuffled(spark, tmp_path, settings, materialized):
    (tmp_path / "large.csv").write_text(('1,"a,b"\n' * 999 + '2,"c\nd"\n') * 3)
    settings({MAX_PARTITION_BYTES_KEY: 4000})
    materialized_dfs = materialized(csv_records)
    records_df = read_records(spark, str(tmp_path))
    assert records_df.count() == 3000
    assert not any(
        get_shuffled_columns(df) & {"line", "record_text"}
        for df in [*materialized_dfs, records_df]
    )
    assert (
        "record_no" in get_shuffled_columns(records_df)
        and materialized_dfs[-1].count() == 1 + 3 * 2
    )
    assert "if_inside" in get_executed_plan(
        records_df
    ) and "if_inside" not in get_executed_plan(records_df.filter("opens_file"))


def test_blank_files_yield_no_records(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("\n\r\n")
    assert read_records(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="no CSV header"):
        read_csv(spark, str(tmp_path))


def test_unclosed_quote_raises_with_file_and_line(spark, tmp_path, settings):
    (tmp_path / "open.csv").write_text('x,y\n\na,"b\n' + "c,d\n" * 2000)
    settings({MAX_PARTITION_BYTES_KEY: 1000})
    with pytest.raises(ValueError, match="open.csv:3 .*left open"):
        read_records(spark, str(tmp_path), runaway_bytes=3000)


@pytest.mark.parametrize("separator", ["", ";;", "§", '"', "\n"])
def test_rejects_invalid_separators(spark, tmp_path, separator):
    with pytest.raises(ValueError, match="cannot separate"):
        read_records(spark, str(tmp_path), separator)
