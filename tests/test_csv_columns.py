"""Tests for CSV files with differing columns or encodings. All files, valid or malformed, are synthetic."""

import csv
import io
import random

import pytest

from terroir.plans.amenities.facilities import HEADER
from terroir.sources.text_files import read_csv
from tests.support import read_csv_rows, get_shuffled_columns, collect_sorted_tuples


def to_csv_text(rows, separator: str, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="\n", **dialect).writerows(
        rows
    )
    return buffer.getvalue()


def test_column_selection_by_name_matches_sequential_reader(spark, tmp_path):
    rng = random.Random(1)
    selected_columns = ["code", 'a "b|c"', "nom"]
    headers = [
        selected_columns,
        selected_columns[::-1],
        ["more", "nom", "code", "still more", selected_columns[1]],
        [*selected_columns, "more"],
    ]
    expected = []
    for file_index, header in enumerate(headers):
        widths = (rng.randint(1, len(header) + 1) for _ in range(150))
        rows = [
            [
                "".join(rng.choices('aé |"\n\\$', k=rng.randint(0, 5)))
                for _ in range(width)
            ]
            for width in widths
        ]
        text = to_csv_text(
            [header, *rows],
            "|",
            quoting=csv.QUOTE_ALL if file_index % 2 else csv.QUOTE_MINIMAL,
        )
        (tmp_path / f"{file_index}.csv").write_text(text, encoding="utf-8-sig")
        expected += (
            [row[name] or None for name in selected_columns]
            for row in csv.DictReader(io.StringIO(text), delimiter="|")
        )

    result_df = read_csv(
        spark, str(tmp_path), "|", position="line", columns=selected_columns
    )
    assert result_df.columns == [
        *selected_columns,
        "line",
    ] and "_fields" not in get_shuffled_columns(result_df)
    assert result_df.orderBy("line").collect() == [
        (*row, line) for line, row in enumerate(expected, 1)
    ]


def test_handles_padded_and_duplicate_headers_unclosed_final_quote_and_mixed_encodings(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        'nom\xa0, "code" ,nom\nŒuilly – 5 €,1,other\nÎle,"2, é', encoding="cp1252"
    )
    (tmp_path / "b.csv").write_bytes("code,nom\n3,Œuilly 🙂\n".encode() + b"4,\x81\n")
    result_df = read_csv(
        spark, str(tmp_path), columns=["code", "nom"], legacy_encoding="cp1252"
    )
    assert collect_sorted_tuples(result_df) == [
        ("1", "Œuilly – 5 €"),
        ("2, é", "Île"),
        ("3", "Œuilly 🙂"),
        ("4", "�"),
    ]


def test_missing_columns_error_includes_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,nom,url\n1,Val,\n")
    (tmp_path / "b.csv").write_text("nom,Code\nVal,1\n")
    with pytest.raises(ValueError, match="b.csv: it lacks code, url"):
        read_csv(spark, str(tmp_path), columns=["code", "nom", "url"])


def test_selecting_columns_from_blank_files_raises(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("\n")
    with pytest.raises(ValueError, match="no CSV header"):
        read_csv(spark, str(tmp_path), columns=["code"])


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "shift_jis", "cp500"])
def test_rejects_unsupported_legacy_encodings(spark, tmp_path, encoding):
    with pytest.raises(ValueError, match="one byte per character"):
        read_csv(spark, str(tmp_path), legacy_encoding=encoding)


def test_facility_job_reads_spreadsheet_export_with_reordered_columns(
    spark, run, tmp_path
):
    header = ["Remarque", *reversed(HEADER)]
    values = {
        "Type": "hospital",
        "Nom": 'Hôpital "Sud";\nannexe',
        "Urgence": "yes",
        "OSM Point": "45.5, 4.25",
    }
    valid_record = [values.get(name, "") for name in header]
    overlong_record = ["x"] * (len(header) + 1)
    (tmp_path / "export.csv").write_text(
        to_csv_text([header, valid_record, overlong_record], ";"), encoding="cp1252"
    )

    assert (
        run(
            f"clean-facilities --csv {tmp_path}/export.csv --legacy-encoding cp1252 --output {tmp_path}/out"
        )
        == 0
    )
    (cleaned_row,) = read_csv_rows(tmp_path / "out" / "facilities", ";")
    non_empty_fields = {name: value for name, value in cleaned_row.items() if value}
    assert non_empty_fields == {
        "type": "hospital",
        "nom": values["Nom"],
        "urgence": "true",
        "lat": "45.5",
        "lon": "4.25",
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_sorted_tuples(quarantine_df, "line_no", "record_text") == [
        (4, ";".join(overlong_record))
    ]
