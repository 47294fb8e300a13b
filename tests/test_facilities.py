"""Tests for cleaning healthcare CSV records read from the raw table and from files."""

from datetime import date

import pytest

from terroir.plans.amenities import facilities, festivals, healthcare, queries
from terroir.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    make_dataframe,
    group_rows,
    records,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def raw_records(data_dir) -> list[dict]:
    return sorted(
        read_table_rows(data_dir, "healthcare_csv"), key=lambda row: row["record_no"]
    )


@pytest.fixture(scope="module")
def cleaned(raw_records) -> list[dict]:
    return brute_force.facilities(raw_records)


def to_csv_field(value) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return (
        ""
        if value is None
        else value.isoformat() if isinstance(value, date) else str(value)
    )


def test_cleaning_writes_csv_and_quarantines_overlong_records(
    spark, data_dir, raw_records, cleaned, tmp_path
):
    assert_same_rows(queries.facility_clean(spark, data_dir, str(tmp_path)), cleaned)

    expected = [
        {
            name: to_csv_field(value)
            for name, value in row.items()
            if name != "record_no"
        }
        for row in cleaned
    ]
    assert len(expected[0]) == 27
    assert_same_rows(read_csv_rows(tmp_path / "facilities", ";"), expected)

    data_record_nos = {
        row["record_no"]
        for row in raw_records
        if row["record_text"] and "Type;Nom;" not in row["record_text"]
    }
    overlong_record_nos = sorted(
        data_record_nos - {row["record_no"] for row in cleaned}
    )
    assert overlong_record_nos and collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "record_no"
    ) == [(n,) for n in overlong_record_nos]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_file_input_matches_table_rows_and_order(
    spark, raw_records, cleaned, tmp_path, line_end
):
    for name, rows in group_rows(raw_records, "file_name").items():
        (tmp_path / name).write_bytes(
            "".join(row["record_text"] + line_end for row in rows).encode()
        )
    actual = records(
        facilities.clean(facilities.read_records(spark, str(tmp_path))).orderBy(
            "record_no"
        )
    )
    assert [brute_force.drop_keys(row, "record_no") for row in actual] == [
        brute_force.drop_keys(row, "record_no") for row in cleaned
    ]


@pytest.mark.parametrize("header", ["Type;Nom;Urgence;Opérateur", "Nom;Type;Opérateur"])
def test_rejects_file_with_mismatched_header(spark, tmp_path, header):
    (tmp_path / "old.csv").write_text(";".join(facilities.HEADER), encoding="utf-8")
    (tmp_path / "new.csv").write_text(f"{header}\na;b", encoding="utf-8")
    with pytest.raises(ValueError, match="new.csv"):
        facilities.export(
            facilities.read_records(spark, str(tmp_path)), f"{tmp_path}/output"
        )
    assert not (tmp_path / "output").exists()


def test_facility_supply(spark, data_dir, cleaned):
    latest_by_key = {
        (row["osm_id"], row["record_no"] if row["osm_id"] is None else None): row
        for row in cleaned
    }
    expected = []
    for (departement, facility_type), rows in group_rows(
        latest_by_key.values(), "code_departement", "type"
    ).items():
        capacities, update_dates = (
            [row[name] for row in rows if row[name] is not None]
            for name in ("capacite", "osm_date_maj")
        )
        expected.append(
            {
                "code_departement": departement,
                "type": facility_type,
                "facilities": len(rows),
                "with_emergency": sum(row["urgence"] is True for row in rows),
                "accessible": sum(row["acces_handicapes"] is True for row in rows),
                "capacity": sum(capacities) if capacities else None,
                "last_update": max(update_dates, default=None),
            }
        )
    assert_same_rows(queries.facility_supply(spark, data_dir), expected)


def test_communes_are_retained_when_no_emergency_facilities_exist(spark, odd_dir):
    empty_facilities_df = facilities.clean(make_dataframe(spark, "healthcare_csv", []))
    result = collect_sorted_tuples(
        healthcare.find_nearest_emergency_facility(
            read_table(spark, odd_dir, "maillage"), empty_facilities_df
        )
    )
    assert result and all(row[1:] == (None, None, None) for row in result)


def test_festival_column_names_are_normalized(spark):
    source_columns = [*festivals.COLUMNS, "Code commune"]
    normalized_df = festivals.normalize_column_names(
        spark.createDataFrame([source_columns], source_columns)
    )
    assert records(normalized_df) == [
        {name: source for source, name in festivals.COLUMNS.items()}
    ]
