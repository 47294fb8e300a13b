"""Clean the open-data CSV of health facilities into a typed table.

The input is one row per CSV record, (`record_no`, `file_name`, `record_text`), headers included.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terroir.functions.dates import parse_mixed_date
from terroir.functions.numbers import DECIMAL_PATTERN, parse_integer
from terroir.functions.text import WHITE_SPACE_PATTERN, trim_whitespace
from terroir.operators.evaluation import with_column_once, spread
from terroir.sources import csv_records
from terroir.sources.appendable import set_aside
from terroir.sources.csv_columns import BYTE_ORDER_MARK, field_pattern, align_columns
from terroir.sources.text_files import CSV_DIALECT, write_csv
from terroir.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

SEPARATOR = ";"

# Source header names, in order, mapped to output column names.
HEADER = {
    "Type": "type",
    "Nom": "nom",
    "Opérateur": "operateur",
    "Urgence": "urgence",
    "Accès handicapés": "acces_handicapes",
    "Heures d'ouverture": "heures_ouverture",
    "Capacité": "capacite",
    "Bénéficiaire": "beneficiaire",
    "Téléphone": "telephone",
    "No. FINESS": "no_finess",
    "Type FINESS": "type_finess",
    "No. NAF": "no_naf",
    "No. SIRET": "no_siret",
    "Commune": "commune",
    "Code Commune": "code_commune",
    "Département": "departement",
    "Code Département": "code_departement",
    "Région": "region",
    "Code Région": "code_region",
    "OSM Point": "osm_point",
    "OSM Id": "osm_id",
    "OSM URL": "osm_url",
    "OSM Date création": "osm_date_creation",
    "OSM Date mise à jour": "osm_date_maj",
    "OSM Versions": "osm_versions",
    "OSM Contributeurs": "osm_contributeurs",
}

_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in HEADER.values())
_DIALECT = {**CSV_DIALECT, "sep": SEPARATOR}
_FIELD = field_pattern(SEPARATOR)


@dataclass(frozen=True)
class FacilityReport:
    """Written and quarantined row counts for one run of the facility job."""

    facilities_written: int
    records_set_aside: int


def read_records(
    spark: SparkSession, path: str, legacy_encoding: str | None = None
) -> DataFrame:
    """Read CSV files as records, ordered by file name and line number. Quoted fields may span lines.

    Each record keeps its `line_no` so that quarantined records can be traced to their source. Columns may appear in
    any order, and extra columns are allowed. Raises ValueError if a file does not start with a header that contains
    all required columns.
    """
    records = csv_records.read_records(
        spark, path, SEPARATOR, legacy_encoding=legacy_encoding
    )
    records = align_columns(records, list(HEADER), SEPARATOR, keep_overlong=True)
    return records.select("record_no", "file_name", "line_no", "record_text")


def is_header() -> Column:
    """Return whether a record is a header row, with or without a byte-order mark."""
    return F.col("record_text").rlike(rf"\A{BYTE_ORDER_MARK}?Type;Nom;")


def has_too_many_fields() -> Column:
    """Return whether a record has more fields than the header, including empty ones that a CSV reader would drop."""
    return F.col("record_text").rlike(rf"\A(?:{_FIELD}{SEPARATOR}){{{len(HEADER)}}}")


def check_headers(records: DataFrame) -> None:
    """Raise ValueError if a header has unexpected column names or order, since fields are parsed by position."""
    header_text = trim_whitespace(F.replace("record_text", F.lit(BYTE_ORDER_MARK)))
    if unexpected := records.filter(
        is_header() & (F.replace(header_text, F.lit('"')) != SEPARATOR.join(HEADER))
    ).first():
        raise ValueError(
            f"unexpected header in {unexpected.file_name}: {unexpected.record_text}"
        )


def clean(records: DataFrame) -> DataFrame:
    """Parse each data record into a typed row. Short records are padded with nulls; unparseable values become null."""
    data_records = spread(records).filter(
        (F.col("record_text") != "") & ~is_header() & ~has_too_many_fields()
    )
    parsed = with_column_once(
        data_records,
        "fields",
        F.from_csv("record_text", F.lit(_FIELDS_SCHEMA), _DIALECT),
    )
    point_pattern = rf"\A{WHITE_SPACE_PATTERN}*({DECIMAL_PATTERN}){WHITE_SPACE_PATTERN}*,{WHITE_SPACE_PATTERN}*({DECIMAL_PATTERN}){WHITE_SPACE_PATTERN}*\z"
    typed_columns = {
        "urgence": _parse_boolean("urgence"),
        "acces_handicapes": _parse_boolean("acces_handicapes"),
        "capacite": F.regexp_extract("capacite", "[0-9]+", 0).try_cast("bigint"),
        "osm_id": parse_integer("osm_id"),
        "osm_date_creation": parse_mixed_date(trim_whitespace("osm_date_creation")),
        "osm_date_maj": parse_mixed_date(trim_whitespace("osm_date_maj")),
        "osm_versions": parse_integer("osm_versions"),
        "lat": F.regexp_extract("osm_point", point_pattern, 1).try_cast("double"),
        "lon": F.regexp_extract("osm_point", point_pattern, 2).try_cast("double"),
    }
    return (
        parsed.select("record_no", "fields.*")
        .withColumns(typed_columns)
        .drop("osm_point")
    )


def export(records: DataFrame, output: str) -> tuple[DataFrame, FacilityReport]:
    """Write the cleaned table as CSV to `output/facilities` and records with extra fields to `output/quarantine`."""
    check_headers(records)
    cleaned, metrics = materialize_with_metrics(clean(records), count=F.count("*"))
    write_csv(cleaned.drop("record_no"), f"{output}/facilities", SEPARATOR)
    quarantined_count = set_aside(
        records.filter(has_too_many_fields()), f"{output}/quarantine", ["record_no"]
    )
    report = FacilityReport(metrics["count"], quarantined_count)
    log.info("%s", report)
    return cleaned, report


def _parse_boolean(column: str) -> Column:
    """Parse yes/no as a boolean and anything else as null. A cast would also accept `1` and `true`."""
    normalized = F.lower(trim_whitespace(column))
    return F.when(normalized == "yes", True).when(normalized == "no", False)
