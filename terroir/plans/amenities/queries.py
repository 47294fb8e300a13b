"""Amenity and health-facility queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from terroir.plans.amenities import catalogue, facilities, healthcare, tiles
from terroir.sources.shelves import ShelvedTable
from terroir.sources.tables import read_table, read_tables
from terroir.workspace import unique_folder


def labelled_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every commune's geolocated amenities with their type labels, in display order."""
    return catalogue.rank_for_display(
        *read_tables(spark, data_dir, "equipements", "equipements_type")
    )


def amenity_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amenities by domain for every commune, département and region."""
    return catalogue.count_by_area(
        *read_tables(spark, data_dir, "equipements", "maillage")
    )


def amenity_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_zoom: int = 5,
    max_zoom: int = 14,
    most_markers: int = 50,
) -> DataFrame:
    """Write the amenity map layer to `output`: labelled markers per zoom level and tile, clustered in dense tiles."""
    table = ShelvedTable(spark, output or unique_folder(spark, "amenity-tiles"))
    amenities, types = read_tables(spark, data_dir, "equipements", "equipements_type")
    tiles.publish_layer(
        table, tiles.build_layer(amenities, types, min_zoom, max_zoom, most_markers)
    )
    return tiles.read_layer(table)


def sale_nearest_amenity(
    spark: SparkSession,
    data_dir: str,
    type_prefix: str = catalogue.EDUCATION,
    within_m: float = 5_000,
) -> DataFrame:
    """Compute each geolocated sale's distance to the nearest amenity matching `type_prefix` (schools by default)."""
    raw_sales, amenities = read_tables(
        spark, data_dir, "valeurs_foncieres", "equipements"
    )
    return catalogue.compute_nearest_amenity_distance(
        raw_sales, amenities, type_prefix, within_m
    )


def facility_clean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Parse the raw healthcare records, or the given `csv` files, into a typed table and write it under `output`."""
    records = (
        facilities.read_records(spark, csv)
        if csv
        else read_table(spark, data_dir, "healthcare_csv")
    )
    cleaned, _ = facilities.export(
        records, output or unique_folder(spark, "facilities")
    )
    return cleaned


def facility_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise health facilities per département and type."""
    return healthcare.summarise_facilities(
        facilities.clean(read_table(spark, data_dir, "healthcare_csv"))
    )


def nearest_emergency_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every commune's nearest health facility with an emergency service."""
    areas, records = read_tables(spark, data_dir, "maillage", "healthcare_csv")
    return healthcare.find_nearest_emergency_facility(areas, facilities.clean(records))
