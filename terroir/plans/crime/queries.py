"""Crime queries over a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from terroir.functions.codes import COMMUNE
from terroir.plans.crime import rollup, series, shares, surroundings
from terroir.plans.crime.colours import BANDS
from terroir.plans.crime.series import LATEST_YEAR
from terroir.plans.territory.hierarchy import build_commune_hierarchy
from terroir.sources.schemas import create_request_table
from terroir.sources.tables import SCHEMAS, read_table, read_tables
from terroir.workspace import unique_folder


def crime_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every area's yearly offence series per counting unit."""
    return series.aggregate_by_year(read_table(spark, data_dir, "reputations"))


def crime_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every offence series with its minimum, maximum, mean and changes over time."""
    return series.summarise_trends(read_table(spark, data_dir, "reputations"))


def crime_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the stored totals, which determine the map colours, and their detail rows."""
    return series.audit_totals(read_table(spark, data_dir, "reputations"))


def crime_rollup_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up commune detail rows into an offence table covering all three levels, including the `all` totals.

    The table is written to `output/reputations.parquet`, and invalid detail rows to `output/quarantine`.
    """
    output = output or unique_folder(spark, "crime-rollup")
    offences, areas = read_tables(spark, data_dir, "reputations", "maillage")
    hierarchy = build_commune_hierarchy(areas)
    aggregated = rollup.roll_up_offences(offences, hierarchy)
    table_path = f"{output}/reputations.parquet"
    rollup.write_offences(aggregated, table_path)
    rollup.find_invalid_detail(offences, hierarchy).write.parquet(
        f"{output}/quarantine"
    )
    return spark.read.schema(aggregated.schema).parquet(table_path)


def crime_level_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total offences per level and year, the denominator of every share on the map."""
    return shares.compute_level_totals(read_table(spark, data_dir, "reputations"))


def crime_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's share of its level's offences and its map colour, for every area and year with data."""
    return shares.compute_area_shares(read_table(spark, data_dir, "reputations"))


def crime_share_for_codes(
    spark: SparkSession,
    data_dir: str,
    level: str = COMMUNE,
    year: str = LATEST_YEAR,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Look up crime shares and colours for `codes` in request order, defaulting to the codes in the city list."""
    requests = (
        read_table(spark, data_dir, "villes")
        if codes is None
        else create_request_table(spark, "code", codes)
    )
    return shares.get_shares_for_codes(
        requests, "line_no", read_table(spark, data_dir, "reputations"), level, year
    )


def crime_choropleth(
    spark: SparkSession,
    data_dir: str,
    year: str = LATEST_YEAR,
    offence_table: str | None = None,
) -> DataFrame:
    """Colour every area by its share of its level's offences, using the stored table or a rebuilt `offence_table`.

    The legend is attached as metadata on the `color` column; `colours.build_legend` returns it as a DataFrame.
    """
    legend = {
        "bounds": [bound for bound, _ in BANDS],
        "colors": [colour for _, colour in BANDS],
    }
    offences = spark.read.schema(SCHEMAS["reputations"]).parquet(
        offence_table or f"{data_dir}/reputations.parquet"
    )
    return shares.build_choropleth(
        read_table(spark, data_dir, "maillage"), offences, year
    ).withMetadata("color", legend)


def crime_map_legend(
    spark: SparkSession, data_dir: str, year: str = LATEST_YEAR
) -> DataFrame:
    """Build the crime map legend for each level, with area and offence counts per colour band."""
    return shares.count_by_colour_band(
        *read_tables(spark, data_dir, "maillage", "reputations"), year
    )


def map_drilldown(
    spark: SparkSession, data_dir: str, year: str = LATEST_YEAR
) -> DataFrame:
    """Precompute the map's drill-down view for each region and département."""
    return shares.build_drilldown(
        *read_tables(spark, data_dir, "maillage", "reputations"), year
    )


def crime_vs_neighbours(
    spark: SparkSession, data_dir: str, year: str = LATEST_YEAR
) -> DataFrame:
    """Compare each commune's offence rate with that of its neighbours on the map."""
    return surroundings.compare_neighbour_rates(
        *read_tables(spark, data_dir, "maillage", "reputations"), year
    )


def crime_hotspot_clusters(
    spark: SparkSession,
    data_dir: str,
    year: str = LATEST_YEAR,
    min_offences: int = 75,
    radius_m: float = 10_000,
) -> DataFrame:
    """Cluster nearby high-crime communes into connected hotspots."""
    areas, offences = read_tables(spark, data_dir, "maillage", "reputations")
    return surroundings.find_hotspots(areas, offences, year, min_offences, radius_m)
