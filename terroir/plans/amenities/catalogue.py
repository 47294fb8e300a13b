"""Public amenities: labelled lists, counts by area, and distances from sold properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS
from terroir.functions.geo import is_valid_coordinate
from terroir.functions.numbers import parse_decimal
from terroir.operators.joins import join_lookup
from terroir.operators.nearest import nearest_candidates
from terroir.operators.ordering import nulls_last, with_row_number_for_duplicates
from terroir.plans.territory.hierarchy import (
    expand_to_all_levels,
    build_commune_hierarchy,
)
from terroir.workspace import materialize

# The first letter of a type code identifies its domain.
ALL_DOMAINS, EDUCATION = "all", "C"

DISPLAY_ORDER = ["typequ", "nom", "longitude", "latitude"]


def filter_geolocated(amenities: DataFrame) -> DataFrame:
    """Keep amenities with a commune code and non-empty coordinates. The coordinates are not validated."""
    return amenities.filter(
        F.col("code_commune").isNotNull()
        & (F.col("longitude") != "")
        & (F.col("latitude") != "")
    )


def with_type_labels(amenities: DataFrame, amenity_types: DataFrame) -> DataFrame:
    """Add each amenity's type label as `lib_mod`, or null if the type is not in the lookup table."""
    return amenities.join(
        amenity_types.select(F.col("cod_mod").alias("typequ"), "lib_mod"),
        "typequ",
        "left",
    )


def rank_for_display(amenities: DataFrame, amenity_types: DataFrame) -> DataFrame:
    """Label each commune's geolocated amenities and rank them by type and name. Duplicates are retained."""
    geolocated = filter_geolocated(amenities).select("code_commune", *DISPLAY_ORDER)
    ranked = with_row_number_for_duplicates(
        geolocated, ["code_commune"], nulls_last(*DISPLAY_ORDER), "position"
    )
    labelled = with_type_labels(ranked, amenity_types)
    return labelled.select(
        "code_commune", "position", "typequ", "lib_mod", "nom", "longitude", "latitude"
    )


def count_by_area(amenities: DataFrame, areas: DataFrame) -> DataFrame:
    """Count distinct amenities, distinct types and communes with at least one amenity, per area and domain."""
    type_counts = amenities.distinct().groupBy("code_commune", "typequ").count()
    all_domains = F.lit(ALL_DOMAINS)
    type_domain = F.substring("typequ", 1, 1)
    domains = F.when(type_domain != "", F.array(all_domains, type_domain)).otherwise(
        F.array(all_domains)
    )
    with_domain = type_counts.withColumn("domain", F.explode(domains))
    # Computing both distinct counts in one aggregation would triple the number of shuffled rows.
    commune_counts = with_domain.groupBy("code_commune", "domain").agg(
        F.sum("count").alias("count")
    )
    hierarchy = build_commune_hierarchy(areas)
    keys = [*AREA_KEYS, "domain"]
    totals = (
        expand_to_all_levels(commune_counts, hierarchy)
        .groupBy(*keys)
        .agg(F.sum("count"), F.count("*"))
    )
    distinct_type_counts = (
        expand_to_all_levels(with_domain, hierarchy)
        .groupBy(*keys)
        .agg(F.count_distinct("typequ").alias("types"))
    )
    return (
        totals.toDF(*keys, "amenities", "communes")
        .join(distinct_type_counts, keys)
        .select(*keys, "amenities", "types", "communes")
    )


def compute_nearest_amenity_distance(
    raw_sales: DataFrame,
    amenities: DataFrame,
    type_prefix: str = EDUCATION,
    within_m: float = 5_000,
) -> DataFrame:
    """Return each geolocated sale's distance to the nearest `type_prefix` amenity, or null if none is within `within_m`."""
    amenity_points = (
        amenities.filter(F.col("typequ").startswith(type_prefix))
        .select(
            parse_decimal("latitude").alias("lat"),
            parse_decimal("longitude").alias("lon"),
            "typequ",
        )
        .filter(is_valid_coordinate("lat", "lon"))
    )
    lots = raw_sales.selectExpr(
        "id_mutation", "latitude AS lat", "longitude AS lon"
    ).filter(is_valid_coordinate("lat", "lon"))
    # Deduplicate coordinates so that duplicate rows, lots in the same building and resales share one search.
    sale_points = materialize(lots.select("lat", "lon").distinct())
    candidates = nearest_candidates(
        sale_points, amenity_points, 1, "typequ", within_m=within_m
    )
    nearest_distances = candidates.groupBy("lat", "lon").agg(
        F.min("distance_m").alias("distance_m")
    )
    lot_distances = join_lookup(lots, nearest_distances, ["lat", "lon"], "left")
    return lot_distances.groupBy("id_mutation").agg(
        F.min("distance_m").alias("distance_m")
    )
