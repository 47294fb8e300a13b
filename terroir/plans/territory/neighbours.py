"""Nearest-neighbour and radius searches over areas, by geodesic distance between centres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.codes import AREA_KEYS, is_area, region_id
from terroir.operators.nearest import nearest_candidates
from terroir.operators.ordering import top_per_group
from terroir.operators.proximity import find_pairs_within_radius
from terroir.plans.territory.hierarchy import communes, filter_geolocated

_OUTPUT_COLUMNS = [
    *AREA_KEYS,
    "rank",
    "neighbour_code",
    "neighbour_libelle",
    "distance_m",
]


def find_nearest_in_region(areas: DataFrame, k: int = 8) -> DataFrame:
    """Return each geolocated commune's `k` nearest other communes in the same region, ranked from 1."""
    return _find_k_nearest(filter_geolocated(communes(areas)), region_id("id"), k)


def with_neighbours(areas: DataFrame, k: int = 8) -> DataFrame:
    """Return every area at rank 0, plus `find_nearest_in_region` for communes, for display when an area is opened."""
    return _build_self_pairs(areas).union(find_nearest_in_region(areas, k))


def get_area_with_neighbours(
    areas: DataFrame, level: str, code: str, k: int = 8
) -> DataFrame:
    """Return the `with_neighbours` rows for one area, searching only from that area and only within its region."""
    is_requested = is_area(level, code)
    requested_region = communes(areas.filter(is_requested)).select(
        region_id("id").alias("region")
    )
    region_communes = filter_geolocated(
        communes(areas).join(
            requested_region, region_id("id") == F.col("region"), "left_semi"
        )
    )
    return _build_self_pairs(areas.filter(is_requested)).union(
        _find_k_nearest(region_communes, region_id("id"), k, is_requested)
    )


def find_nearest_at_level(areas: DataFrame, k: int = 5) -> DataFrame:
    """Return every geolocated area at rank 0, plus its `k` nearest neighbours at the same level in any region."""
    geolocated = filter_geolocated(areas)
    return (
        _build_self_pairs(geolocated)
        .union(_find_k_nearest(geolocated, F.col("niveau"), k))
        .drop("neighbour_libelle")
    )


def find_commune_pairs_within_radius(
    areas: DataFrame, radius_m: float = 10_000
) -> DataFrame:
    """Return every ordered pair of communes whose centres are at most `radius_m` apart."""
    return find_pairs_within_radius(
        filter_geolocated(communes(areas)), "code", radius_m
    ).toDF("code", "neighbour_code", "distance_m")


def _build_self_pairs(areas: DataFrame) -> DataFrame:
    return areas.select(*AREA_KEYS, F.lit(0), "code", "libelle", F.lit(0.0)).toDF(
        *_OUTPUT_COLUMNS
    )


def _find_k_nearest(
    areas: DataFrame, scope: Column, k: int, origin_filter: Column | None = None
) -> DataFrame:
    areas = areas.withColumn("scope", scope)
    origins = (areas if origin_filter is None else areas.filter(origin_filter)).select(
        *AREA_KEYS, "scope", "lat", "lon"
    )
    targets = areas.selectExpr(
        "code AS neighbour_code", "libelle AS neighbour_libelle", "scope", "lat", "lon"
    )
    # Each area matches itself, so search for k + 1 neighbours.
    candidates = nearest_candidates(
        origins, targets, k + 1, "neighbour_code", same=["scope"]
    )
    neighbours = candidates.filter(F.col("code") != F.col("neighbour_code"))
    return top_per_group(
        neighbours, AREA_KEYS, ["distance_m", "neighbour_code"], k
    ).select(*_OUTPUT_COLUMNS)
