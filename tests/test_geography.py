"""Tests comparing distance queries with brute-force all-pairs implementations."""

import math
import statistics
from collections import Counter
from itertools import batched
from operator import itemgetter

import numpy as np
import pytest

from terroir.plans.amenities.queries import (
    nearest_emergency_facility,
    sale_nearest_amenity,
)
from terroir.plans.crime.queries import crime_hotspot_clusters, crime_vs_neighbours
from terroir.plans.listings.price_map import impute_price_map
from terroir.plans.listings.queries import price_fill_from_neighbours
from terroir.plans.sql import IS_PRICED
from terroir.plans.territory.queries import (
    area_with_neighbours,
    areas_within_radius,
    nearest_at_level,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_dataframe,
    group_rows,
    run_duckdb,
    read_table_rows,
    collect_sorted_tuples,
)

DISTANCE_TOLERANCE = 1e-5


def filter_communes(areas: list[dict]) -> list[dict]:
    return [area for area in areas if area["niveau"] == "commune"]


@pytest.fixture
def areas(data_dir) -> list[dict]:
    return read_table_rows(data_dir, "maillage")


@pytest.fixture
def communes(areas) -> list[dict]:
    return brute_force.filter_geolocated(filter_communes(areas))


@pytest.fixture
def latest_totals(data_dir) -> list[dict]:
    rows = filter_communes(read_table_rows(data_dir, "reputations"))
    return [
        row for row in rows if (row["unite_de_compte"], row["annee"]) == ("all", "2024")
    ]


def build_expected_neighbour_rows(areas: list[dict], group_key, k: int) -> list[dict]:
    rows = []
    for area, distances in zip(
        areas, brute_force.distance_matrix(areas, areas), strict=True
    ):
        pairs = zip(distances.round(5).tolist(), areas, strict=True)
        candidates = [
            (distance, other["code"], other["libelle"])
            for distance, other in pairs
            if other is not area and group_key(other) == group_key(area)
        ]
        rows += [
            make_neighbour_row(area, rank, *candidate)
            for rank, candidate in enumerate(sorted(candidates)[:k], start=1)
        ]
    return rows


def make_neighbour_row(
    area: dict, rank: int, distance: float, code: str, name: str | None
) -> dict:
    neighbour = {
        "neighbour_code": code,
        "neighbour_libelle": name,
        "distance_m": distance,
    }
    return {"niveau": area["niveau"], "code": area["code"], "rank": rank, **neighbour}


def make_self_neighbour_rows(areas: list[dict]) -> list[dict]:
    return [
        make_neighbour_row(area, 0, 0.0, area["code"], area["libelle"])
        for area in areas
    ]


def test_area_with_neighbours(spark, data_dir, areas, communes):
    expected = make_self_neighbour_rows(areas) + build_expected_neighbour_rows(
        communes, lambda area: area["id"][:2], 8
    )
    assert_same_rows(
        area_with_neighbours(spark, data_dir), expected, DISTANCE_TOLERANCE
    )


def test_nearest_at_level(spark, data_dir, areas):
    geolocated_areas = brute_force.filter_geolocated(areas)
    expected = make_self_neighbour_rows(
        geolocated_areas
    ) + build_expected_neighbour_rows(geolocated_areas, lambda area: area["niveau"], 5)
    expected = [brute_force.drop_keys(row, "neighbour_libelle") for row in expected]
    assert_same_rows(nearest_at_level(spark, data_dir), expected, DISTANCE_TOLERANCE)


def test_areas_within_radius(spark, data_dir, communes):
    distances = brute_force.distance_matrix(communes, communes)
    expected = [
        {
            "code": communes[i]["code"],
            "neighbour_code": communes[j]["code"],
            "distance_m": float(distances[i, j]),
        }
        for i, j in np.argwhere(distances <= 10_000)
        if i != j
    ]
    assert_same_rows(areas_within_radius(spark, data_dir), expected, DISTANCE_TOLERANCE)


def test_crime_vs_neighbours(spark, data_dir, communes, latest_totals):
    valid_rate_rows = [
        row
        for row in latest_totals
        if row["taux_pour_mille"] is not None and not math.isnan(row["taux_pour_mille"])
    ]
    rates = {
        code: sum(row["taux_pour_mille"] for row in rows)
        for code, rows in group_rows(valid_rate_rows, "code").items()
    }
    neighbours = group_rows(
        build_expected_neighbour_rows(communes, lambda area: area["id"][:2], 8), "code"
    )
    expected = []
    for code in (commune["code"] for commune in communes):
        neighbour_rates = [
            rates[row["neighbour_code"]]
            for row in neighbours[code]
            if row["neighbour_code"] in rates
        ]
        mean_rate = statistics.fmean(neighbour_rates) if neighbour_rates else None
        relative_rate = rates[code] / mean_rate if mean_rate and code in rates else None
        metrics = {
            "rated_neighbours": len(neighbour_rates),
            "neighbour_rate": mean_rate,
            "relative_rate": relative_rate,
        }
        expected.append({"code": code, "rate": rates.get(code), **metrics})
    assert_same_rows(crime_vs_neighbours(spark, data_dir), expected)


@pytest.mark.parametrize(("min_offences", "radius_m"), [(75, 10_000), (0, 3_500)])
def test_crime_hotspot_clusters(
    spark, data_dir, communes, latest_totals, min_offences, radius_m
):
    offences = Counter()
    for row in latest_totals:
        offences[row["code"]] += row["nombre"] or 0
    hotspots = [
        commune for commune in communes if offences[commune["code"]] >= min_offences
    ]
    edges = [
        (hotspots[i]["code"], hotspots[j]["code"])
        for i, j in np.argwhere(
            brute_force.distance_matrix(hotspots, hotspots) <= radius_m
        )
    ]
    expected = [
        {
            "code": code,
            "offences": offences[code],
            "cluster_code": min(cluster),
            "cluster_size": len(cluster),
            "cluster_offences": sum(offences[member] for member in cluster),
        }
        for code, cluster in brute_force.components(
            [commune["code"] for commune in hotspots], edges
        ).items()
    ]
    assert_same_rows(
        crime_hotspot_clusters(
            spark, data_dir, min_offences=min_offences, radius_m=radius_m
        ),
        expected,
    )


@pytest.mark.parametrize("min_listings", [10, 40])
def test_price_fill_from_neighbours(spark, data_dir, areas, communes, min_listings):
    query = f"SELECT code_commune, median(prix_m2) AS m FROM proprietes WHERE {IS_PRICED} GROUP BY ALL"
    medians = run_duckdb(data_dir, f"{query} HAVING count(*) >= {min_listings}")
    filled = {row["code_commune"]: (row["m"], 0) for row in medians}
    codes = np.array([commune["code"] for commune in communes])
    neighbours = {
        code: codes[row <= 5000]
        for code, row in zip(
            codes, brute_force.distance_matrix(communes, communes), strict=True
        )
    }
    for fill_round in range(1, len(codes)):
        neighbour_prices = {
            code: [filled[n][0] for n in neighbour_codes if n in filled]
            for code, neighbour_codes in neighbours.items()
            if code not in filled
        }
        filled |= {
            code: (statistics.fmean(prices), fill_round)
            for code, prices in neighbour_prices.items()
            if prices
        }
    expected = [
        dict(
            zip(
                ["code", "prix_m2", "fill_round"],
                [area["code"], *filled.get(area["code"], (None, None))],
                strict=True,
            )
        )
        for area in filter_communes(areas)
    ]
    assert_same_rows(
        price_fill_from_neighbours(spark, data_dir, min_listings), expected
    )


def test_imputed_prices_propagate_from_both_ends_of_a_long_chain(spark):
    commune_chain = [
        {"niveau": "commune", "code": f"{n:05d}", "centre": f"[{45 + n * 0.04:.2f}, 5]"}
        for n in range(21)
    ]
    endpoint_listings = [
        {"annonce_id": code, "code_commune": code, "prix_m2": price_m2}
        for code, price_m2 in [("00000", 1e3), ("00020", 3e3)]
    ]
    imputed_df = impute_price_map(
        make_dataframe(spark, "proprietes", endpoint_listings),
        make_dataframe(spark, "maillage", commune_chain),
        min_listings=1,
    )
    assert collect_sorted_tuples(imputed_df) == [
        (f"{n:05d}", 2e3 + 1e3 * np.sign(n - 10), min(n, 20 - n)) for n in range(21)
    ]


def test_nearest_emergency_facility(spark, data_dir, communes):
    facilities = brute_force.facilities(read_table_rows(data_dir, "healthcare_csv"))
    emergency_facilities = [
        row
        for row in facilities
        if row["urgence"] and brute_force.is_valid_coordinate(row["lat"], row["lon"])
    ]
    emergency_facilities.sort(key=lambda row: row["record_no"])
    expected = []
    for commune, distances in zip(
        communes,
        brute_force.distance_matrix(communes, emergency_facilities).round(5),
        strict=True,
    ):
        nearest = emergency_facilities[distances.argmin()]
        nearest_fields = {
            "record_no": nearest["record_no"],
            "nom": nearest["nom"],
            "distance_m": float(distances.min()),
        }
        expected.append({"code": commune["code"], **nearest_fields})
    assert_same_rows(
        nearest_emergency_facility(spark, data_dir), expected, DISTANCE_TOLERANCE
    )


def test_sale_nearest_amenity(spark, data_dir):
    amenity_coords = {
        (
            brute_force.parse_decimal(row["latitude"]),
            brute_force.parse_decimal(row["longitude"]),
        )
        for row in read_table_rows(data_dir, "equipements")
        if (row["typequ"] or "").startswith("C")
    }
    lat, lon = np.array(
        [coord for coord in amenity_coords if brute_force.is_valid_coordinate(*coord)]
    ).T
    rows = map(
        itemgetter("latitude", "longitude", "id_mutation"),
        read_table_rows(data_dir, "valeurs_foncieres"),
    )
    min_distances = {}
    for batch in batched(
        sorted(row for row in rows if brute_force.is_valid_coordinate(*row[:2])), 50
    ):
        points = np.array(batch)
        # 0.05 degrees of latitude is over 5,500 metres anywhere, so the band covers the search radius.
        band_mask = (lat > points[0, 0] - 0.05) & (lat < points[-1, 0] + 0.05)
        distances = brute_force.geodesic_distance(
            points[:, :1], points[:, 1:2], lat[band_mask], lon[band_mask]
        )
        for (_, _, sale_id), amenity_distances in zip(batch, distances, strict=True):
            min_distances[sale_id] = float(
                amenity_distances.min(initial=min_distances.get(sale_id, math.inf))
            )
    expected = [
        {
            "id_mutation": sale_id,
            "distance_m": distance_m if distance_m <= 5000 else None,
        }
        for sale_id, distance_m in min_distances.items()
    ]
    assert_same_rows(
        sale_nearest_amenity(spark, data_dir), expected, DISTANCE_TOLERANCE
    )
