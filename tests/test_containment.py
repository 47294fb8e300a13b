"""Test the point-in-polygon join against brute-force ray casting."""

import math
import random

from terroir.operators import containment
from terroir.operators.containment import points_in_polygons
from tests.support import make_dataframe, records, collect_sorted_tuples

POINTS = "lat double, lon double"
POLYGONS = "name int, rings array<array<array<double>>>"


def ring(lat: float, lon: float, radii: list[float]) -> list[list[float]]:
    angle_step = 2 * math.pi / len(radii)
    return [
        [
            lat + radius * math.sin(i * angle_step),
            lon + radius * math.cos(i * angle_step),
        ]
        for i, radius in enumerate(radii)
    ]


def is_inside(lat: float, lon: float, vertices: list[list[float]]) -> bool:
    edges = zip(vertices, vertices[1:] + vertices[:1])
    return (
        sum(
            (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
            for (y1, x1), (y2, x2) in edges
        )
        % 2
        == 1
    )


def test_join_matches_ray_casting_for_random_polygons_with_holes(spark):
    rng, polygons = random.Random(8), []
    for polygon_id in range(30):
        lat, lon, size = rng.uniform(-3, 3), rng.uniform(-3, 3), rng.choice([0.3, 1, 4])
        rings = [
            ring(
                lat,
                lon,
                [rng.uniform(0.3, 1) * size for _ in range(rng.choice([3, 12, 200]))],
            )
        ]
        # Holes may overlap or extend beyond the exterior ring. Shuffle every fifth exterior ring to self-intersect.
        rings += (
            ring(lat + rng.uniform(-size, size) / 2, lon, [size / 3] * 7)
            for _ in range(polygon_id % 4)
        )
        if polygon_id % 5 == 0:
            rng.shuffle(rings[0])
        polygons.append(
            (polygon_id, [vertices + vertices[: polygon_id % 2] for vertices in rings])
        )
    polygons += [
        (30, []),
        (31, [[[0.0, 0.0], [0.0, 1.0], [0.0, 2.0]]]),
        (32, [ring(0, 0, [200] * 4), []]),
    ]
    points = [(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(1000)]
    points += [(lat, lon - 0.01) for lat, lon in polygons[2][1][0]]

    actual_df = points_in_polygons(
        make_dataframe(spark, POINTS, points), make_dataframe(spark, POLYGONS, polygons)
    )
    assert sorted(collect_sorted_tuples(actual_df)) == sorted(
        (*point, polygon_id)
        for point in points
        for polygon_id, rings in polygons
        if rings
        and is_inside(*point, rings[0])
        and not any(is_inside(*point, hole) for hole in rings[1:])
    )


def test_band_index_limits_candidate_edges_for_detailed_polygon(spark, monkeypatch):
    edge_counts = []
    original_bands = containment._bands

    def bands_spy(polygons_df):
        bands_df = original_bands(polygons_df)
        edge_counts.extend(len(band["_edges"]) for band in records(bands_df))
        return bands_df

    monkeypatch.setattr(containment, "_bands", bands_spy)
    circle_df = make_dataframe(spark, POLYGONS, [(1, [ring(46, 2, [0.1] * 4000)])])
    assert (
        points_in_polygons(
            make_dataframe(spark, POINTS, [(46.0, 2.0)]), circle_df
        ).count()
        == 1
    )
    assert sum(edge_counts) / len(edge_counts) < 8 and sum(edge_counts) < 2 * 4000
