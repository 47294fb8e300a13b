"""Tests for spatial joins and connected components against brute-force implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from terroir.functions.geo import vector_column_names, chord_length
from terroir.operators import components, grid
from terroir.operators.components import connected_components
from terroir.operators.nearest import nearest_candidates
from terroir.operators.proximity import find_pairs_within_radius, cluster_by_proximity
from terroir.plans.amenities.catalogue import compute_nearest_amenity_distance
from tests import brute_force
from tests.support import (
    make_dataframe,
    group_rows,
    records,
    get_shuffled_columns,
    collect_sorted_tuples,
)

PLACES_SCHEMA = "id int, lat double, lon double"

pytestmark = pytest.mark.usefixtures("many_tasks")


def scattered(rng: random.Random, points_per_cluster: int) -> list[dict]:
    """Generate dense, coincident and millimetre-scale clusters, antimeridian and polar points, and an outlier."""
    clusters = [
        (46.5, 2.5, 0.001),
        (46.5, 2.5, 0.3),
        (46.6, 2.6, 0),
        (46.4, 2.4, 1e-8),
        (60, 180, 0.1),
        (89.95, 0, 0.05),
    ]
    points = [
        (
            lat + rng.uniform(-jitter, jitter),
            (lon + rng.uniform(-jitter, jitter) + 180) % 360 - 180,
        )
        for lat, lon, jitter in clusters
        for _ in range(points_per_cluster)
    ]
    points += [(90.0, 77.0), (89.99, -170.0), (-17.0, 55.0)]
    return [{"id": i, "lat": lat, "lon": lon} for i, (lat, lon) in enumerate(points)]


def to_cluster_sets(
    rows: list[dict], member_col: str, label_col: str
) -> set[frozenset]:
    return {
        frozenset(row[member_col] for row in group)
        for group in group_rows(rows, label_col).values()
    }


@pytest.mark.parametrize(("k", "within_m"), [(1, None), (4, None), (1, 5000.0)])
def test_candidates_include_k_nearest_when_cells_are_subdivided(spark, k, within_m):
    origins = scattered(random.Random(1), 25)
    targets = scattered(random.Random(2), 60)[:-1]
    targets_df = make_dataframe(spark, PLACES_SCHEMA, targets).withColumnRenamed(
        "id", "target"
    )
    candidates = nearest_candidates(
        make_dataframe(spark, PLACES_SCHEMA, origins),
        targets_df,
        k,
        "target",
        within_m=within_m,
        cell_capacity=16,
    )
    candidates_by_origin = group_rows(records(candidates), "id")

    for origin, exact_distances in zip(
        origins, brute_force.distance_matrix(origins, targets), strict=True
    ):
        ranked = sorted(
            (row["distance_m"], row["target"])
            for row in candidates_by_origin[origin["id"]]
        )
        assert len({target for _, target in ranked}) == len(ranked)
        expected = [
            d for d in np.sort(exact_distances)[:k] if within_m is None or d <= within_m
        ]
        assert [distance for distance, _ in ranked[:k]] == pytest.approx(
            expected, rel=1e-5, abs=2e-6
        )


def test_nearest_candidates_prunes_distant_dense_cluster(spark):
    rng = random.Random(3)
    origins = [(i, rng.uniform(40, 50), rng.uniform(5, 15)) for i in range(200)]
    targets = [(i, rng.gauss(46.5, 0.01), rng.gauss(2.5, 0.01)) for i in range(5000)]
    targets_df = make_dataframe(spark, "target int, lat double, lon double", targets)
    candidates = nearest_candidates(
        make_dataframe(spark, PLACES_SCHEMA, origins),
        targets_df,
        1,
        "target",
        cell_capacity=16,
    )
    assert 200 <= candidates.count() < 200 * 5000 / 20


def test_nearest_candidates_is_empty_without_targets(spark):
    places = make_dataframe(spark, PLACES_SCHEMA, [(1, 46.0, 2.0)])
    assert nearest_candidates(
        places, places.withColumnRenamed("id", "target").limit(0), 1, "target"
    ).isEmpty()


@pytest.mark.parametrize("metres", [0.001, 100.0, 5000.0, 3_000_000.0])
def test_surface_search_prunes_cells_without_missing_matches(spark, metres):
    max_chord = grid.max_chord_length(metres)
    axis_points = [(-1, 0.0, 0.0), (-2, 0.0, 1e-9), (-3, 0.0, 90.0), (-4, -90.0, 0.0)]
    places = make_dataframe(
        spark, PLACES_SCHEMA, [*scattered(random.Random(7), 40), *axis_points]
    )
    level = grid.level_for_radius(max_chord)
    origins = grid.with_vector(places, "_origin").withColumns(
        {"_reach": F.lit(max_chord), "_level": F.lit(level)}
    )
    targets = grid.assign_cells(
        grid.with_vector(places, "_target"), "_target", [level]
    ).select("_cell", *vector_column_names("_target"))
    expected_pairs = origins.crossJoin(targets).filter(
        chord_length("_origin", "_target") <= max_chord
    )
    surface_cells = set(
        collect_sorted_tuples(
            grid.explode_nearby_cells(origins, "_origin", on_surface=True),
            "id",
            "_cell",
        )
    )
    bbox_cells = set(
        collect_sorted_tuples(
            grid.explode_nearby_cells(origins, "_origin"), "id", "_cell"
        )
    )
    assert (
        set(collect_sorted_tuples(expected_pairs, "id", "_cell"))
        <= surface_cells
        <= bbox_cells
    )
    # At continental scale, the surface can intersect every cell in the bounding box.
    assert surface_cells < bbox_cells or metres > 1_000_000


def test_cell_corner_shares_ancestor_cells_with_points_in_cell(spark):
    places = grid.with_vector(
        make_dataframe(spark, PLACES_SCHEMA, scattered(random.Random(8), 40)), "_place"
    )
    indexed_df = places.withColumn("_home", grid.cell_indices("_place", -21))
    corners_df = indexed_df.withColumns(grid.cell_corner("_home", -21, "_corner"))
    cells_df = grid.assign_cells(corners_df, "_place", range(-21, grid.ROOT_LEVEL + 1))
    assert cells_df.filter(F.col("_cell") != grid.cell_key("_corner")).isEmpty()


def test_search_radius_computation_does_not_shuffle_vectors(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_columns = set()
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        shuffled_columns.update(get_shuffled_columns(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    places = make_dataframe(spark, PLACES_SCHEMA, scattered(random.Random(9), 10))
    nearest_candidates(
        places, places.withColumnRenamed("id", "target"), 1, "target", within_m=5000.0
    )
    assert "_home" in shuffled_columns and not shuffled_columns & {
        *vector_column_names("_origin"),
        *vector_column_names("_corner"),
    }


def test_nearest_amenity_distance_handles_duplicates_null_ids_and_null_coordinates(
    spark,
):
    sale_rows = [
        (1, 46.0, 2.0),
        (1, 46.0, 2.0),
        (1, 46.01, 2.0),
        (None, 46.0, 2.0),
        (2, 10.0, 2.0),
        (3, None, 2.0),
    ]
    sales = make_dataframe(
        spark, "id_mutation bigint, latitude double, longitude double", sale_rows
    )
    amenity_rows = [
        ("C1", "46,0", "2"),
        ("C1", "46,0", "2"),
        (None, "10", "2"),
        ("C1", "10", None),
    ]
    amenities = make_dataframe(
        spark, "typequ string, latitude string, longitude string", amenity_rows
    )
    assert collect_sorted_tuples(
        compute_nearest_amenity_distance(sales, amenities)
    ) == [(None, 0.0), (1, 0.0), (2, None)]


@pytest.mark.parametrize("radius_m", [0.0, 50.0, 10_000.0])
def test_pairs_within_radius_match_brute_force(spark, radius_m):
    places = scattered(random.Random(4), 30)
    exact_distances = brute_force.distance_matrix(places, places)
    pairs = records(
        find_pairs_within_radius(
            make_dataframe(spark, PLACES_SCHEMA, places), "id", radius_m, shard_size=7
        )
    )
    assert sorted((row["src"], row["dst"]) for row in pairs) == [
        (i, j) for i, j in np.argwhere(exact_distances <= radius_m) if i != j
    ]
    assert all(
        row["distance_m"]
        == pytest.approx(exact_distances[row["src"], row["dst"]], abs=1e-4)
        for row in pairs
    )


@pytest.mark.parametrize(
    ("radius_m", "cell_capacity"), [(30.0, 1024), (6000.0, 1024), (6000.0, 10)]
)
def test_proximity_clusters_match_brute_force(spark, radius_m, cell_capacity):
    places = scattered(random.Random(5), 60)
    edges = np.argwhere(
        brute_force.distance_matrix(places, places) <= radius_m
    ).tolist()
    expected = set(
        map(frozenset, brute_force.components(range(len(places)), edges).values())
    )
    labelled = records(
        cluster_by_proximity(
            make_dataframe(spark, PLACES_SCHEMA, places), radius_m, cell_capacity
        )
    )
    assert to_cluster_sets(labelled, "id", "cluster") == expected


def test_connected_components_on_long_chain_star_and_small_groups(spark):
    rng = random.Random(6)
    chain_edges = [(f"c{n:05d}", f"c{n + 1:05d}") for n in range(5000)]
    star_edges = [("hub", f"h{n}") for n in range(3000)]
    random_edges = [
        (f"s{rng.randrange(900)}", f"s{rng.randrange(900)}") for _ in range(400)
    ]
    edges = rng.sample(
        [*chain_edges, *star_edges, *random_edges, ("loop", "loop")], 8401
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    labels = records(
        connected_components(
            make_dataframe(spark, "src string, dst string", edges).repartition(8)
        )
    )
    assert len(labels) == len(expected)
    assert to_cluster_sets(labels, "node", "component") == {
        frozenset(group) for group in {id(g): g for g in expected.values()}.values()
    }


def test_connected_components_merges_large_partition_in_batches(spark, monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_PER_MERGE", 1)
    two_chains = spark.range(40_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS src", "xxhash64(id + 2) AS dst"
    )
    assert collect_sorted_tuples(
        connected_components(two_chains).groupBy("component").count(), "count"
    ) == [(20_001,), (20_001,)]


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        make_dataframe(spark, "src bigint, dst bigint", [])
    ).isEmpty()
