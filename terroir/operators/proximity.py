"""Distance self-joins and proximity clustering. Points must have valid `lat` and `lon` values in degrees."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.geo import EQUATORIAL_RADIUS, vector_column_names, chord_length
from terroir.operators import grid
from terroir.operators.components import connected_components
from terroir.operators.evaluation import get_shuffle_partitions
from terroir.operators.joins import join_lookup
from terroir.operators.nearest import nearest_candidates
from terroir.workspace import materialize, materialize_with_metrics

# Maximum number of points that each point is compared with per join key.
SHARD_SIZE = 1024


def find_pairs_within_radius(
    points: DataFrame, id_col: str, radius_m: float, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all ordered pairs of distinct points at most `radius_m` apart, as (`src`, `dst`, `distance_m`).

    Hot cells are sharded by hash to spread pair generation across tasks.
    """
    max_chord = grid.max_chord_length(radius_m)
    points = materialize(points.select(id_col, "lat", "lon"))
    origins = grid.explode_cells_within_radius(
        grid.with_vector(points.withColumnRenamed(id_col, "src"), "_origin"),
        "_origin",
        max_chord,
    )
    targets = grid.with_vector(points.withColumnRenamed(id_col, "dst"), "_target")
    targets = grid.assign_cells(targets, "_target", [grid.level_for_radius(max_chord)])

    hot_cells = (
        targets.groupBy("_cell")
        .agg(F.ceil(F.count("*") / shard_size).alias("_shards"))
        .filter("_shards > 1")
    )
    num_shards = F.coalesce("_shards", F.lit(1))
    shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1))
    origins = join_lookup(origins, hot_cells, ["_cell"], "left").withColumn(
        "_shard", shard_ids
    )
    targets = join_lookup(targets, hot_cells, ["_cell"], "left").withColumn(
        "_shard", F.pmod(F.xxhash64("dst"), num_shards)
    )

    join_keys = ["_cell", "_shard"]
    origins, targets = (
        df.repartition(get_shuffle_partitions(df), *join_keys)
        for df in (origins, targets)
    )
    pairs = origins.join(targets.hint("merge"), join_keys)
    nearby_pairs = pairs.filter(
        (chord_length("_origin", "_target") <= max_chord)
        & (F.col("src") != F.col("dst"))
    )
    return grid.with_distance(nearby_pairs, "_origin", "_target", radius_m).select(
        "src", "dst", "distance_m"
    )


def cluster_by_proximity(
    points: DataFrame, radius_m: float, cell_capacity: int = SHARD_SIZE
) -> DataFrame:
    """Add a `cluster` label using single-linkage clustering with a distance threshold of `radius_m`.

    Cells are sized so that all points in a cell are connected. Clusters are the connected components of a cell
    graph, with an edge wherever two cells have points within the radius. If any cell exceeds `cell_capacity`
    points, edges come from a nearest-neighbour search to avoid enumerating all pairs in dense areas.
    """
    max_cell_diagonal = 2 * math.sin(min(radius_m / EQUATORIAL_RADIUS, math.pi) / 2)
    cell_size = max(max_cell_diagonal / math.sqrt(3), 2.0**grid.DEEPEST_LEVEL)
    node_id = F.concat_ws(
        " ",
        *(F.floor(F.col(axis) / cell_size) for axis in vector_column_names("_place"))
    )
    points = materialize(grid.with_vector(points, "_place").withColumn("node", node_id))

    max_chord = grid.max_chord_length(radius_m)
    cells, metrics = materialize_with_metrics(
        grid.compute_bounding_spheres(points, ["node"], "_place"),
        fullest=F.max("_count"),
    )
    adjacent_cells = _find_adjacent_cells(cells, max_chord + math.sqrt(3) * cell_size)
    probes = join_lookup(
        points.withColumnRenamed("node", "src"), adjacent_cells, ["src"]
    )
    probes = probes.filter(grid.distance_to_bounding_sphere("_place") <= max_chord)
    members = points.selectExpr("node AS dst", "lat", "lon")
    if (metrics["fullest"] or 0) <= cell_capacity:
        pairs = probes.join(grid.with_vector(members, "_member"), "dst")
        edges = grid.with_distance(pairs, "_place", "_member", radius_m)
    else:
        edges = nearest_candidates(
            probes.select("src", "dst", "lat", "lon"),
            members,
            1,
            "dst",
            ["dst"],
            radius_m,
        )

    labelled = join_lookup(
        points,
        connected_components(edges.select("src", "dst").distinct()),
        ["node"],
        "left",
    )
    return labelled.withColumn("cluster", F.coalesce("component", "node")).drop(
        "component", "node", *vector_column_names("_place")
    )


def _find_adjacent_cells(cells: DataFrame, max_chord: float) -> DataFrame:
    """Return each unordered pair of cells whose centres are within `max_chord`, with the bounding sphere of `dst`."""
    origins = cells.select("node", *vector_column_names("_middle")).toDF(
        "src", *vector_column_names("_origin")
    )
    targets = grid.assign_cells(
        cells.withColumnRenamed("node", "dst"),
        "_middle",
        [grid.level_for_radius(max_chord)],
    )
    return (
        grid.explode_cells_within_radius(origins, "_origin", max_chord)
        .join(targets.hint("merge"), "_cell")
        .filter(
            (F.col("src") < F.col("dst"))
            & (chord_length("_origin", "_middle") <= max_chord)
        )
        .select("src", "dst", *vector_column_names("_middle"), "_extent")
    )
