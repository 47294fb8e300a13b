"""Exact k-nearest-neighbour join. Points must have valid `lat` and `lon` values in degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.geo import (
    EQUATORIAL_RADIUS,
    POLAR_RADIUS,
    vector_column_names,
    chord_length,
    distance_error_bound,
)
from terroir.operators import grid
from terroir.operators.joins import join_lookup
from terroir.operators.ordering import top_per_group
from terroir.workspace import materialize, materialize_with_metrics

# A cell is split when both its target count and the number of origins probing it exceed this threshold.
CELL_CAPACITY = 1024

# Cells are about three metres wide at this level. Denser areas are handled by splitting.
_FINEST_LEVEL = -21
_LEVELS_PER_SPLIT = 2
# Indexing only cells with at least this many targets keeps the index smaller than the target table.
_MIN_INDEXED_TARGETS = 3
# The nearer of two points by geodesic distance can have the longer chord, by at most this factor.
_CHORD_SAFETY_FACTOR = EQUATORIAL_RADIUS / POLAR_RADIUS
_MAX_SEARCH_RADIUS = 2 * _CHORD_SAFETY_FACTOR


def nearest_candidates(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    tie_break: str,
    same: Sequence[str] = (),
    within_m: float | None = None,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Join each origin to a set of candidate targets guaranteed to include its `k` nearest.

    The result has the origin columns, the target columns except `lat`, `lon` and `same`, and `distance_m`.
    Rank by distance and the target column `tie_break` to get the nearest neighbours. The `same` columns are
    additional equi-join keys, and `within_m` is an optional maximum distance.

    Each origin derives its search radius from the smallest enclosing cell with `k` targets, then probes the
    few cells in that radius. Hot cells, where many origins would join many targets (e.g. a dense town with
    rural surroundings), are split and only their nearest subcells are probed. The pair count therefore
    scales with the point count regardless of spatial skew. `origins` is scanned twice.
    """
    # Among targets with identical coordinates, only the first k can be nearest neighbours.
    targets = top_per_group(
        targets, [*same, "lat", "lon"], [tie_break], k, "_rank"
    ).drop("_rank")
    targets = grid.with_vector(materialize(targets), "_target").drop("lat", "lon")
    max_radius = (
        _MAX_SEARCH_RADIUS if within_m is None else grid.max_chord_length(within_m)
    )
    probes, levels = _plan_cell_probes(
        origins, targets, k, list(same), max_radius, cell_capacity
    )

    # Force a sort-merge join: Spark's size estimate ignores the per-level copies and could trigger a broadcast.
    indexed_targets = (
        grid.assign_cells(targets, "_target", levels).drop("_level").hint("merge")
    )
    pairs = probes.join(indexed_targets, [*same, "_cell"]).filter(
        chord_length("_origin", "_target") <= F.col("_reach")
    )
    candidates = grid.with_distance(pairs, "_origin", "_target", within_m)
    return candidates.drop(
        "_cell",
        "_level",
        "_reach",
        *vector_column_names("_origin"),
        *vector_column_names("_target"),
    )


def _plan_cell_probes(
    origins: DataFrame,
    targets: DataFrame,
    k: int,
    join_keys: list[str],
    max_radius: float,
    capacity: int,
) -> tuple[DataFrame, list[int]]:
    """Return one row per (origin, cell) pair to probe, along with the grid levels of those cells."""
    cell_keys = [*join_keys, "_cell"]
    levels = range(
        min(_FINEST_LEVEL, grid.level_for_radius(max_radius)),
        grid.level_for_radius(max_radius) + 1,
    )
    distinct_levels = F.collect_set("_level")
    finest_dense_level = F.min(F.when(F.col("_count") > capacity, F.col("_level")))

    counts = (
        grid.assign_cells(targets, "_target", levels)
        .groupBy(*cell_keys, "_level")
        .agg(F.count("*").alias("_count"))
    )
    counts = counts.filter(F.col("_count") >= max(k, _MIN_INDEXED_TARGETS))
    counts, cell_metrics = materialize_with_metrics(
        counts,
        level=finest_dense_level,
        finest=F.nvl(F.min("_level"), F.lit(levels[-1])),
    )
    searches, search_metrics = materialize_with_metrics(
        _with_search_radius(
            origins,
            counts.drop("_level"),
            join_keys,
            range(cell_metrics["finest"], levels.stop),
            max_radius,
        ),
        levels=distinct_levels,
        may_meet_full_cells=F.count_if(F.col("_level") >= F.lit(cell_metrics["level"])),
    )
    probes = grid.explode_nearby_cells(
        grid.with_vector(searches, "_origin"), "_origin", on_surface=True
    )

    final_probes = probes.limit(0)
    probed_levels = set(search_metrics["levels"])
    while (
        search_metrics["may_meet_full_cells"] > capacity
        and cell_metrics["level"] is not None
    ):
        hot_cells, hot_metrics = materialize_with_metrics(
            _find_hot_cells(probes, counts, cell_keys, capacity), levels=distinct_levels
        )
        if not hot_metrics["levels"]:
            break
        final_probes = final_probes.unionByName(
            probes.join(hot_cells, cell_keys, "left_anti")
        )
        counts, cell_metrics = materialize_with_metrics(
            _parts(hot_cells, targets, cell_keys, hot_metrics["levels"]),
            level=finest_dense_level,
        )
        probes = materialize(
            _probe_nearest_subcells(probes, counts, join_keys, origins.columns, k)
        )
        probed_levels.update(
            level - _LEVELS_PER_SPLIT for level in hot_metrics["levels"]
        )
    return final_probes.unionByName(probes), sorted(probed_levels)


def _with_search_radius(
    origins: DataFrame,
    counts: DataFrame,
    join_keys: list[str],
    levels: range,
    max_radius: float,
) -> DataFrame:
    """Add each origin's search radius (`_reach`) and the grid `_level` to probe.

    Origins sharing a cell at the finest indexed level share all indexed cells, so the lookup runs once per cell.
    Vectors are cheaper to recompute than to shuffle.
    """
    origin_cell = grid.cell_indices("_origin", levels[0])
    origins_with_cell = (
        grid.with_vector(origins, "_origin")
        .withColumn("_home", origin_cell)
        .drop(*vector_column_names("_origin"))
    )
    finest_levels = _with_finest_indexed_level(
        origins_with_cell.select(*join_keys, "_home").distinct(),
        counts,
        join_keys,
        levels,
    )
    origins = grid.with_vector(
        join_lookup(origins_with_cell, finest_levels, [*join_keys, "_home"]).drop(
            "_home"
        ),
        "_origin",
    )
    enclosing_radius = (
        grid.distance_to_farthest_corner("_origin") * _CHORD_SAFETY_FACTOR
        + grid.ROUNDING_TOLERANCE
    )
    search_radius = F.least(
        F.when(F.col("_level") < levels[-1], enclosing_radius), F.lit(max_radius)
    )
    level = F.least(F.ceil(F.log2("_reach")) + 1, F.lit(levels[-1])).cast("int")
    return (
        origins.withColumn("_reach", search_radius)
        .withColumn("_level", level)
        .drop(*vector_column_names("_origin"))
    )


def _with_finest_indexed_level(
    origin_cells: DataFrame, counts: DataFrame, join_keys: list[str], levels: range
) -> DataFrame:
    """Add the finest indexed `_level` that contains each origin cell.

    Binary search works because an indexed cell's parent is always indexed. The coarsest level needs no check.
    """
    origin_cells = origin_cells.withColumn("_level", F.lit(levels[-1]))
    corner = grid.cell_corner("_home", levels[0], "_corner")
    for bit in reversed(range((len(levels) - 1).bit_length())):
        finer_level = f"_level - {2**bit}"
        probes = (
            origin_cells.withColumns(corner)
            .withColumn("_cell", grid.cell_key("_corner", finer_level))
            .drop(*corner)
        )
        joined = probes.join(counts, [*join_keys, "_cell"], "left")
        origin_cells = joined.withColumn(
            "_level", F.expr(f"IF(_count IS NULL, _level, {finer_level})")
        ).drop("_cell", "_count")
    return origin_cells


def _find_hot_cells(
    probes: DataFrame, counts: DataFrame, cell_keys: list[str], capacity: int
) -> DataFrame:
    """Return the cells, with their `_level`, whose target and probe counts both exceed `capacity`."""
    dense_cell_probes = probes.join(
        counts.filter(F.col("_count") > capacity), cell_keys, "left_semi"
    )
    probe_counts = dense_cell_probes.groupBy(*cell_keys, "_level").count()
    return probe_counts.filter(
        (F.col("count") > capacity) & (F.col("_level") > grid.DEEPEST_LEVEL)
    )


def _parts(
    hot_cells: DataFrame,
    targets: DataFrame,
    cell_keys: list[str],
    levels: Sequence[int],
) -> DataFrame:
    """Split hot cells and return each non-empty subcell with its bounding sphere and `_parent` key."""
    hot_targets = grid.assign_cells(targets, "_target", levels).join(
        hot_cells, cell_keys, "left_semi"
    )
    subcell_targets = hot_targets.withColumns(
        {"_parent": F.col("_cell"), "_level": F.col("_level") - _LEVELS_PER_SPLIT}
    )
    return grid.compute_bounding_spheres(
        subcell_targets.withColumn("_cell", grid.cell_key("_target")),
        [*cell_keys, "_level", "_parent"],
        "_target",
    )


def _probe_nearest_subcells(
    probes: DataFrame,
    subcells: DataFrame,
    join_keys: list[str],
    origin_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Expand probes to subcells, pruning any that lie entirely beyond a subcell with at least `k` targets.

    Pruning uses geodesic distances because, at long range, a chord's error margin could cover a whole town.
    """
    parent_probes = probes.withColumnRenamed("_cell", "_parent").drop("_level")
    split_probes = parent_probes.join(
        subcells, [*join_keys, "_parent"], "left_semi"
    ).distinct()
    in_radius = join_lookup(split_probes, subcells, [*join_keys, "_parent"]).filter(
        grid.distance_to_bounding_sphere("_origin") <= F.col("_reach")
    )

    x, y, z = vector_column_names("_middle")
    projected = in_radius.withColumns(
        {axis: F.try_divide(axis, F.hypot(x, F.hypot(y, z))) for axis in (x, y, z)}
    )
    distance = F.col("distance_m")
    radius = F.when(F.col("_extent") < 1, F.asin("_extent") * EQUATORIAL_RADIUS)
    margin = radius + 2 * distance_error_bound(distance + radius)
    upper_bound = F.min(F.when(F.col("_count") >= k, distance + margin)).over(
        Window.partitionBy(*origin_cols)
    )
    flagged = grid.with_distance(projected, "_origin", "_middle").withColumn(
        "_beaten", distance - margin > upper_bound
    )
    return flagged.filter("_beaten IS NOT TRUE").select(*probes.columns)
