"""A grid index that turns spatial joins into equi-joins.

Points are unit vectors, and space is divided into cubes of side 2 ** `_level`, so a search can use fine
cells in dense areas and coarse cells in sparse ones. A cell's join key, `_cell`, is a 64-bit hash of its
level and indices. Hash collisions only add candidate pairs, which the distance filter removes.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terroir.functions.geo import (
    POLAR_RADIUS,
    vector_column_names,
    chord_length,
    geodesic_distance,
    unit_vector,
)
from terroir.operators.evaluation import with_column_once

# A single cell at this level contains the whole globe.
ROOT_LEVEL = 2
# Cells at this level are smaller than a micrometre, a scale at which points are indistinguishable.
DEEPEST_LEVEL = -44
ROUNDING_TOLERANCE = 1e-12


def max_chord_length(distance_m: float) -> float:
    """Return an upper bound on the chord length between two points at most `distance_m` metres apart."""
    return distance_m / POLAR_RADIUS + ROUNDING_TOLERANCE


def level_for_radius(radius: float) -> int:
    """Return the finest level at which a sphere of this radius spans at most two cells along each axis."""
    return min(math.ceil(math.log2(radius)) + 1, ROOT_LEVEL)


def with_vector(points: DataFrame, vector: str) -> DataFrame:
    """Add the unit vector of `lat` and `lon`."""
    return points.withColumns(unit_vector(vector))


def with_distance(
    pairs: DataFrame, left: str, right: str, max_distance_m: float | None = None
) -> DataFrame:
    """Add `distance_m` between two unit vectors, optionally keeping only pairs within `max_distance_m`."""
    chords = pairs.withColumn("_chord", chord_length(left, right))
    distances = with_column_once(
        chords, "distance_m", geodesic_distance(left, right, "_chord")
    ).drop("_chord")
    return (
        distances
        if max_distance_m is None
        else distances.filter(F.col("distance_m") <= max_distance_m)
    )


def _in_cell_units(coordinate: str, level: str = "_level") -> str:
    return f"({coordinate} + 1) / 4 * shiftleft(1L, {ROOT_LEVEL} - ({level}))"


def cell_key(vector: str, level: str = "_level") -> Column:
    """Return the key of the cell containing a vector. `level` is a SQL expression."""
    indices = ", ".join(
        f"floor({_in_cell_units(axis, level)})" for axis in vector_column_names(vector)
    )
    return F.expr(f"xxhash64({level}, {indices})")


def cell_indices(vector: str, level: int) -> Column:
    """Return the x, y and z indices of the cell containing a vector. Unlike hashed keys, they never collide."""
    indices = (
        F.expr(f"floor({_in_cell_units(axis, str(level))})")
        for axis in vector_column_names(vector)
    )
    return F.struct(
        *(index.alias(name) for index, name in zip(indices, "xyz", strict=True))
    )


def cell_corner(indices_col: str, level: int, vector: str) -> dict[str, Column]:
    """Return a cell's minimum corner as columns, given its `cell_indices`. Corner and cell share all ancestor cells."""
    return {
        axis: F.col(indices_col)[name] * 2.0**level - 1
        for axis, name in zip(vector_column_names(vector), "xyz", strict=True)
    }


def distance_to_farthest_corner(vector: str) -> Column:
    """Return the distance from a vector to the farthest corner of its cell."""
    sum_of_squares = " + ".join(
        f"pow(abs({_in_cell_units(axis)} % 1 - 0.5D) + 0.5D, 2)"
        for axis in vector_column_names(vector)
    )
    return F.expr(f"sqrt({sum_of_squares}) * pow(2, _level)")


def assign_cells(points: DataFrame, vector: str, levels: Iterable[int]) -> DataFrame:
    """Return one row per point and level, with the key of the cell containing the point."""
    exploded_levels = F.expr(
        f"explode(CAST(array({', '.join(map(str, levels))}) AS array<int>))"
    )
    return points.withColumn("_level", exploded_levels).withColumn(
        "_cell", cell_key(vector)
    )


def explode_nearby_cells(
    points: DataFrame, vector: str, on_surface: bool = False
) -> DataFrame:
    """Explode each point into one row per cell at its `_level` that is within `_reach` along each axis.

    If both query points and targets are unit vectors, `on_surface` prunes cells above and below the sphere's surface.
    """
    for index, axis in zip(
        vector_column_names("_index"), vector_column_names(vector), strict=True
    ):
        span = _span_on_surface(vector, axis) if on_surface else "_reach"
        low, high = (
            f"floor({_in_cell_units(f'{axis} {sign} {span}')})" for sign in "-+"
        )
        points = points.withColumn(index, F.expr(f"explode(sequence({low}, {high}))"))
    return points.withColumn(
        "_cell", F.xxhash64("_level", *vector_column_names("_index"))
    ).drop(*vector_column_names("_index"))


def _span_on_surface(vector: str, axis: str) -> str:
    """Return SQL bounding the offset along `axis` of any unit vector within `_reach`: tangent slope plus curvature."""
    slope_squared = " + ".join(
        f"{other} * {other}" for other in vector_column_names(vector) if other != axis
    )
    return f"least(_reach * (sqrt({slope_squared}) + _reach / 2) + {ROUNDING_TOLERANCE}D, _reach)"


def explode_cells_within_radius(
    points: DataFrame, vector: str, radius: float
) -> DataFrame:
    """Apply `explode_nearby_cells` with a fixed radius for all points, at the level given by `level_for_radius`."""
    return explode_nearby_cells(
        points.withColumns(
            {"_reach": F.lit(radius), "_level": F.lit(level_for_radius(radius))}
        ),
        vector,
    )


def compute_bounding_spheres(
    points: DataFrame, keys: Sequence[str], vector: str
) -> DataFrame:
    """Compute each group's point `_count` and bounding sphere, with centre `_middle` and radius `_extent`."""
    centre_columns = zip(
        vector_column_names(vector), vector_column_names("_middle"), strict=True
    )
    diagonal_squared = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in vector_column_names(vector)
    )
    return points.groupBy(*keys).agg(
        F.count("*").alias("_count"),
        *(
            F.expr(f"(min({axis}) + max({axis})) / 2 AS {centre}")
            for axis, centre in centre_columns
        ),
        F.expr(f"sqrt({diagonal_squared}) / 2 AS _extent"),
    )


def distance_to_bounding_sphere(vector: str) -> Column:
    """Return a lower bound on the distance from a vector to any point in a `compute_bounding_spheres` group."""
    return chord_length(vector, "_middle") - F.col("_extent")
