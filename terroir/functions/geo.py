"""Positions and distances on the WGS-84 ellipsoid.

A point is represented as a unit vector on the ellipsoid's auxiliary sphere.
Vectors need no special handling at the poles or the antimeridian, and any path on the ellipsoid is between
`POLAR_RADIUS` and `EQUATORIAL_RADIUS` times as long as on that sphere. This lets a spatial join prune
candidates by chord length while remaining exact with respect to geodesic distance.

A vector named `v` is stored in the three columns `v_x`, `v_y` and `v_z`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from terroir.functions import ColumnOrName, column

EQUATORIAL_RADIUS = 6_378_137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)

_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether latitude and longitude are both in range. NaN is invalid."""
    return column(lat).between(-90, 90) & column(lon).between(-180, 180)


def vector_column_names(prefix: str) -> list[str]:
    """Return the names of a vector's x, y and z columns."""
    return [f"{prefix}_{axis}" for axis in "xyz"]


def unit_vector(
    prefix: str, lat_col: str = "lat", lon_col: str = "lon"
) -> dict[str, Column]:
    """Build unit vector columns from latitude and longitude columns in degrees."""
    reduced_lat = F.expr(f"atan({1 - FLATTENING}D * tan(radians({lat_col})))")
    cos_lat = F.cos(reduced_lat)
    lon_rad = F.radians(lon_col)
    return dict(
        zip(
            vector_column_names(prefix),
            [cos_lat * F.cos(lon_rad), cos_lat * F.sin(lon_rad), F.sin(reduced_lat)],
            strict=True,
        )
    )


def chord_length(first: str, second: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    squared_diffs = [
        f"({a} - {b}) * ({a} - {b})"
        for a, b in zip(
            vector_column_names(first), vector_column_names(second), strict=True
        )
    ]
    return F.expr(f"sqrt({' + '.join(squared_diffs)})")


def geodesic_distance(first: str, second: str, chord_col: str) -> Column:
    """Return the geodesic distance in metres between two unit vectors, given their `chord_length` in `chord_col`.

    Uses Lambert's formula with the flattening term kept under the square root, which makes it exact for
    short distances. It is accurate to one part in a billion up to 100 km and one in 100,000 up to 17,000 km;
    for antipodal points the error can reach 0.2%. The result is rounded to micrometres so that distances
    to equidistant points compare equal.
    """
    angle = f"(2 * asin(least({chord_col} / 2, 1)))"
    chord_squared = f"{chord_col} * {chord_col}"
    z_sum_term = f"least(pow({first}_z + {second}_z, 2) / greatest(4 - {chord_squared}, 1e-12), 1)"
    z_diff_term = f"pow({first}_z - {second}_z, 2) / greatest({chord_squared}, 1e-300)"
    correction = f"(({angle} - sin{angle}) * {z_sum_term} + ({angle} + sin{angle}) * {z_diff_term})"
    distance_m = f"{EQUATORIAL_RADIUS}D * sqrt({angle} * ({angle} - {_ECCENTRICITY_SQUARED / 2}D * {correction}))"
    return F.expr(f"rint({distance_m} * 1e6) / 1e6")


def distance_error_bound(distance_m: Column) -> Column:
    """Return the maximum error of `geodesic_distance`, in metres, for distances up to `distance_m`."""
    return distance_m * F.when(distance_m < 17_000_000, 1e-5).otherwise(2e-3) + 1e-6
