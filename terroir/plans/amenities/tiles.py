"""Amenity map layer: markers in Web Mercator tiles, with a single cluster for each tile over the marker limit.

Amenities are assigned to tiles once, at the maximum zoom level. Every other tile is a union of those, so counts for
all zoom levels are rolled up from their aggregates, and an amenity is exploded only to the zoom levels at which it
appears as an individual marker.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terroir.functions.numbers import parse_decimal
from terroir.operators.evaluation import with_column_once, spread
from terroir.operators.joins import join_lookup
from terroir.operators.z_order import with_z_order
from terroir.plans.amenities.catalogue import with_type_labels
from terroir.sources.shelves import ShelvedTable
from terroir.workspace import materialize

# The Web Mercator bounds end just beyond this latitude.
MAX_LATITUDE = 85
MAX_ZOOM = 24

_TILE_XY_COLUMNS = ["tile_x", "tile_y"]
_TILE_KEY = ["zoom", *_TILE_XY_COLUMNS]
_MARKER_COLUMNS = [
    *_TILE_KEY,
    "marker_no",
    "amenities",
    "lat",
    "lon",
    "typequ",
    "lib_mod",
    "nom",
]


def build_layer(
    amenities: DataFrame,
    types: DataFrame,
    min_zoom: int = 5,
    max_zoom: int = 14,
    most_markers: int = 50,
) -> DataFrame:
    """Return one row per zoom level, tile and marker.

    Amenities with missing or out-of-bounds coordinates are dropped; duplicates are kept. A tile with more than
    `most_markers` amenities gets a single cluster marker with their mean position and count. In other tiles each
    amenity is a marker, numbered from 1 in order of position, type and name.
    """
    if not 0 <= min_zoom <= max_zoom <= MAX_ZOOM:
        raise ValueError(
            f"zooms must rise from 0 to {MAX_ZOOM} at most, got {min_zoom} to {max_zoom}"
        )

    def explode_zoom_levels(df: DataFrame, start_zoom: Column) -> DataFrame:
        exploded = df.withColumn(
            "zoom", F.explode(F.sequence(start_zoom, F.lit(max_zoom)))
        )
        return exploded.withColumns(
            {
                f"tile_{axis}": F.expr(f"shiftright({axis}, {max_zoom} - zoom)")
                for axis in "xy"
            }
        )

    points = materialize(_with_tile_coordinates(amenities, max_zoom))
    sums = [F.sum(name).alias(name) for name in ("amenities", "lat", "lon")]
    cells = explode_zoom_levels(
        materialize(points.groupBy("x", "y").agg(*sums)), F.lit(min_zoom)
    )
    dense_tiles = materialize(
        cells.groupBy(*_TILE_KEY).agg(*sums).filter(F.col("amenities") > most_markers)
    )
    means = {axis: F.col(axis) / F.col("amenities") for axis in ("lat", "lon")}
    clusters = dense_tiles.withColumns({"marker_no": F.lit(1), **means})

    # Children of an unclustered tile are also unclustered, so only each cell's lowest unclustered zoom is needed.
    start_zooms = (
        cells.join(dense_tiles, _TILE_KEY, "left_anti")
        .groupBy("x", "y")
        .agg(F.min("zoom").alias("appears"))
    )
    visible_points = explode_zoom_levels(
        with_type_labels(join_lookup(points, start_zooms, ["x", "y"]), types),
        F.col("appears"),
    )
    tile_window = Window.partitionBy(*_TILE_KEY).orderBy(
        "lat", "lon", F.asc_nulls_last("typequ"), F.asc_nulls_last("nom")
    )
    markers = visible_points.withColumn("marker_no", F.row_number().over(tile_window))
    return markers.unionByName(clusters, allowMissingColumns=True).select(
        *_MARKER_COLUMNS
    )


def publish_layer(table: ShelvedTable, layer: DataFrame) -> None:
    """Write the layer sorted by zoom level and Z-order, so that tiles in the same viewport are co-located."""

    def compute_partition_bounds(partitioned: DataFrame) -> DataFrame:
        bounds = (
            F.expr(f"{agg}({axis}) AS {agg}_{axis}")
            for axis in _TILE_XY_COLUMNS
            for agg in ("min", "max")
        )
        return partitioned.groupBy("shelf", "zoom").agg(*bounds)

    z_ordered = with_z_order(layer, *map(F.col, _TILE_XY_COLUMNS), MAX_ZOOM, "z_order")
    table.publish(
        materialize(z_ordered),
        ["zoom", "z_order", "marker_no"],
        compute_partition_bounds,
    )


def read_layer(table: ShelvedTable) -> DataFrame:
    """Read all stored markers."""
    return table.rows().select(*_MARKER_COLUMNS)


def read_tiles(
    table: ShelvedTable,
    zoom: int,
    tile_x: int,
    tile_y: int,
    width: int = 1,
    height: int = 1,
) -> DataFrame:
    """Read the markers in a `width` by `height` block of tiles whose north-west tile is (`tile_x`, `tile_y`)."""

    def overlaps(min_prefix: str, max_prefix: str) -> Column:
        overlaps_x = (F.col(f"{min_prefix}tile_x") < tile_x + width) & (
            F.col(f"{max_prefix}tile_x") >= tile_x
        )
        overlaps_y = (F.col(f"{min_prefix}tile_y") < tile_y + height) & (
            F.col(f"{max_prefix}tile_y") >= tile_y
        )
        return (F.col("zoom") == zoom) & overlaps_x & overlaps_y

    return (
        table.shelves_where(overlaps("min_", "max_"))
        .filter(overlaps("", ""))
        .select(*_MARKER_COLUMNS)
    )


def _with_tile_coordinates(amenities: DataFrame, zoom: int) -> DataFrame:
    """Keep amenities within the map bounds and add their tile coordinates (`x`, `y`) at the given zoom level."""
    position = F.struct(
        parse_decimal("latitude").alias("lat"), parse_decimal("longitude").alias("lon")
    )
    parsed = with_column_once(spread(amenities), "position", position).select(
        "typequ", "nom", "position.*"
    )
    normalized_xy = {
        "x": (F.col("lon") + 180) / 360,
        "y": (1 - F.asinh(F.tan(F.radians("lat"))) / math.pi) / 2,
    }
    tile_xy = {
        axis: F.least(F.floor(coord * 2**zoom), F.lit(2**zoom - 1)).cast("int")
        for axis, coord in normalized_xy.items()
    }
    in_bounds = parsed.filter(
        f"abs(lat) <= {MAX_LATITUDE} AND lon >= -180 AND lon < 180"
    )
    return in_bounds.withColumns({**tile_xy, "amenities": F.lit(1).cast("long")})
